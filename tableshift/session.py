"""Session-level helpers: shared scratch folders, reliable checkpoints and file moves.

Jobs that must cut lineage or stage output use folders under the session's
``spark.checkpoint.dir``, which on a cluster names shared storage every executor can
reach. A session without that setting uses a folder in its warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder: ``spark.checkpoint.dir``, or where that is unset a
    folder in the session's warehouse."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None)
                            or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/tableshift/{label}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage, so that an
    executor lost later does not force recomputation of the whole iteration history."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a fresh scratch folder and read back. Like a reliable
    checkpoint it cuts lineage and survives lost executors; it also takes less room, and later
    reads fetch only the columns they need."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_with_ids(df: DataFrame, label: str, column: str) -> DataFrame:
    """``stored`` with a ``column`` that tells any two rows apart, equal ones included: a row's
    file and its place there. The files never change, so neither do the ids."""
    kept = stored(df, label)
    return kept.select("*", F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias(column))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; atomic on HDFS, so a reader never sees half of it."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    """Parquet tables ``<folder>/<name>.parquet`` by name."""
    return {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in names}
