"""Physical layout of a table in the order of one of its indexes.

The target's B-tree indexes have no counterpart in Parquet, but laying rows out in an
index's order gives the same benefit to scans: each file holds one contiguous key range,
so its min/max statistics let readers skip whole files and row groups. The layout is a
range partitioning on the index columns plus a sort within each partition; no task
ever holds more than its range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tableshift.operators.conform import quote_identifier as q


def index_order(columns) -> list[Column]:
    """Sort keys for ``(name, descending)`` pairs, NULLs placed as PostgreSQL's B-tree
    places them: last when ascending, first when descending."""
    return [F.col(q(name)).desc_nulls_first() if desc else F.col(q(name)).asc_nulls_last() for name, desc in columns]


def cluster_by_index(df: DataFrame, columns, partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted by the index columns ``(name, descending)``."""
    order = index_order(columns)
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)


def write_clustered(df: DataFrame, columns, path: str, partitions: int | None = None) -> None:
    """Write ``df`` as Parquet laid out in index order, one file per key range."""
    cluster_by_index(df, columns, partitions).write.mode("errorifexists").parquet(path)


def read_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a written layout with ``rank``, their 1-based physical position: files in
    part-number order, rows in file order. Per-file counts (one row per file) give
    each file its offset."""
    raw = spark.read.parquet(path)
    data_cols = [F.col(q(c)) for c in raw.columns]
    part = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("long")
    rows = raw.select(*data_cols, part.alias("__part"), F.col("_metadata.file_name").alias("__file"),
                      F.col("_metadata.row_index").alias("__row"))
    files = rows.groupBy("__part", "__file").count()
    before = Window.orderBy("__part", "__file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("__file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset"))
    return (rows.join(F.broadcast(offsets), "__file")
            .select(*data_cols, (F.col("__offset") + F.col("__row") + 1).cast("bigint").alias("rank")))
