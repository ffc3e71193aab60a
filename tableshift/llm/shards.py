"""Records dealt to weighted shards by rendezvous hashing, written as files and read back.

Each shard draws a number from a record's key, and the record goes to the shard whose draw
wins. Since a shard's draw does not depend on the others, a new shard takes its share of the
records from all of them, and no record moves between the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableshift import session

FEW_FILES = 200_000     # files whose offsets (about 100 bytes each) are sent to all tasks; more are joined


def _draws(key: Sequence[Column], weights: Sequence[float], first: int = 0) -> Column:
    """One draw per shard, exponential with the shard's weight as its rate; the least wins."""
    def draw(weight: Column, at: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(*key, at + F.lit(first)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
        return F.struct((-F.ln(even) / weight).alias("draw"), (at + F.lit(first)).alias("shard"))

    return F.transform(F.array(*[F.lit(float(w)) for w in weights]), draw)


def assigned(rows: DataFrame, key: Sequence[str], weights: Sequence[float], *, column: str = "shard",
             grown: str | None = None, new_weight: float = 1.0) -> DataFrame:
    """``rows`` with the ``column`` shard, from 0, by the columns ``key``.

    A shard gets records in proportion to its weight, which must be above 0. With ``grown``, a
    column of that name tells the shard of each record once one more shard of ``new_weight`` is
    there. Equal keys go to one shard, and so do all rows without a key. Columns of ``rows`` with
    one of the new names are replaced."""
    if not weights or min(*weights, new_weight) <= 0:
        raise ValueError("every shard needs a weight above 0")
    columns = [F.col(f"`{k}`") for k in key]
    best = F.array_min(_draws(columns, weights))
    if grown is None:
        return rows.withColumn(column, best["shard"])
    late = _draws(columns, [new_weight], len(weights))[0]
    return rows.withColumns({column: best["shard"], grown: F.least(best, late)["shard"]})


def write(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` to one subfolder of ``folder`` per value of their column ``shard``.

    Rows of a shard are brought together, so that it has few files; with adaptive execution
    a shard of any size is spread over as many tasks as it fills."""
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def read(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All records under ``folder`` with their ``shard`` and ``slot``: the place in the shard,
    from 0 without gaps, in the order of its files. ``schema`` is that of the rows written. An
    empty folder gives no rows; a column ``slot`` of the records is replaced."""
    files = spark.read.schema(StructType([f for f in schema if f.name != "slot"])).parquet(folder)
    file = F.xxhash64("_metadata.file_path")
    sizes = session.stored(files.groupBy("shard", file.alias("file")).agg(
        F.count("*").alias("n"), F.min("_metadata.file_path").alias("path")), "shard-files")
    offsets = sizes.select("shard", "file", F.expr("""coalesce(sum(n) over (partition by shard order by path
        rows between unbounded preceding and 1 preceding), 0)""").alias("offset"))
    offsets = F.broadcast(offsets) if sizes.count() <= FEW_FILES else offsets
    records = files.select("shard", file.alias("file"), F.col("_metadata.row_index").alias("at"), F.struct("*").alias("record"))
    return records.join(offsets, ["shard", "file"]).select("record.*", (F.col("offset") + F.col("at")).alias("slot"))
