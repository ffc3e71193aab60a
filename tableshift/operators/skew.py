"""Joins that stay balanced when a few key values hold a large share of the rows.

Some joins must see every row of a big table: removing the child rows of deleted
parents, blanking or re-keying their references. If one key holds a third of the
child rows, a plain shuffle join sends that third to one task. ``salted_join`` finds
such hot keys first and spreads their rows over many tasks:

1. Count rows per key on the big side (map-side partial aggregation, then one row
   per key). A key is hot when it holds more than ``factor`` times an even share of a
   shuffle partition; at most ``partitions / factor`` keys can qualify, so the hot key
   list has a proven bound and is broadcast.
2. A hot key gets as many salts as its rows fill even shares, so all salts together are
   at most ``2 * partitions``. Its rows get one of them by a hash of the row, which a
   repeated task computes again alike; other rows get salt 0.
3. Rows of the small side with a hot key are repeated once per salt; others once.
4. The join runs on the key plus the salt. Each big row meets every small row of its
   key exactly once, so inner, left outer, left semi and left anti joins give the
   same result as without salting. Rows with a NULL in the key match nothing and are
   spread over all salts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift import session
from tableshift.operators.conform import quote_identifier as q

BROADCAST_BYTES = 64 << 20      # measured size up to which a table of keys is sent to every task


def hot_keys(big: DataFrame, keys, partitions: int | None = None, factor: float = 2.0) -> DataFrame:
    """Key values of ``big`` holding more than ``factor`` times ``rows / partitions`` rows,
    and the number of ``__salts`` for each; at most ``partitions / factor`` rows."""
    partitions = partitions or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = big.select(*[F.col(q(k)) for k in keys]).dropna()
    share = max(rows.count() / partitions, 1)
    counts = rows.groupBy(*[q(k) for k in keys]).count().filter(F.col("count") > factor * share)
    return session.reliable_checkpoint(counts.withColumn("__salts", F.ceil(F.col("count") / share).cast("int")).drop("count"))


def salted_join(big: DataFrame, small: DataFrame, keys, how: str, partitions: int | None = None,
                hot: DataFrame | None = None) -> DataFrame:
    """``big.join(small, keys, how)`` for ``how`` in inner, left, left_semi, left_anti,
    with the rows of hot keys, and those with a NULL key, spread over several tasks. Output
    columns are ``big``'s (plus ``small``'s for inner and left joins), in the order a join on
    ``keys`` gives. ``hot`` may pass the result of ``hot_keys`` when ``big`` is joined
    repeatedly."""
    keys = list(keys)
    partitions = partitions or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(hot if hot is not None else hot_keys(big, keys, partitions))
    no_key = reduce(lambda a, b: a | b, [F.col(q(k)).isNull() for k in keys])
    salts = F.when(no_key, F.lit(partitions)).otherwise(F.coalesce("__salts", F.lit(1)))
    row_hash = F.xxhash64(*[F.col(q(c)) for c in big.columns])
    salted_big = (big.join(hot, keys, "left").withColumn("__salt", F.pmod(row_hash, salts).cast("int")).drop("__salts"))
    spread_small = (small.join(hot, keys, "left")
                    .withColumn("__salt", F.explode(F.sequence(F.lit(0), F.coalesce("__salts", F.lit(1)) - 1)))
                    .drop("__salts"))
    return salted_big.join(spread_small, [*keys, "__salt"], how).drop("__salt")


def join_keys(big: DataFrame, small: DataFrame, keys, how: str) -> DataFrame:
    """``salted_join`` for a ``small`` side that can be cheaply read twice: if it measures at most
    ``BROADCAST_BYTES`` it is broadcast instead, and the rows of ``big`` stay where they are."""
    width = reduce(lambda a, b: a + b, [F.coalesce(F.octet_length(F.col(q(c)).cast("string")), F.lit(0)) for c in small.columns])
    size = small.agg(F.sum(width + 32)).first()[0] or 0
    return big.join(F.broadcast(small), list(keys), how) if size <= BROADCAST_BYTES else salted_join(big, small, keys, how)
