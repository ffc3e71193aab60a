"""Compare two tables as multisets of rows, to verify a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableshift.functions.text import iso_value
from tableshift.operators.conform import quote_identifier as q

WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def comparable(c: Column, own: T.DataType, other: T.DataType) -> Column:
    """A value in a form that equals its counterpart's exactly if the values are equal: numbers
    of any two types by value, other different types as text."""
    numeric = all(isinstance(t, T.NumericType) for t in (own, other))
    if numeric and any(isinstance(t, (T.FloatType, T.DoubleType)) for t in (own, other)):
        return c.cast("double") + F.lit(0.0)     # makes -0.0 plain zero
    if own == other:
        return c
    if numeric:
        scale = max(t.scale if isinstance(t, T.DecimalType) else 0 for t in (own, other))
        return c.cast(T.DecimalType(38, scale))
    return iso_value(c, own)


def differences(source: DataFrame, target: DataFrame, key: list[str]) -> DataFrame:
    """Where ``target`` differs from ``source``: one row per value of the ``key`` columns with

    * ``missing``: source rows that the target lacks; a row that is there three times in the source and
      once in the target is missing twice,
    * ``extra``: target rows that the source lacks,
    * ``columns``: columns whose values differ between the two sides of that key, repeats counted.

    Rows are equal if all columns of the source are; NULL equals NULL, in the key as well. The target
    may have its columns in another order and in other types. Each value travels as a 64-bit hash, so
    rows of any width take the same little room, and equal rows of both sides cancel out in the first
    aggregation. A key that many rows share is spread by the other hashes there."""
    names = source.columns
    own, other = ({f.name: f.dataType for f in df.schema.fields} for df in (source, target))
    hashes = [f"__h{i}" for i in range(len(names))]

    def side(df: DataFrame, types, against, sign: int) -> DataFrame:
        values = [comparable(F.col(q(c)), types[c], against[c]) for c in names]
        return df.select(*[F.col(q(c)).cast(own[c]).alias(f"__k{i}") for i, c in enumerate(key)],
                         *[F.xxhash64(v.isNull(), v).alias(h) for v, h in zip(values, hashes, strict=True)], F.lit(sign).alias("__n"))

    keys = [f"__k{i}" for i in range(len(key))]
    rows = side(source, own, other, 1).union(side(target, other, own, -1))
    unequal = rows.groupBy(*keys, *hashes).agg(F.sum("__n").alias("__n")).filter("__n != 0")
    # a column's values are the same if their hashes add up to the same; halves can't overflow
    halves = [F.sum(F.col("__n") * half(F.col(h))) for h in hashes
              for half in (lambda x: x.bitwiseAND(F.lit(0xFFFFFFFF)), lambda x: F.shiftrightunsigned(x, 32))]
    sums = unequal.groupBy(*keys).agg(F.sum(F.greatest("__n", F.lit(0))).alias("missing"), F.sum(F.greatest(-F.col("__n"), F.lit(0))).alias("extra"),
                                      F.array(*halves).alias("__sums"))
    changed = F.array(*[F.when((F.col("__sums")[2 * i] != 0) | (F.col("__sums")[2 * i + 1] != 0), F.lit(c)) for i, c in enumerate(names)])
    return sums.select(*[F.col(k).alias(c) for k, c in zip(keys, key, strict=True)], "missing", "extra", F.array_compact(changed).alias("columns"))
