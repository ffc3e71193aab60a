"""Column order and declared types.

``project_columns`` puts a table's columns into a declared or a dump's order;
``conform`` casts every column to the Spark type of its declared source type and sends
rows that fail a cast, a width or a precision to a rejects DataFrame with one reason
per failing column. Both are narrow projections: no shuffle, one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableshift.functions import text
from tableshift.functions import types as st
from tableshift.spec import ColumnSpec, TableSpec

NUMERIC_SPARK = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)


def quote_identifier(name: str) -> str:
    """A Spark SQL identifier for any column name, keeping its case."""
    return "`" + name.replace("`", "``") + "`"


def target_identifier(name: str) -> str:
    """A PostgreSQL identifier for any column name, keeping its case."""
    return '"' + name.replace('"', '""') + '"'


def project_columns(df: DataFrame, columns) -> DataFrame:
    """``df`` with exactly ``columns`` in that order; an unknown name is an error."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    return df.select(*[F.col(quote_identifier(c)) for c in columns])


def conform_column(c: Column, source: T.DataType, col: ColumnSpec) -> tuple[Column, Column]:
    """Typed value and failure kind (NULL, ``cast``, ``width`` or ``precision``)."""
    target = col.spark_type
    lt = col.logical_type
    if isinstance(source, T.StringType):
        return text.parse_text(c, col)
    if lt in st.TEXT_TYPES or not col.supported:
        value = c.cast("string") if not isinstance(source, T.StringType) else c
        kind = F.when(F.char_length(value) > col.max_chars, "width") if col.max_chars else F.lit(None).cast("string")
        return value, kind
    if source == target:
        return c, F.lit(None).cast("string")
    value = c.try_cast(target)
    failed = c.isNotNull() & value.isNull()
    if isinstance(target, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)) and isinstance(
            source, (T.DecimalType, T.FloatType, T.DoubleType)):
        failed = failed | (value != c)  # a fraction would be cut off
    numeric_to_numeric = isinstance(source, NUMERIC_SPARK) and isinstance(target, NUMERIC_SPARK)
    if numeric_to_numeric and isinstance(source, (T.FloatType, T.DoubleType)):
        kind = F.when(failed & (F.isnan(c) | (F.abs(c) == float("inf"))), "cast").when(failed, "precision")
    else:
        kind = F.when(failed, "precision" if numeric_to_numeric else "cast")
    return value, kind


def one_pass(df: DataFrame, columns) -> DataFrame:
    """``df.select(*columns)`` evaluated once per row.

    A filter on a computed column is normally pushed below the projection with the
    column's expression substituted, so every consumer would recompute an expensive
    parse. Generating the row through ``inline`` keeps the projection a boundary: the
    expressions run once and later filters read their results.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def reasons_column(kinds: list[tuple[str, Column]]) -> Column:
    """``array<string>`` of ``<column>:<kind>`` in column order, empty when all pass."""
    if not kinds:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(k.isNotNull(), F.concat(F.lit(name + ":"), k)) for name, k in kinds]))


def conform(df: DataFrame, spec: TableSpec, keep=()) -> tuple[DataFrame, DataFrame]:
    """Cast ``df`` to ``spec``.

    Returns ``(good, rejects)``: ``good`` holds ``keep`` columns plus the declared
    columns typed to the spec, for rows without any failure; ``rejects`` holds ``keep``
    plus the declared columns unchanged and ``reasons``. Declared columns missing from
    ``df`` are an error (add them first with ``apply_defaults``).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c.name for c in spec.columns if c.name not in types]
    if missing:
        raise ValueError(f"{spec.name}: columns missing from the data: {missing}")
    values, kinds = [], []
    for i, col in enumerate(spec.columns):
        value, kind = conform_column(F.col(quote_identifier(col.name)), types[col.name], col)
        values.append(value.alias(f"__v{i}"))
        kinds.append((col.name, kind))
    keep_cols = [F.col(quote_identifier(k)) for k in keep]
    originals = [F.col(quote_identifier(c.name)) for c in spec.columns]
    staged = one_pass(df, [*keep_cols, *originals, *values, reasons_column(kinds).alias("__reasons")])
    good = staged.filter(F.size("__reasons") == 0).select(
        *keep_cols, *[F.col(f"__v{i}").alias(c.name) for i, c in enumerate(spec.columns)])
    rejects = staged.filter(F.size("__reasons") > 0).select(*keep_cols, *originals, F.col("__reasons").alias("reasons"))
    return good, rejects
