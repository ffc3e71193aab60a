"""Pre-load checks of declared rules: NOT NULL, primary keys, unique indexes and
foreign keys, reported as DataFrames before the target database rejects the load.

Every check aggregates before it joins. Counting per key value first (with Spark's
map-side partial aggregation) collapses a hot key -- one ward holding a tenth of all
visits, one NULL id on a percent of rows -- to one row per task before any shuffle, so
no task receives a skewed group and the joins that follow see distinct keys only. The
aggregated keys pass through ``one_pass`` so the optimiser cannot move the join back
below the aggregation onto the raw rows.
Rows are never dropped or changed: the checks only read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableshift import session
from tableshift.functions.text import iso_value
from tableshift.operators.conform import conform_column, one_pass
from tableshift.operators.conform import quote_identifier as q
from tableshift.operators.skew import join_keys
from tableshift.spec import ForeignKey, TableSpec

SHORT_TEXT = 64     # declared width up to which key text is shuffled as it is


def union_reports(frames: list[DataFrame]) -> DataFrame:
    """All rows; where some keys are text and others integers, all become text."""
    if len({f.schema["key"].dataType.simpleString() for f in frames if "key" in f.columns}) > 1:
        frames = [f.withColumn("key", F.col("key").cast("array<string>")) for f in frames]
    return reduce(DataFrame.unionByName, frames)


def null_audit(df: DataFrame, spec: TableSpec) -> DataFrame:
    """NULL count per NOT NULL column (zero counts included), in one pass."""
    columns = spec.not_null
    if not columns:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, null_rows bigint")
    counts = df.agg(*[F.count_if(F.col(q(c)).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_rows"))
                      for i, c in enumerate(columns)])
    return counts.select(F.inline(pairs)).select(F.lit(spec.name).alias("table_name"), "column_name",
                                                 F.col("null_rows").cast("bigint"))


def null_audits(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    return union_reports([null_audit(tables[name], specs[name]) for name in tables])


def row_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``rows``, those ``rejected`` because a value does not fit its type, and the ``null_cells`` in NOT
    NULL columns, from one pass over the columns that can fail."""
    types = {f.name: f.dataType for f in df.schema.fields}
    kinds = [conform_column(F.col(q(c.name)), types[c.name], c)[1].isNotNull() for c in spec.columns]
    nulls = reduce(lambda a, b: a + b, [F.col(q(c)).isNull().cast("bigint") for c in spec.not_null], F.lit(0).cast("bigint"))
    return df.agg(F.count("*").alias("rows"), F.count_if(reduce(lambda a, b: a | b, kinds, F.lit(False))).alias("rejected"),
                  F.coalesce(F.sum(nulls), F.lit(0)).alias("null_cells")).select(F.lit(spec.name).alias("table_name"), "*")


def key_array(df: DataFrame, names: list[str]) -> Column:
    """Key columns of ``df`` as one array: of integers if all are, else of text."""
    types = [df.schema[n].dataType for n in names]
    if all(isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)) for t in types):
        return F.array(*[F.col(q(n)).cast("bigint") for n in names])
    return F.array(*[iso_value(F.col(q(n)), t) for n, t in zip(names, types)])


def _repeated(keys: DataFrame, columns, spec: TableSpec) -> DataFrame:
    """Values of ``keys`` that several rows hold or that have a NULL part, with their ``count``.

    Where one of the ``columns`` may hold long text, rows are first counted by a 128-bit mark of
    their key, so that only text which occurs again is shuffled and compared."""
    parts = [F.col(c) for c in keys.columns]
    any_null = reduce(lambda a, b: a | b, [p.isNull() for p in parts])
    declared = {c.name: c for c in spec.columns}
    long = [isinstance(keys.schema[k].dataType, (T.StringType, T.BinaryType)) and not 0 < (c in declared and declared[c].max_chars or 0) <= SHORT_TEXT
            for k, c in zip(keys.columns, columns, strict=True)]
    if any(long):
        marks = ["__mark0", "__mark1"]
        marked = keys.withColumns({m: F.xxhash64(F.lit(i), *parts) for i, m in enumerate(marks)})
        again = session.stored(marked.groupBy(*marks).count().filter("count > 1").select(*marks), "repeated-marks")
        held = join_keys(marked.filter(~any_null), again, marks, "left_semi")
        keys = held.unionByName(marked.filter(any_null)).select(*parts)
    return keys.groupBy(*parts).count().filter((F.col("count") > 1) | any_null)


def pk_violations(df: DataFrame, spec: TableSpec, key=None) -> DataFrame:
    """Primary-key values held by more than one row or with a NULL part. NULL parts
    group together; ``rows`` counts every row of the group, exact repeats included."""
    key = list(key or spec.primary_key)
    if not key:
        raise ValueError(f"{spec.name} has no primary key")
    parts = [F.col(f"__k{i}") for i in range(len(key))]
    any_null = reduce(lambda a, b: a | b, [p.isNull() for p in parts])
    keys = df.select(*[F.col(q(c)).alias(f"__k{i}") for i, c in enumerate(key)])
    return (_repeated(keys, key, spec)
            .select(F.lit(spec.name).alias("table_name"), key_array(keys, keys.columns).alias("key"),
                    F.when(any_null, "null").otherwise("duplicate").alias("reason"),
                    F.col("count").alias("rows")))


def unique_violations(df: DataFrame, spec: TableSpec, indexes=None) -> DataFrame:
    """Values repeated under each unique index. Rows with a NULL in an index column
    never collide. ``key`` holds the values as text in index column order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    frames = []
    for index in indexes if indexes is not None else [i for i in spec.indexes if i.unique]:
        cols = [name for name, _ in index.columns]
        parts = [F.col(f"__k{i}") for i in range(len(cols))]
        frames.append(
            _repeated(df.select(*[F.col(q(c)).alias(f"__k{i}") for i, c in enumerate(cols)]).dropna(), cols, spec)
            .select(F.lit(spec.name).alias("table_name"), F.lit(index.name).alias("index_name"),
                    F.array(*[iso_value(p, types[c]) for p, c in zip(parts, cols)]).alias("key"),
                    F.col("count").alias("rows")))
    if not frames:
        return df.sparkSession.createDataFrame(
            [], "table_name string, index_name string, key array<string>, rows bigint")
    return union_reports(frames)


def fk_orphans(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Child key values that match no parent key, with the number of child rows holding
    each. A child key with a NULL part is exempt; a NULL parent part matches nothing."""
    keys = [f"__k{i}" for i in range(len(fk.columns))]
    child_keys = one_pass(child.select(*[F.col(q(c)).alias(k) for c, k in zip(fk.columns, keys)])
                          .dropna().groupBy(*keys).count(), [*keys, "count"])
    parent_keys = parent.select(*[F.col(q(c)).alias(k) for c, k in zip(fk.ref_columns, keys)]).dropna().distinct()
    return (child_keys.join(parent_keys, keys, "left_anti")
            .select(F.lit(fk.name).alias("fk_name"), F.lit(fk.table).alias("table_name"),
                    key_array(child_keys, keys).alias("key"), F.col("count").alias("rows")))


def all_fk_orphans(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """``fk_orphans`` for every declared foreign key between the given tables."""
    frames = [fk_orphans(tables[fk.table], tables[fk.ref_table], fk)
              for spec in specs.values() for fk in spec.foreign_keys
              if fk.table in tables and fk.ref_table in tables]
    return union_reports(frames)


def orphan_rows(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Child rows whose foreign key matches no parent key (NULL parts exempt).

    The dangling key values are found on distinct keys first and stored; only then are child
    rows matched against them, without a shuffle where they are few. Else a dangling key that
    holds a large share of the child rows is spread over many tasks. A hot key that does have a
    parent never reaches the row-level join at all."""
    keys = [f"__k{i}" for i in range(len(fk.columns))]
    child_keys = one_pass(child.select(*[F.col(q(c)).alias(k) for c, k in zip(fk.columns, keys)])
                          .dropna().distinct(), keys)
    parent_keys = parent.select(*[F.col(q(c)).alias(k) for c, k in zip(fk.ref_columns, keys)]).dropna().distinct()
    dangling = session.stored(child_keys.join(parent_keys, keys, "left_anti").select(
        *[F.col(k).alias(c) for k, c in zip(keys, fk.columns)]), "dangling-keys")
    found = join_keys(child, dangling, fk.columns, "left_semi")
    return found.select(*[F.col(q(c)) for c in child.columns])
