"""Split tables into the rows that a target with all its constraints accepts, and the rows it refuses.

Rows leave for one reason each, in this order:

* ``type``: a value does not fit its declared type.
* ``null``: a NULL in a NOT NULL or key column.
* ``orphan``: a foreign key without NULL parts matches no row still in its parent table. A
  row that leaves may orphan others, so this repeats until nothing more leaves. Rows that refer to
  themselves, or to each other in a circle, stay.
* ``duplicate``: of the remaining rows with one primary key, all but one.

The orphans are what lies outside the greatest set of rows whose references all hold. To find it,
rows are reduced to the keys that they hold and need, with their number. Each key has a count of
the rows that hold it. A round looks only for rows that need a key whose last row just left,
and takes them off the counts of their own keys. Rows themselves are read again only at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableshift import session
from tableshift.functions.text import iso_value
from tableshift.operators.checks import key_array, union_reports
from tableshift.operators.conform import conform, conform_column, one_pass
from tableshift.operators.conform import quote_identifier as q
from tableshift.operators.skew import join_keys
from tableshift.spec import ForeignKey, TableSpec

REASON, ROW = "__reason", "__row"


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _judged(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` with ``REASON``: ``type`` or ``null`` where a row fails by itself, else NULL."""
    types = {f.name: f.dataType for f in df.schema.fields}
    unfit = _any([conform_column(F.col(q(c.name)), types[c.name], c)[1].isNotNull() for c in spec.columns])
    empty = _any([F.col(q(c)).isNull() for c in {*spec.not_null, *spec.primary_key}])
    columns = [F.col(q(c)) for c in spec.names]
    return one_pass(df, [*columns, F.when(unfit, "type").when(empty, "null").alias(REASON)])


def _key(df: DataFrame, columns, target: int) -> Column:
    """A key that a row holds or needs: which columns of which table, and their values as text.
    NULL if a part is."""
    parts = [iso_value(F.col(q(c)), df.schema[c].dataType) for c in columns]
    return F.when(~_any([F.col(q(c)).isNull() for c in columns]), F.struct(F.lit(target).alias("of"), F.array(*parts).alias("value")))


def missing_keys(tables: dict[str, DataFrame], fks: list[ForeignKey]) -> DataFrame:
    """Keys without a row in the greatest set of rows whose references all hold: ``key``, of those
    that some row of ``tables`` needs. A key's ``of`` is the place of its columns in ``targets(fks)``."""
    targets = target_columns(fks)
    spark = next(iter(tables.values())).sparkSession
    reduced = []
    for name, df in tables.items():
        holds = [_key(df, columns, i) for i, (of, columns) in enumerate(targets) if of == name]
        needs = [_key(df, fk.columns, targets.index((fk.ref_table, fk.ref_columns))) for fk in fks if fk.table == name]
        if holds or needs:
            empty = F.array().cast("array<struct<of:int,value:array<string>>>")
            reduced.append(df.select(F.array_compact(F.array(*holds)).alias("holds") if holds else empty.alias("holds"),
                                     F.array_compact(F.array(*needs)).alias("needs") if needs else empty.alias("needs"))
                           .groupBy("holds", "needs").agg(F.count("*").alias("rows")))
    groups = session.stored_with_ids(reduce(DataFrame.unionByName, reduced), "key-groups", "group")
    held = session.stored(groups.select(F.explode("holds").alias("key"), "rows").groupBy("key").agg(F.sum("rows").alias("rows")), "held-keys")
    needed = groups.select(F.explode("needs").alias("key"), "group", "holds", "rows")

    # each round appends what it finds to a folder of its own under these two
    gone, left = session.scratch_dir(spark, "gone-keys"), session.scratch_dir(spark, "left-groups")
    fresh = needed.select("key").distinct().join(held, "key", "left_anti")
    turn = 0
    while True:
        fresh.write.parquet(f"{gone}/turn={turn}")
        now = spark.read.schema(fresh.schema).parquet(f"{gone}/turn={turn}")
        if now.isEmpty():
            return spark.read.schema(fresh.schema).parquet(gone)
        hit = needed.join(now, "key", "left_semi").filter(F.size("holds") > 0).select("group", "holds", "rows").dropDuplicates(["group"])
        if turn:
            hit = hit.join(spark.read.schema(hit.schema).parquet(left), "group", "left_anti")
        hit.write.parquet(f"{left}/turn={turn}")
        lost = spark.read.schema(hit.schema).parquet(left).select(F.explode("holds").alias("key"), F.col("rows").alias("lost"))
        touched = spark.read.schema(hit.schema).parquet(f"{left}/turn={turn}").select(F.explode("holds").alias("key")).distinct()
        fresh = (lost.join(touched, "key", "left_semi").groupBy("key").agg(F.sum("lost").alias("lost"))
                 .join(held, "key").filter("lost = rows").select("key"))
        turn += 1


def target_columns(fks: list[ForeignKey]) -> list[tuple[str, tuple[str, ...]]]:
    """The referenced columns of each table, once each."""
    return sorted({(fk.ref_table, fk.ref_columns) for fk in fks})


def _orphans(df: DataFrame, missing: DataFrame, fks: list[ForeignKey], targets) -> DataFrame:
    """``df`` with ``REASON`` set where a reference is in ``missing``."""
    for fk in fks:
        of = targets.index((fk.ref_table, fk.ref_columns))
        keys = missing.filter(F.col("key.of") == of).select(F.col("key").alias("__key"), F.lit(True).alias("__hit"))
        judged = df.withColumn("__key", F.when(F.col(REASON).isNull(), _key(df, fk.columns, of)))
        df = join_keys(judged, keys, ["__key"], "left").select(
            *[F.col(q(c)) for c in df.columns if c != REASON], F.when(F.col("__hit"), "orphan").otherwise(F.col(REASON)).alias(REASON))
    return df


def _repeated(df: DataFrame, key) -> DataFrame:
    """``df`` with ``REASON`` set on all rows but one of each primary key."""
    first = session.stored(df.filter(F.col(REASON).isNull()).groupBy(*[q(c) for c in key]).agg(
        F.min(ROW).alias("__first"), F.count("*").alias("__n")).filter("__n > 1").drop("__n"), "repeated-keys")
    again = F.col(REASON).isNull() & F.col("__first").isNotNull() & (F.col("__first") != F.col(ROW))
    return join_keys(df, first, key, "left").select(
        *[F.col(q(c)) for c in df.columns if c != REASON], F.when(again, "duplicate").otherwise(F.col(REASON)).alias(REASON))


def quarantine(tables: dict[str, DataFrame], specs: dict[str, TableSpec], out: str) -> DataFrame:
    """Write the accepted rows of each table, typed as declared, to ``<out>/accepted/<table>``, and
    the refused ones, unchanged and with their ``reason``, to ``<out>/refused/<table>``.

    Foreign keys to tables that are not given are not judged. Returns ``table_name``, ``reason``,
    ``key`` (primary key, empty
    for a table without one) and ``rows``: the number of refused rows with that key."""
    spark = next(iter(tables.values())).sparkSession
    fks = [fk for name in tables for fk in specs[name].foreign_keys if fk.ref_table in tables]
    judged = {name: session.stored_with_ids(_judged(df, specs[name]), f"{name}-judged", ROW) for name, df in tables.items()}
    if fks:
        missing = missing_keys({n: df.filter(F.col(REASON).isNull()) for n, df in judged.items()}, fks)
    reports = []
    for name, df in judged.items():
        spec = specs[name]
        if own := [fk for fk in fks if fk.table == name]:
            df = _orphans(df, missing, own, target_columns(fks))
        if spec.primary_key:
            df = _repeated(df, list(spec.primary_key))
        conform(df.filter(F.col(REASON).isNull()), spec)[0].write.parquet(f"{out}/accepted/{name}")
        refused = df.filter(F.col(REASON).isNotNull()).select(*[q(c) for c in spec.names], F.col(REASON).alias("reason"))
        refused.write.parquet(f"{out}/refused/{name}")
        refused = spark.read.schema(refused.schema).parquet(f"{out}/refused/{name}")
        key = key_array(refused, list(spec.primary_key)) if spec.primary_key else F.array().cast("array<bigint>")
        reports.append(refused.select(F.lit(name).alias("table_name"), "reason", key.alias("key"))
                       .groupBy("table_name", "reason", "key").agg(F.count("*").alias("rows")))
    return union_reports(reports)
