"""Referential actions: carry deletes and key changes through foreign keys.

``apply_delete`` removes a batch of parent keys and follows ``ON DELETE`` actions down
the key graph; ``apply_key_update`` maps old keys to new ones and follows ``ON UPDATE``.
CASCADE deletes or re-keys the child rows, SET NULL blanks their reference, RESTRICT
and NO ACTION report the child rows that block the change. If anything blocks, the
tables are returned unchanged together with the blocking rows.

Cascades through the key graph run in rounds: each round finds the child keys reached
from the previous round's newly deleted keys (a semi-join), drops keys already deleted
(an anti-join), and checkpoints the small frontier; the loop ends when a round adds
nothing. A table that refers to itself is followed to the bottom at once (see
``hierarchy``), so the rounds number as many as the tables in a row, not as the levels of
a hierarchy. Joins that must see every child row
go through ``salted_join``, so a key holding a large share of the child rows is spread
over many tasks instead of landing in one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift import session
from tableshift.operators.checks import key_array, union_reports
from tableshift.operators.conform import one_pass
from tableshift.operators.hierarchy import descendants
from tableshift.operators.skew import hot_keys, salted_join
from tableshift.operators.conform import quote_identifier as q
from tableshift.spec import ForeignKey, TableSpec


@dataclass
class ActionResult:
    tables: dict[str, DataFrame]
    blocking: DataFrame
    blocked: bool
    deleted: dict[str, DataFrame]


def _blocking_schema(spark):
    return spark.createDataFrame([], "fk_name string, table_name string, key array<bigint>, rows bigint")


def _keys(df: DataFrame, columns, names) -> DataFrame:
    return df.select(*[F.col(q(c)).alias(n) for c, n in zip(columns, names)])


def _blocking(child: DataFrame, fk: ForeignKey, parent_keys: DataFrame) -> DataFrame:
    """Child rows referencing ``parent_keys`` under ``fk``, counted per key."""
    names = [f"__k{i}" for i in range(len(fk.columns))]
    counts = one_pass(_keys(child, fk.columns, names).dropna().groupBy(*names).count(), [*names, "count"])
    hit = counts.join(_keys(parent_keys, fk.ref_columns, names).distinct(), names, "left_semi")
    return hit.select(F.lit(fk.name).alias("fk_name"), F.lit(fk.table).alias("table_name"),
                      key_array(hit, names).alias("key"),
                      F.col("count").alias("rows"))


def _union(frames, spark):
    return union_reports(frames) if frames else _blocking_schema(spark)


def _referenced(tables, gone: DataFrame, key, fk: ForeignKey) -> DataFrame:
    """Values of the columns that ``fk`` references, in the deleted rows of its parent. They
    are looked up in the parent where they are not part of its key."""
    if set(fk.ref_columns) <= set(gone.columns):
        return gone
    return salted_join(tables[fk.ref_table], gone, key, "left_semi").select(*[q(c) for c in fk.ref_columns]).distinct()


def _key_columns(spec: TableSpec, fks, table) -> list[str]:
    """Columns whose deleted values must be tracked for ``table``: its primary key, or
    the columns other tables reference."""
    if spec.primary_key:
        return list(spec.primary_key)
    refs = [fk.ref_columns for fk in fks if fk.ref_table == table]
    return list(refs[0]) if refs else []


def _with_dependants(df: DataFrame, keys: DataFrame, own: list[ForeignKey]) -> DataFrame:
    """``keys`` of ``df`` and all keys below them by the foreign keys ``own`` of ``df`` to itself."""
    node = F.struct(*[F.col(q(c)) for c in keys.columns])
    links = [df.select(node.alias("node"), F.when(reduce(lambda a, b: a & b, [F.col(q(c)).isNotNull() for c in fk.columns]), F.struct(
        *[F.col(q(fk.columns[fk.ref_columns.index(k)])).cast(df.schema[k].dataType).alias(k) for k in keys.columns])).alias("parent")) for fk in own]
    typed = F.struct(*[F.col(q(k)).cast(df.schema[k].dataType).alias(k) for k in keys.columns])
    below = descendants(reduce(DataFrame.union, links), keys.select(typed.alias("node")))
    return below.select(*[F.col("node")[k].cast(keys.schema[k].dataType).alias(k) for k in keys.columns]).dropna()


def apply_delete(tables: dict[str, DataFrame], specs: dict[str, TableSpec], table: str, keys: DataFrame,
                 fks=None) -> ActionResult:
    """Delete the rows of ``table`` whose key is in ``keys`` (columns named as the
    table's key) and carry the delete through ``fks`` (default: every declared key).

    ``table`` loses every row with a deleted key; other tables lose the rows whose reference
    matches a deleted parent row. A key that several rows share counts as deleted below it
    once one of them is. A key may reference any unique columns of its parent.
    """
    spark = keys.sparkSession
    fks = list(fks if fks is not None else [fk for s in specs.values() for fk in s.foreign_keys])
    fks = [fk for fk in fks if fk.table in tables and fk.ref_table in tables]
    tracked = {table} | {fk.ref_table for fk in fks}  # tables whose deleted keys other tables may reference
    key_cols = {t: _key_columns(specs[t], fks, t) for t in tracked}
    inner = {t: [fk for fk in fks if fk.on_delete == "CASCADE" and fk.table == fk.ref_table == t and set(fk.ref_columns) == set(key_cols[t])]
             for t in tracked}

    def whole(t: str, some: DataFrame) -> DataFrame:
        return _with_dependants(tables[t], some, inner[t]) if inner[t] else some

    first = keys.select(*[q(c) for c in key_cols[table]]).dropna().distinct()
    deleted = {table: session.reliable_checkpoint(whole(table, first))}
    frontier = dict(deleted)
    hot = {}  # hot child keys per cascading foreign key, found once
    while frontier:  # ends by itself: each round adds keys to the deleted ones
        reached: dict[str, list[DataFrame]] = {}
        for fk in fks:
            if fk.on_delete != "CASCADE" or fk.ref_table not in frontier or fk.table not in tracked or fk in inner[fk.table]:
                continue
            gone = _referenced(tables, frontier[fk.ref_table], key_cols[fk.ref_table], fk)
            parent_keys = _keys(gone, fk.ref_columns, fk.columns)
            if fk.name not in hot:
                hot[fk.name] = hot_keys(tables[fk.table], fk.columns)
            rows = salted_join(tables[fk.table], parent_keys.distinct(), fk.columns, "left_semi", hot=hot[fk.name])
            reached.setdefault(fk.table, []).append(rows.select(*[q(c) for c in key_cols[fk.table]]))
        frontier = {}
        for t, frames in reached.items():
            fresh = whole(t, reduce(DataFrame.unionByName, frames).dropna().distinct())
            if t in deleted:
                fresh = fresh.join(deleted[t], key_cols[t], "left_anti")
            fresh = session.reliable_checkpoint(fresh)
            if fresh.isEmpty():
                continue
            frontier[t] = fresh
            deleted[t] = session.reliable_checkpoint(deleted[t].unionByName(fresh)) if t in deleted else fresh

    new_tables = dict(tables)
    new_tables[table] = _same_columns(salted_join(tables[table], deleted[table], key_cols[table], "left_anti"), tables[table])
    blocking, set_null, referenced = [], {}, {}
    for fk in fks:
        if fk.ref_table not in deleted:
            continue
        gone = referenced[fk] = _referenced(tables, deleted[fk.ref_table], key_cols[fk.ref_table], fk)
        if fk.on_delete == "CASCADE":
            child_keys = _keys(gone, fk.ref_columns, fk.columns).distinct()
            new_tables[fk.table] = _same_columns(
                salted_join(new_tables[fk.table], child_keys, fk.columns, "left_anti"), tables[fk.table])
        elif fk.on_delete == "SET_NULL":
            set_null.setdefault(fk.table, []).append(fk)
        elif fk.on_delete == "RESTRICT":
            blocking.append(_blocking(tables[fk.table], fk, gone))
    for fk in fks:  # NO ACTION is judged after the cascades, on the rows that remain
        if fk.on_delete == "NO_ACTION" and fk.ref_table in deleted:
            blocking.append(_blocking(new_tables[fk.table], fk, referenced[fk]))
    for t, t_fks in set_null.items():
        new_tables[t] = _set_null(new_tables[t], t_fks, referenced)
    return _finish(tables, new_tables, blocking, deleted, spark)


def _same_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` with the columns of ``like`` in their order (a join on named keys puts
    the keys first)."""
    return df.select(*[F.col(q(c)) for c in like.columns])


def _set_null(child: DataFrame, fks, referenced) -> DataFrame:
    out = child
    for i, fk in enumerate(fks):
        flag = f"__hit{i}"
        hit = _keys(referenced[fk], fk.ref_columns, fk.columns).distinct().withColumn(flag, F.lit(True))
        out = salted_join(out, hit, fk.columns, "left")
        blank = {c: F.lit(None).cast(child.schema[c].dataType) for c in fk.columns}
        out = out.select(*[F.when(F.col(flag), blank[c]).otherwise(F.col(q(c))).alias(c) if c in blank
                           else F.col(q(c)) for c in child.columns])
    return out


def _finish(tables, new_tables, blocking, deleted, spark) -> ActionResult:
    blocking_df = _union(blocking, spark)
    if blocking:
        blocking_df = session.reliable_checkpoint(blocking_df)
        if not blocking_df.isEmpty():
            return ActionResult(dict(tables), blocking_df, True, deleted)
    return ActionResult(new_tables, blocking_df, False, deleted)


def apply_key_update(tables: dict[str, DataFrame], specs: dict[str, TableSpec], table: str, mapping: DataFrame,
                     fks=None) -> ActionResult:
    """Re-key rows of ``table``: ``mapping`` has ``old_<c>`` and ``new_<c>`` for each key
    column ``c``, one row per old key. ``ON UPDATE`` CASCADE gives referencing rows the
    new key, SET NULL blanks the reference, RESTRICT and NO ACTION report the rows that
    reference an old key. A change carried into columns that other tables reference goes on
    to those, level by level. Two new keys for one old key are an error."""
    spark = mapping.sparkSession
    key = list(specs[table].primary_key)
    fks = list(fks if fks is not None else [fk for s in specs.values() for fk in s.foreign_keys])
    fks = [fk for fk in fks if fk.table in tables and fk.ref_table in tables]
    old, new = [f"old_{c}" for c in key], [f"new_{c}" for c in key]
    mapping = session.reliable_checkpoint(mapping.select(*old, *new).distinct())
    if not mapping.groupBy(*old).count().filter("count > 1").isEmpty():
        raise ValueError(f"{table}: the mapping gives an old key several new ones")
    first_keys = mapping.select(*[F.col(o).alias(c) for o, c in zip(old, key)])
    changes, steps, blocking = [(table, key, mapping)], [(table, key, key, mapping, "CASCADE")], []
    while changes:
        parent, columns, moved = changes.pop()
        for fk in [fk for fk in fks if fk.ref_table == parent and set(fk.ref_columns) & set(columns)]:
            pairs = _moved_references(tables[parent], columns, moved, fk.ref_columns)
            if fk.on_update not in ("CASCADE", "SET_NULL"):
                blocking.append(_blocking(tables[fk.table], fk, pairs.select(*[F.col(f"old_{c}").alias(c) for c in fk.ref_columns])))
                continue
            steps.append((fk.table, list(fk.columns), list(fk.ref_columns), pairs, fk.on_update))
            below = [x for x in fks if x.ref_table == fk.table and set(x.ref_columns) & set(fk.columns)]
            if fk.on_update == "CASCADE" and below:
                carried = pairs.select(*[F.col(f"{side}_{r}").alias(f"{side}_{c}") for side in ("old", "new")
                                         for r, c in zip(fk.ref_columns, fk.columns)])
                carried = session.reliable_checkpoint(carried.join(
                    tables[fk.table].select(*[F.col(q(c)).alias(f"old_{c}") for c in fk.columns]).distinct(),
                    [f"old_{c}" for c in fk.columns], "left_semi").filter(
                        reduce(lambda x, y: x | y, [F.col(f"old_{c}") != F.col(f"new_{c}") for c in fk.columns])))
                if not carried.isEmpty():
                    changes.append((fk.table, list(fk.columns), carried))
    blocked = _finish(tables, tables, blocking, {table: first_keys}, spark)
    if blocked.blocked:
        return blocked
    new_tables = dict(tables)
    for name, columns, of, moved, action in steps:
        new_tables[name] = _remap(new_tables[name], columns, of, moved, action)
    return ActionResult(new_tables, blocked.blocking, False, {table: first_keys})


def _moved_references(parent: DataFrame, columns, moved: DataFrame, wanted) -> DataFrame:
    """Old and new values of the columns ``wanted`` of a parent whose ``columns`` change as
    ``moved`` says: one row per old value."""
    if list(columns) == list(wanted):
        return moved
    rows = parent.select(*{q(c): None for c in [*columns, *wanted]}).distinct()
    renamed = moved.select(*[F.col(f"old_{c}").alias(c) for c in columns], *[f"new_{c}" for c in columns])
    return rows.join(renamed, list(columns)).select(
        *[F.col(q(c)).alias(f"old_{c}") for c in wanted],
        *[F.col(f"new_{c}" if c in columns else q(c)).alias(f"new_{c}") for c in wanted]).distinct()


def _remap(df: DataFrame, columns, key, mapping: DataFrame, action: str) -> DataFrame:
    """Replace ``columns`` matching an old key by the new key (or NULL)."""
    m = mapping.select(*[F.col(f"old_{k}").alias(c) for k, c in zip(key, columns)],
                       *[F.col(f"new_{k}").alias(f"__new{i}") for i, k in enumerate(key)],
                       F.lit(True).alias("__mapped"))
    joined = salted_join(df, m, columns, "left")
    pos = {c: i for i, c in enumerate(columns)}
    out = []
    for c in df.columns:
        if c in pos:
            replacement = F.lit(None) if action == "SET_NULL" else F.col(f"__new{pos[c]}")
            out.append(F.when(F.col("__mapped"), replacement.cast(df.schema[c].dataType))
                       .otherwise(F.col(q(c))).alias(c))
        else:
            out.append(F.col(q(c)))
    return joined.select(*out)
