"""Rows that a target refuses, against a plain loop that removes them one by one."""

import os
from collections import Counter
from random import Random

from tableshift.operators import checks, skew
from tableshift.operators.quarantine import quarantine
from tableshift.plans import clinic
from tableshift.spec import ColumnSpec, ForeignKey, TableSpec

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "odd")

PLACE = TableSpec("place", (ColumnSpec("a", "integer", nullable=False), ColumnSpec("b", "varchar", 2), ColumnSpec("head", "integer")),
                  primary_key=("a", "b"), foreign_keys=(ForeignKey("f1", "place", ("head",), "person", ("id",)),))
PERSON = TableSpec("person", (ColumnSpec("id", "integer"), ColumnSpec("boss", "integer"), ColumnSpec("a", "integer"), ColumnSpec("b", "varchar", 2)),
                   primary_key=("id",), foreign_keys=(ForeignKey("f2", "person", ("boss",), "person", ("id",)),
                                                      ForeignKey("f3", "person", ("a", "b"), "place", ("a", "b"))))
NOTE = TableSpec("note", (ColumnSpec("id", "integer"), ColumnSpec("a", "integer"), ColumnSpec("b", "varchar", 2), ColumnSpec("who", "integer", nullable=False)),
                 primary_key=("id",), foreign_keys=(ForeignKey("f4", "note", ("a", "b"), "place", ("a", "b")),
                                                    ForeignKey("f5", "note", ("who",), "person", ("id",))))
SPECS = {s.name: s for s in (PLACE, PERSON, NOTE)}
SCHEMAS = {"place": "a int, b string, head int", "person": "id int, boss int, a int, b string", "note": "id int, a int, b string, who int"}


def refused(tables):
    """Reason and key of each refused row, found by removing rows until all references hold."""
    out, kept = Counter(), {}
    for name, rows in tables.items():
        kept[name] = []
        for row in rows:
            r = dict(zip(SPECS[name].names, row, strict=True))
            key = tuple(None if r[c] is None else str(r[c]) for c in SPECS[name].primary_key)
            reason = "type" if len(r.get("b") or "") > 2 else "null" if None in key or name == "note" and r["who"] is None else None
            if reason:
                out[name, reason, key] += 1
            else:
                kept[name].append((r, key))
    while True:
        held = {(name, columns): {tuple(r[c] for c in columns) for r, _ in rows} for name, rows in kept.items()
                for columns in [SPECS[name].primary_key]}
        leaving = [(name, i) for name, rows in kept.items() for i, (r, _) in enumerate(rows)
                   if any(None not in (need := tuple(r[c] for c in fk.columns)) and need not in held[fk.ref_table, fk.ref_columns]
                          for fk in SPECS[name].foreign_keys)]
        if not leaving:
            break
        for name, i in reversed(leaving):
            out[name, "orphan", kept[name].pop(i)[1]] += 1
    for name, rows in kept.items():
        out.update({(name, "duplicate", key): n - 1 for key, n in Counter(key for _, key in rows).items() if n > 1})
    return out


def test_refused_rows_match_the_loop(spark, tmp_path, monkeypatch):
    """A chain under a missing boss leaves row by row, a circle and its dependants stay, and a parent
    held twice is gone only when both rows are. Beside these are sixty small random databases, each
    with ids of its own."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    chain = [(i, i + 1, None, None) for i in range(10, 16)]
    circle = [(1, 2, None, None), (2, 3, None, None), (3, 1, None, None), (4, 3, None, None), (5, 5, None, None)]
    twice = [(20, 99, None, None), (20, 1, None, None), (21, 20, None, None), (30, 99, None, None), (30, 98, None, None), (31, 30, 0, "x")]
    random, tables = Random(4), {"place": [(0, "x", 31), (0, "x", 1), (1, "y", 31)], "person": chain + circle + twice,
                                 "note": [(1, 0, "x", 21), (2, 1, "y", 1), (3, 1, None, 1), (4, 0, "x", 10)]}
    for base in range(100, 700, 10):
        def some_id():
            return random.choice([None, *range(base, base + 8)])

        def place():
            return random.randrange(base, base + 3), random.choice(["x", "y", "y", "long", None])

        tables["place"] += [(*place(), some_id()) for _ in range(random.randrange(9))]
        tables["person"] += [(some_id(), some_id(), *place()) for _ in range(random.randrange(20))]
        tables["note"] += [(some_id(), *place(), some_id()) for _ in range(random.randrange(9))]
    frames = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()}
    found = quarantine(frames, SPECS, f"file://{tmp_path}/q").collect()
    want = refused(tables)
    assert Counter({(r.table_name, r.reason, tuple(r.key)): r.rows for r in found}) == want
    for name, rows in tables.items():
        accepted = spark.read.parquet(f"file://{tmp_path}/q/accepted/{name}").collect()
        assert len(accepted) == len(rows) - sum(n for (t, *_), n in want.items() if t == name)
        assert not Counter(tuple(r) for r in accepted) - Counter(rows)


def test_accepted_clinic_rows_break_no_rule(spark, tmp_path):
    out = f"file://{tmp_path}/load"
    found = clinic.quarantine_for_load(spark, FOLDER, out)
    left = {r.table_name: r["rows"] for r in found.groupBy("table_name").sum("rows").withColumnRenamed("sum(rows)", "rows").collect()}
    tables, specs = clinic.data_tables(spark, FOLDER), clinic.specs(spark, FOLDER)
    accepted = {n: spark.read.parquet(f"{out}/accepted/{n}") for n in tables}
    for name, df in tables.items():
        assert accepted[name].count() + left.get(name, 0) == df.count()
        assert spark.read.parquet(f"{out}/refused/{name}").count() == left.get(name, 0)
        assert accepted[name].schema == specs[name].schema
        assert checks.pk_violations(accepted[name], specs[name]).isEmpty()
    assert checks.all_fk_orphans(accepted, specs).isEmpty()
    assert checks.null_audits(accepted, specs).filter("null_rows > 0").isEmpty()
