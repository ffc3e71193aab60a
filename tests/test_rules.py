"""Declared rules on small hand-built tables: types, defaults, keys, identities and
referential actions."""

import datetime
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableshift.functions.defaults import apply_defaults
from tableshift.operators import checks
from tableshift.operators.actions import apply_delete, apply_key_update
from tableshift.operators.conform import conform, project_columns
from tableshift.operators.merge import merge_changes
from tableshift.spec import ColumnSpec, ForeignKey, IndexSpec, TableSpec

TYPES_SPEC = TableSpec("types", (
    ColumnSpec("c_bit", "bit"), ColumnSpec("c_tiny", "tinyint"), ColumnSpec("c_small", "smallint"),
    ColumnSpec("c_int", "integer"), ColumnSpec("c_big", "bigint"), ColumnSpec("c_usmall", "unsigned smallint"),
    ColumnSpec("c_uint", "unsigned int"), ColumnSpec("c_num", "numeric", 5, 2), ColumnSpec("c_dec", "decimal", 12, 4),
    ColumnSpec("c_dbl", "double"), ColumnSpec("c_char", "char", 3), ColumnSpec("c_long", "long varchar"),
    ColumnSpec("c_date", "date"), ColumnSpec("c_ts", "timestamp"), ColumnSpec("c_off", "datetimeoffset"),
))
GOOD = ["1", "200", "-32768", "2147483647", "9223372036854775807", "65535", "4294967295", "999.99", "-0.0001",
        "0.5", "äöü", "<a>1</a>", "2024-02-29", "2024-03-05 14:07:09.123456", "2024-03-05 14:07:09+02:00"]
BAD = {"c_bit": ("2", "cast"), "c_tiny": ("x", "cast"), "c_small": ("32768", "precision"),
       "c_int": ("2147483648", "precision"), "c_big": ("9223372036854775808", "precision"),
       "c_usmall": ("100000", "precision"), "c_uint": ("10000000000", "precision"),
       "c_num": ("1000.00", "precision"), "c_dec": ("1,5", "cast"), "c_dbl": ("x", "cast"),
       "c_char": ("abcd", "width"), "c_date": ("2023-02-29", "cast"), "c_ts": ("2024-03-05 25:00:00", "cast"),
       "c_off": ("x", "cast")}


def test_conform_every_type(spark):
    names = TYPES_SPEC.names
    rows = [("good", *GOOD), ("nulls", *[None] * len(names))]
    for col, (value, _) in BAD.items():
        rows.append((col, *[value if n == col else g for n, g in zip(names, GOOD)]))
    df = spark.createDataFrame(rows, ", ".join(["case string"] + [f"{n} string" for n in names]))
    good, rejects = conform(df, TYPES_SPEC, keep=("case",))
    typed = {r.case: r for r in good.collect()}
    assert set(typed) == {"good", "nulls"}
    g = typed["good"]
    assert g.c_bit is True and g.c_tiny == 200 and g.c_usmall == Decimal("65535") and g.c_num == Decimal("999.99")
    assert g.c_char == "äöü" and g.c_date == datetime.date(2024, 2, 29)
    assert g.c_ts == datetime.datetime(2024, 3, 5, 14, 7, 9, 123456)
    assert dict(good.dtypes)["c_ts"] == "timestamp_ntz" and dict(good.dtypes)["c_small"] == "smallint"
    assert all(v is None for v in list(typed["nulls"])[1:])
    reasons = {r.case: r.reasons for r in rejects.collect()}
    assert reasons == {col: [f"{col}:{kind}"] for col, (_, kind) in BAD.items()}


def test_project_columns_keeps_case_and_rejects_unknown(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Limit` int, `my col` int, id int")
    assert project_columns(df, ["my col", "Limit"]).columns == ["my col", "Limit"]
    with pytest.raises(ValueError):
        project_columns(df, ["limit"])


NOW = datetime.datetime(2024, 3, 5, 14, 7, 9, 123456)
DEFAULTS = TableSpec("d", (
    ColumnSpec("id", "integer"),
    ColumnSpec("who", "varchar", 20, default="current user"),
    ColumnSpec("who_n", "integer", default="CURRENT USER"),
    ColumnSpec("t1", "timestamp", default="CURRENT TIMESTAMP"),
    ColumnSpec("t2", "timestamp", default="timestamp"),
    ColumnSpec("t3", "timestamp", default="CURRENT SERVER TIMESTAMP"),
    ColumnSpec("t4", "timestamp", default='"NOW"()'),
    ColumnSpec("d", "date", default="CURRENT DATE"),
    ColumnSpec("f1", "varchar", 30, default='"DATEFORMAT"("NOW"(),\'YYYY.MM.DD\')'),
    ColumnSpec("f2", "varchar", 30, default='"DATEFORMAT"("NOW"(),\'YYYY.MM.DD HH:NN:SS\')'),
    ColumnSpec("f3", "varchar", 30, default='"DATEFORMAT"("NOW"(),\'YYYY-MM-DD HH:NN:SS\')'),
    ColumnSpec("f4", "varchar", 30, default='"DATEFORMAT"("NOW"(),\'YYYY.MM.DD HH:NN:SS.SSS\')'),
    ColumnSpec("f5", "varchar", 30, default='"DATEFORMAT"("NOW"(),\'YYYY-MM-DD HH:NN:SS.SSS\')'),
    ColumnSpec("f6", "varchar", 30, default='"DATEFORMAT"("NOW"(),\'HH:NN:SS\')'),
    ColumnSpec("zero", "integer", default="0"),
    ColumnSpec("na", "varchar", 5, default="'n/a'"),
    ColumnSpec("present", "varchar", 5, default="'x'"),
))


def test_defaults_fill_absent_columns_only(spark):
    df = spark.createDataFrame([(1, None)], "id int, present string")
    row = apply_defaults(df, DEFAULTS, now=NOW, user="42").first()
    assert list(row.asDict()) == DEFAULTS.names
    assert row.who == "42" and row.who_n == 42
    assert row.t1 == row.t2 == row.t3 == row.t4 == NOW
    assert row.d == datetime.date(2024, 3, 5)
    assert (row.f1, row.f2, row.f3) == ("2024.03.05", "2024.03.05 14:07:09", "2024-03-05 14:07:09")
    assert (row.f4, row.f5, row.f6) == ("2024.03.05 14:07:09.123", "2024-03-05 14:07:09.123", "14:07:09")
    assert row.zero == 0 and row.na == "n/a" and row.present is None


def test_unknown_default_needs_an_override(spark):
    spec = TableSpec("d", (ColumnSpec("id", "integer"), ColumnSpec("x", "integer", default="some_function()")))
    df = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(ValueError):
        apply_defaults(df, spec)
    assert apply_defaults(df, spec, overrides={"x": F.lit(7)}).first().x == 7


# Keys and references of a small clinic (rows made up for the test).
WARD = TableSpec("ward", (ColumnSpec("site", "integer", nullable=False, primary_key=True),
                          ColumnSpec("num", "integer", nullable=False, primary_key=True),
                          ColumnSpec("name", "varchar", 40, nullable=False)),
                 primary_key=("site", "num"), indexes=(IndexSpec("ux_ward_name", (("name", False),), True),))
FK_VISIT_WARD = ForeignKey("fk_visit_ward", "visit", ("site", "num"), "ward", ("site", "num"), "CASCADE", "CASCADE")
VISIT = TableSpec("visit", (ColumnSpec("id", "bigint", nullable=False, primary_key=True, autoinc=True, next_value=5),
                            ColumnSpec("site", "integer"), ColumnSpec("num", "integer"), ColumnSpec("seen", "date")),
                  primary_key=("id",), foreign_keys=(FK_VISIT_WARD,))
FK_NOTE_VISIT = ForeignKey("fk_note_visit", "note", ("visit_id",), "visit", ("id",), on_delete="SET_NULL")
NOTE = TableSpec("note", (ColumnSpec("id", "integer", nullable=False, primary_key=True), ColumnSpec("visit_id", "bigint"),
                          ColumnSpec("Limit", "integer")), primary_key=("id",), foreign_keys=(FK_NOTE_VISIT,))
FK_STAFF_BOSS = ForeignKey("fk_staff_boss", "staff", ("boss",), "staff", ("id",), on_delete="CASCADE")
STAFF = TableSpec("staff", (ColumnSpec("id", "integer", nullable=False, primary_key=True), ColumnSpec("boss", "integer")),
                  primary_key=("id",), foreign_keys=(FK_STAFF_BOSS,))
SPECS = {"ward": WARD, "visit": VISIT, "note": NOTE, "staff": STAFF}
DAY = datetime.date(2024, 1, 1)


@pytest.fixture(scope="module")
def clinic(spark):
    return {
        "ward": spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "b"), (2, 2, None), (3, 1, None)],
                                      "site int, num int, name string"),
        "visit": spark.createDataFrame([(1, 1, 1, DAY), (2, 1, 2, DAY), (3, 9, 9, DAY), (7, 1, None, DAY),
                                        (None, 2, 1, DAY)], "id bigint, site int, num int, seen date"),
        "note": spark.createDataFrame([(1, 1, 0), (2, 2, 0), (2, None, 0)], "id int, visit_id bigint, `Limit` int"),
        "staff": spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, None)], "id int, boss int"),
    }


def test_null_pk_unique_and_orphan_checks(clinic):
    nulls = {(r.table_name, r.column_name): r.null_rows for r in checks.null_audit(clinic["ward"], WARD).collect()}
    assert nulls == {("ward", "site"): 0, ("ward", "num"): 0, ("ward", "name"): 2}
    pk = {(r.table_name, tuple(r.key), r.reason, r.rows) for r in
          checks.pk_violations(clinic["note"], NOTE).union(checks.pk_violations(clinic["visit"], VISIT)).collect()}
    assert pk == {("note", (2,), "duplicate", 2), ("visit", (None,), "null", 1)}
    uq = [(tuple(r.key), r.rows) for r in checks.unique_violations(clinic["ward"], WARD).collect()]
    assert uq == [(("b",), 2)]
    orphans = [(tuple(r.key), r.rows) for r in checks.fk_orphans(clinic["visit"], clinic["ward"], FK_VISIT_WARD).collect()]
    assert orphans == [((9, 9), 1)]
    rows = checks.orphan_rows(clinic["visit"], clinic["ward"], FK_VISIT_WARD).collect()
    assert [r.id for r in rows] == [3]


def test_delete_cascades_and_sets_null(clinic):
    keys = clinic["ward"].sparkSession.createDataFrame([(1, 1)], "site int, num int")
    result = apply_delete(clinic, SPECS, "ward", keys, [FK_VISIT_WARD, FK_NOTE_VISIT])
    assert not result.blocked
    assert sorted(r.id or 0 for r in result.tables["visit"].collect()) == [0, 2, 3, 7]
    notes = sorted((r.id, r.visit_id) for r in result.tables["note"].collect() if r.visit_id is not None or r.id == 1)
    assert (1, None) in notes
    assert result.tables["note"].columns == ["id", "visit_id", "Limit"]


def test_delete_restrict_blocks_and_changes_nothing(clinic):
    keys = clinic["ward"].sparkSession.createDataFrame([(1, 1)], "site int, num int")
    fk = FK_VISIT_WARD.with_actions(on_delete="RESTRICT")
    result = apply_delete(clinic, SPECS, "ward", keys, [fk])
    assert result.blocked
    assert [(tuple(r.key), r.rows) for r in result.blocking.collect()] == [((1, 1), 1)]
    assert result.tables["ward"].count() == 5 and result.tables["visit"].count() == 5


def test_self_reference_cascade(clinic):
    keys = clinic["staff"].sparkSession.createDataFrame([(1,)], "id int")
    result = apply_delete(clinic, SPECS, "staff", keys, [FK_STAFF_BOSS])
    assert [r.id for r in result.tables["staff"].collect()] == [4]


def test_key_update_cascades(clinic):
    mapping = clinic["ward"].sparkSession.createDataFrame([(1, 2, 5, 5)], "old_site int, old_num int, new_site int, new_num int")
    result = apply_key_update(clinic, SPECS, "ward", mapping, [FK_VISIT_WARD])
    visits = {r.id: (r.site, r.num) for r in result.tables["visit"].collect()}
    assert visits[2] == (5, 5) and visits[1] == (1, 1)
    assert (5, 5) in {(r.site, r.num) for r in result.tables["ward"].collect()}


def _closure(rows, batch):
    deleted = set(batch)
    changed = True
    while changed:
        changed = False
        for sid, boss in rows:
            if boss in deleted and sid not in deleted:
                deleted.add(sid)
                changed = True
    return deleted


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.one_of(st.none(), st.integers(0, 45))), min_size=5, max_size=60),
       st.sets(st.integers(0, 40), min_size=1, max_size=4))
def test_cascade_matches_brute_force_and_leaves_no_orphans(spark, rows, batch):
    staff = spark.createDataFrame(rows, "id int, boss int")
    keys = spark.createDataFrame([(b,) for b in batch], "id int")
    result = apply_delete({"staff": staff}, SPECS, "staff", keys, [FK_STAFF_BOSS])
    deleted = _closure(rows, batch)
    kept = Counter((r.id, r.boss) for r in result.tables["staff"].collect())
    assert kept == Counter((i, b) for i, b in rows if i not in deleted)
    assert not {b for _, b in kept if b is not None} & deleted


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.one_of(st.none(), st.integers(0, 35))), min_size=5, max_size=50),
       st.sets(st.integers(0, 30), min_size=1, max_size=5))
def test_rekey_leaves_no_new_orphans(spark, rows, moved):
    staff = spark.createDataFrame(rows, "id int, boss int")
    mapping = spark.createDataFrame([(m, -1 - m) for m in moved], "old_id int, new_id int")
    result = apply_key_update({"staff": staff}, SPECS, "staff", mapping, [FK_STAFF_BOSS.with_actions(on_update="CASCADE")])
    new = {m: -1 - m for m in moved}
    expected = Counter((new.get(i, i), new.get(b, b) if b is not None else None) for i, b in rows)
    assert Counter((r.id, r.boss) for r in result.tables["staff"].collect()) == expected
    before = checks.fk_orphans(staff, staff, FK_STAFF_BOSS).count()
    after = result.tables["staff"]
    assert checks.fk_orphans(after, after, FK_STAFF_BOSS).count() == before


def test_keys_of_text_and_dates_are_reported(spark):
    spec = TableSpec("t", (ColumnSpec("k", "varchar", 9), ColumnSpec("d", "date")), primary_key=("k", "d"))
    day = datetime.date(2024, 1, 2)
    df = spark.createDataFrame([("a", day), ("a", day), ("b", None), ("c", day)], "k string, d date")
    assert {(tuple(r.key), r.reason) for r in checks.pk_violations(df, spec).collect()} == {
        (("a", "2024-01-02"), "duplicate"), (("b", None), "null")}
    fk = ForeignKey("fk", "t", ("k",), "p", ("k",))
    parents = spark.createDataFrame([("a",), ("b",)], "k string")
    assert [(r.key, r.rows) for r in checks.fk_orphans(df, parents, fk).collect()] == [(["c"], 1)]


def test_fractions_do_not_become_integers(spark):
    spec = TableSpec("t", (ColumnSpec("n", "integer"),))
    good, rejects = conform(spark.createDataFrame([(1.9,), (2.0,), (None,)], "n double"), spec)
    assert {r.n for r in good.collect()} == {2, None} and [r.n for r in rejects.collect()] == [1.9]


CHAIN = {"a": TableSpec("a", (ColumnSpec("id", "integer"), ColumnSpec("code", "integer")), primary_key=("id",)),
         "b": TableSpec("b", (ColumnSpec("id", "integer"), ColumnSpec("of", "integer")), primary_key=("id",)),
         "c": TableSpec("c", (ColumnSpec("id", "integer"), ColumnSpec("of", "integer")), primary_key=("id",))}


def chain(spark, b, c):
    return {"a": spark.createDataFrame([(1, 10), (2, 20)], "id int, code int"), "b": spark.createDataFrame(b, "id int, of int"),
            "c": spark.createDataFrame(c, "id int, of int")}


def test_actions_follow_keys_on_other_unique_columns(spark):
    tables, gone = chain(spark, [(1, 10), (2, 20)], []), spark.createDataFrame([(1,)], "id int")
    blocked = apply_delete(tables, CHAIN, "a", gone, [ForeignKey("f", "b", ("of",), "a", ("code",), on_delete="RESTRICT")])
    assert blocked.blocked and [r.key for r in blocked.blocking.collect()] == [[10]]
    blanked = apply_delete(tables, CHAIN, "a", gone, [ForeignKey("f", "b", ("of",), "a", ("code",), on_delete="SET_NULL")])
    assert {tuple(r) for r in blanked.tables["b"].collect()} == {(1, None), (2, 20)}


def test_unrelated_keys_do_not_change_a_delete(spark):
    tables, gone = chain(spark, [(5, 1), (5, 2)], [(1, 5)]), spark.createDataFrame([(1,)], "id int")
    down = ForeignKey("f", "b", ("of",), "a", ("id",), on_delete="CASCADE")
    below = ForeignKey("g", "c", ("of",), "b", ("id",), on_delete="SET_NULL")
    for fks in ([down], [down, below]):
        assert [tuple(r) for r in apply_delete(tables, CHAIN, "a", gone, fks).tables["b"].collect()] == [(5, 2)]


def test_key_changes_go_down_every_level(spark):
    specs = CHAIN | {"b": TableSpec("b", CHAIN["b"].columns, primary_key=("of",))}
    fks = [ForeignKey("f", "b", ("of",), "a", ("id",), on_update="CASCADE"), ForeignKey("g", "c", ("of",), "b", ("of",), on_update="CASCADE")]
    tables = chain(spark, [(7, 1), (8, 2)], [(1, 1), (2, 2), (3, None)])
    moved = spark.createDataFrame([(1, 101)], "old_id int, new_id int")
    found = apply_key_update(tables, specs, "a", moved, fks).tables
    assert {tuple(r) for r in found["b"].collect()} == {(7, 101), (8, 2)}
    assert {tuple(r) for r in found["c"].collect()} == {(1, 101), (2, 2), (3, None)}
    with pytest.raises(ValueError, match="several new"):
        apply_key_update(tables, specs, "a", moved.union(spark.createDataFrame([(1, 102)], "a int, b int")), fks)


def test_merged_changes_replace_rows_by_key(spark):
    target = spark.createDataFrame([(1, "old"), (1, "old"), (2, "stays"), (None, "no key")], "id int, v string")
    delta = spark.createDataFrame([(1, "new"), (3, "added"), (3, "added"), (None, "no key")], "id int, v string")
    merged = merge_changes(target, delta, ["id"])
    want = Counter([(1, "new"), (2, "stays"), (3, "added"), (3, "added"), (None, "no key"), (None, "no key")])
    assert Counter(tuple(r) for r in merged.collect()) == want


def test_long_text_keys_repeat_as_short_ones_do(spark, monkeypatch):
    rows = [(f"{'x' * (i % 5)}{i % 40}" if i % 9 else None, i % 3 or None, "same" * 50) for i in range(200)] + [("only once", 1, "other")]
    df = spark.createDataFrame(rows, "name string, n int, body string")
    spec = TableSpec("t", (ColumnSpec("name", "varchar", 64), ColumnSpec("n", "integer"), ColumnSpec("body", "varchar", 64)), primary_key=("name", "n"),
                     indexes=(IndexSpec("u1", (("body", False),), True), IndexSpec("u2", (("name", False), ("body", False)), True)))
    found = []
    for limit in (64, 0):
        monkeypatch.setattr(checks, "SHORT_TEXT", limit)
        found.append([sorted(map(str, check(df, spec).collect())) for check in (checks.pk_violations, checks.unique_violations)])
    assert found[0] == found[1] and all(found[0])
