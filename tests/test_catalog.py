"""Catalog jobs on a small hand-built source catalog (rows made up for the test)."""

import pytest

from tableshift.plans import catalog


@pytest.fixture(scope="module")
def raw(spark):
    db = 7
    t = {
        "sysuser": ([(db, 1, "dba"), (db, 2, "other")], "db_id int, user_id int, user_name string"),
        "systab": ([(db, 10, "ward", 1, 1, 100), (db, 11, "visit", 1, 1, 110), (db, 12, "v_ward", 1, 21, 120),
                    (db, 13, "theirs", 2, 1, 130), (db, 14, "plain", 1, 1, 140)],
                   "db_id int, table_id int, table_name string, creator int, table_type int, object_id bigint"),
        "sysremark": ([(db, 100, "Wards\nof record"), (db, 1101, ""), (db, 500, "newest first")],
                      "db_id int, object_id bigint, remarks string"),
        "sysdomain": ([(db, 2, "integer"), (db, 9, "varchar"), (db, 6, "date"), (db, 20, "bigint"),
                       (db, 14, "time")], "db_id int, domain_id int, domain_name string"),
        "systabcol": ([(db, 10, 1, "site", 2, "N", 4, 0, None, None, 1001),
                       (db, 10, 2, "num", 2, "N", 4, 0, None, None, 1002),
                       (db, 10, 3, "name", 9, "n", 40, 0, None, None, 1003),
                       (db, 11, 1, "id", 20, "N", 8, 0, "AutoIncrement", 41, 1101),
                       (db, 11, 2, "site", 2, "Y", 4, 0, None, None, 1102),
                       (db, 11, 3, "num", 2, "Y", 4, 0, None, None, 1103),
                       (db, 11, 4, "seen", 6, "Y", 4, 0, "CURRENT DATE", None, 1104),
                       (db, 11, 5, "slot", 14, "Y", 8, 0, None, None, 1105),
                       (db, 11, 6, "lost", 99, "Y", 8, 0, None, None, 1106),
                       (db, 14, 1, "x", 2, "Y", 4, 0, None, None, 1401)],
                      "db_id int, table_id int, column_id int, column_name string, domain_id int, nulls string, "
                      "width int, scale int, default string, max_identity bigint, object_id bigint"),
        "sysidx": ([(db, 10, 0, "ward", 1, 1, 200), (db, 11, 0, "visit", 1, 1, 201),
                    (db, 11, 1, "fk_visit_ward", 2, 4, 202), (db, 11, 2, "ix_visit_seen", 3, 2, 500),
                    (db, 11, 3, "ix_name", 3, 4, 501), (db, 10, 1, "ix_name", 3, 1, 502)],
                   "db_id int, table_id int, index_id int, index_name string, index_category int, unique int, "
                   "object_id bigint"),
        "sysidxcol": ([(db, 10, 0, 1, 0, "A"), (db, 10, 0, 2, 1, "A"), (db, 11, 0, 1, 0, "A"),
                       (db, 11, 1, 3, 1, "A"), (db, 11, 1, 2, 0, "A"),
                       (db, 11, 2, 4, 0, "D"), (db, 11, 2, 1, 1, "A"), (db, 11, 3, 2, 0, "A"),
                       (db, 10, 1, 3, 0, "A")],
                      "db_id int, table_id int, index_id int, column_id int, sequence int, order string"),
        "sysfkey": ([(db, 11, 1, 10, 0)],
                    "db_id int, foreign_table_id int, foreign_index_id int, primary_table_id int, primary_index_id int"),
    }
    return {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in t.items()}


def test_tables_keep_only_owned_base_tables(raw):
    rows = {r.table_name: r.comment for r in catalog.catalog_tables(raw).collect()}
    assert rows == {"ward": "Wards\nof record", "visit": None, "plain": None}
    assert {r.table_name for r in catalog.select_tables(raw, " visit, ,ward ").collect()} == {"visit", "ward"}
    assert catalog.select_tables(raw, "").count() == 3


def test_columns_identity_key_and_comment(raw):
    cols = {(r.table_name, r.column_name): r for r in catalog.catalog_columns(raw).collect()}
    vid = cols[("visit", "id")]
    assert vid.autoinc and vid.default_expr is None and vid.next_value == 42 and vid.primary_key
    assert vid.comment == "" and not vid.nullable
    assert cols[("ward", "name")].nullable is False and cols[("ward", "site")].primary_key
    assert ("visit", "lost") not in cols
    assert [cols[("visit", c)].ordinal for c in ("id", "site", "num", "seen", "slot")] == [1, 2, 3, 4, 5]


def test_types_and_unsupported(raw):
    types = {(r.table_name, r.column_name): r for r in catalog.map_column_types(raw).collect()}
    assert types[("ward", "name")].target_type == "VARCHAR(40)" and types[("visit", "id")].spark_type == "bigint"
    assert not types[("visit", "slot")].supported
    bad = {(r.column_name, r.source_type) for r in catalog.unsupported_columns(raw).collect()}
    assert bad == {("slot", "time"), ("lost", None)}


def test_keys_indexes_and_foreign_keys(raw):
    pks = {r.table_name: r.key_columns for r in catalog.catalog_primary_keys(raw).collect()}
    assert pks == {"ward": ["site", "num"], "visit": ["id"]}
    idx = {(r.table_name, r.index_name): r for r in catalog.catalog_indexes(raw).collect()}
    assert set(idx) == {("visit", "ix_visit_seen"), ("visit", "ix_name"), ("ward", "ix_name")}
    seen = idx[("visit", "ix_visit_seen")]
    assert [(c.name, c.desc) for c in seen.columns] == [("seen", True), ("id", False)]
    assert seen.is_unique and seen.comment == "newest first" and not idx[("visit", "ix_name")].is_unique
    fks = catalog.catalog_foreign_keys(raw).collect()
    assert [(r.fk_name, r.columns, r.ref_table, r.ref_columns) for r in fks] == [
        ("fk_visit_ward", ["site", "num"], "ward", ["site", "num"])]


def test_comments_and_integrity(raw):
    comments = {(r.table_name, r.kind, r.object_name): r.comment for r in catalog.catalog_comments(raw).collect()}
    assert comments == {("ward", "table", None): "Wards\nof record", ("visit", "column", "id"): "",
                        ("visit", "index", "ix_visit_seen"): "newest first"}
    broken = {(r.check, r.ref, r.rows) for r in catalog.catalog_integrity(raw).collect()}
    assert broken == {("systabcol.domain_id->sysdomain", "99", 1)}


def test_load_order(raw, spark):
    assert {r.table_name: r.level for r in catalog.fk_load_order(raw).collect()} == {"ward": 0, "visit": 1, "plain": 0}


def test_load_order_leaves_cycles_open(spark):
    db = 1
    raw = {
        "sysuser": spark.createDataFrame([(db, 1, "dba")], "db_id int, user_id int, user_name string"),
        "systab": spark.createDataFrame([(db, i, n, 1, 1, i) for i, n in [(1, "a"), (2, "b"), (3, "c"), (4, "d")]],
                                        "db_id int, table_id int, table_name string, creator int, table_type int, "
                                        "object_id bigint"),
        "sysremark": spark.createDataFrame([], "db_id int, object_id bigint, remarks string"),
        "systabcol": spark.createDataFrame([(db, i, 1, "k", 2, "N", 4, 0, None, None, 10 + i) for i in range(1, 5)],
                                           "db_id int, table_id int, column_id int, column_name string, domain_id int, "
                                           "nulls string, width int, scale int, default string, max_identity bigint, "
                                           "object_id bigint"),
        "sysidx": spark.createDataFrame([(db, i, 0, "pk", 1, 1, 20 + i) for i in range(1, 5)]
                                        + [(db, i, 1, f"fk{i}", 2, 4, 30 + i) for i in range(1, 5)],
                                        "db_id int, table_id int, index_id int, index_name string, index_category int, "
                                        "unique int, object_id bigint"),
        "sysidxcol": spark.createDataFrame([(db, i, j, 1, 0, "A") for i in range(1, 5) for j in (0, 1)],
                                           "db_id int, table_id int, index_id int, column_id int, sequence int, "
                                           "order string"),
        # a -> b, b -> c, c -> b (cycle), d -> d (self)
        "sysfkey": spark.createDataFrame([(db, 2, 1, 1, 0), (db, 3, 1, 2, 0), (db, 2, 1, 3, 0), (db, 4, 1, 4, 0)],
                                         "db_id int, foreign_table_id int, foreign_index_id int, primary_table_id int, "
                                         "primary_index_id int"),
    }
    assert {r.table_name: r.level for r in catalog.fk_load_order(raw).collect()} == {
        "a": 0, "b": None, "c": None, "d": 0}


def test_tables_of_two_owners_stay_apart(spark):
    """A made-up catalog in which two owners have a table of one name."""
    rows = {"sysuser": [(1, 1, "dba"), (1, 2, "shop")], "systab": [(1, 10, "item", 1, 1, 100), (1, 11, "item", 2, 1, 101), (1, 12, "sale", 2, 1, 102)],
            "sysremark": [], "sysdomain": [(1, 1, "integer")],
            "systabcol": [(1, 10, 1, "id", 1, "N", 4, 0, None, None, 1), (1, 11, 1, "code", 1, "Y", 4, 0, None, None, 2),
                          (1, 12, 1, "item", 1, "Y", 4, 0, None, None, 3)],
            "sysidx": [(1, 11, 0, "item", 1, 1, 4), (1, 12, 1, "fk", 2, 4, 5)],
            "sysidxcol": [(1, 11, 0, 1, 0, "A"), (1, 12, 1, 1, 0, "A")], "sysfkey": [(1, 12, 1, 11, 0)]}
    raw = {name: spark.createDataFrame(rows[name], schema) for name, schema in catalog.SCHEMAS.items()}
    found = catalog.specs_from_catalog(raw, 1, owners=("dba", "shop"))
    assert {name: (spec.owner, spec.names, spec.primary_key) for name, spec in found.items()} == {
        "dba.item": ("dba", ["id"], ()), "shop.item": ("shop", ["code"], ("code",)), "sale": ("shop", ["item"], ())}
    assert [fk.ref_columns for fk in found["sale"].foreign_keys] == [("code",)]
    assert list(catalog.specs_from_catalog(raw, 1)) == ["item"]
