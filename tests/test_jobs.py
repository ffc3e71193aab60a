"""Whole jobs on the small tables with odd rows (NULLs, repeats, repeated keys) and at
the smallest scale, checked by laws and against brute-force recomputation."""

import os

import pytest
from pyspark.sql import functions as F

from tableshift.functions import charset
from tableshift.plans import clinic, migrate
from tests.compare import data_folder

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
SMALL = data_folder("sf0.001")


def _keys(df):
    return {(r.file, r.line_no) for r in df.select("file", "line_no").collect()}


@pytest.mark.parametrize("folder", [ODD, SMALL])
def test_dump_lines_are_all_accounted_for(spark, folder):
    lines = spark.read.parquet(f"{folder}/unload_lines.parquet")
    patients = clinic.read_unload_patient(spark, folder)
    charges = clinic.read_unload_charge(spark, folder)
    rejects = clinic.unload_rejects(spark, folder)
    accepted = _keys(patients) | _keys(charges)
    rejected = _keys(rejects)
    assert not accepted & rejected
    assert accepted | rejected == _keys(lines)
    summary = clinic.unload_file_summary(spark, folder).collect()
    assert all(r.lines == r.accepted + r.rejected for r in summary)
    assert sum(r.lines for r in summary) == lines.count()
    assert sum(r.rejected for r in summary) == len(rejected)


def test_patient_key_violations_by_brute_force(spark):
    patients = clinic.read_unload_patient(spark, ODD).collect()
    counts = {}
    for r in patients:
        counts[r.id] = counts.get(r.id, 0) + 1
    expect = {(k, n) for k, n in counts.items() if n > 1 or k is None}
    got = {(r.id, r.rows) for r in clinic.patient_key_violations(spark, ODD).collect()}
    assert got == expect


def test_charge_orphans_by_brute_force(spark):
    patient_ids = {r.id for r in clinic.read_unload_patient(spark, ODD).collect() if r.id is not None}
    charges = clinic.read_unload_charge(spark, ODD).collect()
    expect = {(r.file, r.line_no) for r in charges if r.patient_id is not None and r.patient_id not in patient_ids}
    got = {(r.file, r.line_no) for r in clinic.charge_patient_orphans(spark, ODD).collect()}
    assert got == expect


def test_preload_report_adds_up(spark):
    report = {r.table_name: r for r in clinic.preload_report(spark, ODD).collect()}
    assert set(report) == {"ward", "staff", "visit"}
    nulls = clinic.null_audit(spark, ODD).groupBy("table_name").agg(F.sum("null_rows").alias("n")).collect()
    for r in nulls:
        assert report[r.table_name].null_cells == r.n
    for name in ("ward", "staff", "visit"):
        assert report[name].rows == spark.read.parquet(f"{ODD}/{name}.parquet").count()
        assert report[name].clean == (report[name].rejected + report[name].null_cells + report[name].key_rows
                                      + report[name].unique_rows + report[name].orphan_rows == 0)


def test_export_manifest_matches_tables(spark):
    manifest = migrate.export_tables_job(spark, ODD).collect()
    per_table = {}
    for r in manifest:
        per_table[r.table_name] = per_table.get(r.table_name, 0) + r.rows
        assert r.path.startswith("/load/unloaded/") and r.encoding == "UTF-8"
    for name in ("ward", "staff", "visit"):
        assert per_table[name] == spark.read.parquet(f"{ODD}/{name}.parquet").count()
    assert len({r.path for r in manifest}) == len(manifest)


def test_hybrid_and_catalog_driven_exports(spark):
    hybrid = {r.table_name: r for r in migrate.hybrid_export(spark, ODD).collect()}
    for name in ("ward", "staff", "visit"):
        assert hybrid[name].rows == spark.read.parquet(f"{ODD}/{name}.parquet").count()
    assert hybrid["ward"].columns == ["site", "num", "name", "beds", "opened"]
    driven = {r.table_name: r for r in migrate.catalog_driven_export(spark, ODD).collect()}
    assert {n for n, r in driven.items() if r.exported} == {"ward", "staff", "visit"}
    assert driven["charge"].rows is None and driven["charge"].unsupported >= 1


def test_dump_to_load_files_summary(spark):
    out = {r.table_name: r for r in migrate.dump_to_load_files(spark, ODD).collect()}
    assert out["patient"].rows == clinic.read_unload_patient(spark, ODD).count()
    assert out["charge"].rejected == clinic.unload_rejects(spark, ODD).filter("table_name = 'charge'").count()
    assert out["charge"].orphans == clinic.charge_patient_orphans(spark, ODD).count()
    assert out["patient"].orphans == 0


def test_publish_reads_back_catalog_comments(spark):
    published = {(r.table_name, r.kind, r.object_name): r.comment for r in clinic.publish_tables(spark, ODD).collect()}
    expected = {(r.table_name, r.kind, r.object_name): r.comment for r in clinic.catalog_comments(spark, ODD)
                .filter("db_id = 1 AND table_name IN ('ward', 'staff', 'visit')").collect()}
    assert published == expected


def _cp1252(text):
    try:
        text.encode("cp1252")
        return True
    except UnicodeEncodeError:
        return False


def test_key_range_splits_law(spark):
    ranges = clinic.key_range_splits(spark, SMALL).orderBy("range").collect()
    total = spark.read.parquet(f"{SMALL}/visit.parquet").count()
    assert [r.range for r in ranges] == list(range(1, 17))
    assert sum(r.rows for r in ranges) == total
    assert all(total / 32 <= r.rows <= total / 8 for r in ranges)


def test_charset_names():
    assert charset.canonical("cp1252") == "WINDOWS-1252"


def test_late_changes_export_writes_exactly_the_changed_rows(spark):
    manifest = migrate.late_changes_export(spark, ODD, since="2025-01-01 00:00:00").collect()
    visit = spark.read.parquet(f"{ODD}/visit.parquet")
    changed = visit.filter(F.col("modified") >= F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")).count()
    assert changed > 0
    assert sum(r.rows for r in manifest) == changed
    assert {r.table_name for r in manifest} == {"visit"}


def test_cluster_layout_is_sorted_and_ranked(spark):
    rows = clinic.cluster_by_index(spark, ODD).collect()
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
    ordered = [(r.seen, r.id) for r in sorted(rows, key=lambda r: r.rank)]

    def key(pair):
        seen, vid = pair
        return (seen is not None, -(seen.toordinal() if seen else 0), vid is None, vid or 0)

    assert ordered == sorted(ordered, key=key)


def test_load_plan_puts_parents_first(spark):
    plan = {r.table_name: r.level for r in migrate.load_plan(spark, ODD).collect()}
    assert set(plan) == {"ward", "staff", "visit"}
    assert plan["ward"] < plan["visit"] and plan["staff"] < plan["visit"]


def test_quoted_export_tells_empty_text_from_null(spark, tmp_path):
    found = migrate.export_quoted_tables(spark, data_folder("odd"), out=f"{tmp_path}/out")
    counts = {r.table_name: r["count"] for r in found.groupBy("table_name").count().collect()}
    assert counts == {n: spark.read.parquet(f"{data_folder('odd')}/{n}.parquet").count() for n in ("ward", "staff", "visit")}
    ward = spark.read.parquet(f"{data_folder('odd')}/ward.parquet").filter("name = 'x' or name is null").limit(1).collect()
    for r in ward:
        start = f"{r.site},{r.num}," + ('"x"' if r.name else "") + ","
        assert found.filter((found.table_name == "ward") & found.line.startswith(start)).count() > 0
