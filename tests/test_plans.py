"""Plan shape: work stays in JVM expressions, filters and columns reach the scan, and
nothing funnels table data into one partition."""

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from tableshift.operators import checks
from tableshift.plans import clinic
from tableshift.sources import textformats as tf
from tableshift.spec import TableSpec
from tests.compare import data_folder

FOLDER = data_folder("sf0.01")


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_codecs_use_no_python(spark):
    visit = spark.read.parquet(f"{FOLDER}/visit.parquet")
    spec = TableSpec.from_schema("visit", visit.schema)
    good, _ = tf.read_copy_lines(tf.render_copy_lines(visit), spec)
    text = plan(good)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_rendering_a_scan_needs_no_shuffle(spark):
    text = plan(tf.render_copy_lines(spark.read.parquet(f"{FOLDER}/visit.parquet")))
    assert "Exchange" not in text


def test_checks_prune_columns_and_aggregate_before_the_shuffle(spark):
    visit = spark.read.parquet(f"{FOLDER}/visit.parquet")
    ward = spark.read.parquet(f"{FOLDER}/ward.parquet")
    specs = clinic.specs(spark, FOLDER)
    fk = next(f for f in specs["visit"].foreign_keys if f.name == "fk_visit_ward")
    text = plan(checks.fk_orphans(visit, ward, fk))
    assert "ReadSchema: struct<site:int,num:int>" in text
    assert "memo" not in text
    assert text.index("HashAggregate") < text.index("Exchange")


def test_late_changes_filter_reaches_the_scan(spark):
    scan = spark.read.parquet(f"{FOLDER}/visit.parquet").filter(
        F.col("modified") >= F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    assert "PushedFilters: [IsNotNull(modified), GreaterThanOrEqual(modified" in plan(scan)
