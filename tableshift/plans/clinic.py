"""Jobs over an extracted source database: its catalog, its data tables and its dumps.

Each job takes ``(spark, folder)``, where ``folder`` holds the extract as Parquet tables
(the eight catalog tables, the data tables ``ward``, ``staff`` and ``visit``, and
``unload_lines``, the raw lines of the dump files), and returns a DataFrame. Jobs that
must write (layouts, load text, published tables) write under a fresh folder in the
session's checkpoint folder and return what they read back from it.

Specs (declared types, keys, indexes and foreign keys) always come from the catalog
of database ``DB_ID``; nothing about the data is assumed beyond what it declares.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift import session
from tableshift.operators import checks, identity, layout
from tableshift.operators.conform import conform, project_columns
from tableshift.operators.quarantine import quarantine
from tableshift.plans import catalog
from tableshift.sources import files, publish
from tableshift.sources import textformats as tf
from tableshift.spec import ForeignKey, SequenceSpec, TableSpec

DB_ID = 1
DATA_TABLES = ("ward", "staff", "visit")
DUMP_TABLES = ("patient", "charge")


# ---------------------------------------------------------------- inputs


def raw_catalog(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return catalog.load_catalog(spark, folder)


def specs(spark: SparkSession, folder: str, tables=DATA_TABLES) -> dict[str, TableSpec]:
    """Specs of those of ``tables`` that the folder's catalog declares."""
    found = catalog.specs_from_catalog(raw_catalog(spark, folder), DB_ID, tables)
    return {name: found[name] for name in tables if name in found}


def data_tables(spark: SparkSession, folder: str, tables=DATA_TABLES) -> dict[str, DataFrame]:
    return session.read_tables(spark, folder, tables)


def accepted(parsed: DataFrame, spec: TableSpec, label: str) -> DataFrame:
    """Typed rows of ``parsed`` lines, once these are written and all found good; else an error that
    names the folder with the parsed lines and their reasons. Lines are parsed once."""
    rejected_line = F.when(F.size("__reasons") > 0, F.col("__line"))     # good rows need no copy of their text
    found = session.stored(parsed.withColumn("__line", rejected_line), f"parsed-{label}")
    good, rejects = tf.split_parsed(found, spec)
    if not rejects.isEmpty():
        raise ValueError(f"{label}: lines rejected, see {found.inputFiles()[0].rpartition('/')[0]}")
    return good


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------- catalog


def catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_tables(raw_catalog(spark, folder))


def catalog_columns(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_columns(raw_catalog(spark, folder))


def catalog_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_foreign_keys(raw_catalog(spark, folder))


def catalog_indexes(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_indexes(raw_catalog(spark, folder))


def catalog_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_primary_keys(raw_catalog(spark, folder))


def catalog_comments(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_comments(raw_catalog(spark, folder))


def catalog_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_integrity(raw_catalog(spark, folder))


def map_column_types(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.map_column_types(raw_catalog(spark, folder))


def unsupported_columns(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.unsupported_columns(raw_catalog(spark, folder))


def select_tables(spark: SparkSession, folder: str, include: str = "ward, visit ,staff") -> DataFrame:
    return catalog.select_tables(raw_catalog(spark, folder), include)


def fk_load_order(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.fk_load_order(raw_catalog(spark, folder))


# ---------------------------------------------------------------- checks of the data tables


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in NOT NULL columns of the data tables; the rows themselves stay as they are."""
    return checks.null_audits(data_tables(spark, folder), specs(spark, folder))


def pk_violations(spark: SparkSession, folder: str) -> DataFrame:
    s, t = specs(spark, folder), data_tables(spark, folder)
    return _union([checks.pk_violations(t[n], s[n]) for n in DATA_TABLES])


def unique_violations(spark: SparkSession, folder: str) -> DataFrame:
    s, t = specs(spark, folder), data_tables(spark, folder)
    return _union([checks.unique_violations(t[n], s[n]) for n in DATA_TABLES])


def fk_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return checks.all_fk_orphans(data_tables(spark, folder), specs(spark, folder))


def identity_state(spark: SparkSession, folder: str) -> DataFrame:
    s, t = specs(spark, folder), data_tables(spark, folder)
    return _union([identity.identity_state(t[n], s[n]) for n in DATA_TABLES])


def _conform(spark: SparkSession, folder: str, table: str, accepted_out: str | None = None) -> DataFrame:
    spec = specs(spark, folder)[table]
    good, rejects = conform(data_tables(spark, folder, [table])[table], spec)
    if accepted_out:
        good.write.mode("errorifexists").parquet(accepted_out)
    return rejects


def conform_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Visit rows that exceed a declared width or precision, with reasons; the accepted
    rows are written typed to the declared schema."""
    return _conform(spark, folder, "visit", session.scratch_dir(spark, "visit-accepted"))


def conform_ward(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(spark, folder, "ward")


def conform_staff(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(spark, folder, "staff")


def preload_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per data table: row count and the rows failing each pre-load check."""
    s, t = specs(spark, folder), data_tables(spark, folder)
    base = _union([checks.row_counts(t[n], s[n]) for n in DATA_TABLES])
    keys = _union([checks.pk_violations(t[n], s[n]) for n in DATA_TABLES]).groupBy("table_name").agg(
        F.sum("rows").alias("key_rows"))
    uniques = _union([checks.unique_violations(t[n], s[n]) for n in DATA_TABLES]).groupBy("table_name").agg(
        F.sum("rows").alias("unique_rows"))
    orphans = checks.all_fk_orphans(t, s).groupBy("table_name").agg(F.sum("rows").alias("orphan_rows"))
    out = base
    for df in (keys, uniques, orphans):
        out = out.join(df, "table_name", "left")
    counts = ["rejected", "null_cells", "key_rows", "unique_rows", "orphan_rows"]
    out = out.select("table_name", "rows", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    return out.withColumn("clean", reduce(lambda a, b: a & b, [F.col(c) == 0 for c in counts]))


# ---------------------------------------------------------------- identities and layout


def _visit(spark: SparkSession, folder: str) -> DataFrame:
    return data_tables(spark, folder, ["visit"])["visit"]


def assign_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Visit with missing ids filled gap-free from the safe next identity."""
    s, t = specs(spark, folder), data_tables(spark, folder)
    state = identity.identity_state(t["visit"], s["visit"]).filter(F.col("column_name") == "id")
    start = state.select("safe_next").first()[0]
    return identity.assign_identity(t["visit"], "id", start)


def assign_sequence_ids(spark: SparkSession, folder: str, sequence: SequenceSpec | None = None) -> DataFrame:
    """Visit with missing ids taken from a named sequence, failing beyond its bounds."""
    sequence = sequence or SequenceSpec("SEQ_visit__id", start=5_000_000_000_000_000, increment=5, minimum=1,
                                        maximum=9_000_000_000_000_000_000)
    return identity.assign_sequence(_visit(spark, folder), "id", sequence)


def key_range_splits(spark: SparkSession, folder: str, n: int = 16) -> DataFrame:
    return identity.key_ranges(_visit(spark, folder), "id", n)


def cluster_by_index(spark: SparkSession, folder: str, index_name: str = "ix_visit_seen") -> DataFrame:
    """Write visit laid out by one of its indexes and return each row's position."""
    spec = specs(spark, folder, ["visit"])["visit"]
    index = next(i for i in spec.indexes if i.name == index_name)
    out = session.scratch_dir(spark, "visit-clustered")
    layout.write_clustered(_visit(spark, folder), index.columns, out)
    return layout.read_with_position(spark, out).select("seen", "id", "rank")


# ---------------------------------------------------------------- text formats of visit


def encode_copy_text(spark: SparkSession, folder: str) -> DataFrame:
    spec = specs(spark, folder, ["visit"])["visit"]
    return tf.render_copy_lines(_visit(spark, folder), spec.names)


def encode_quoted_text(spark: SparkSession, folder: str, null_token: str = "\\N") -> DataFrame:
    spec = specs(spark, folder, ["visit"])["visit"]
    return tf.render_quoted_lines(_visit(spark, folder), spec.names, null_token)


def read_copy_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visit's load text read back into typed rows. A line that doesn't parse stops the job."""
    visit = _visit(spark, folder)
    spec = TableSpec.from_schema("visit", visit.schema)
    return accepted(tf.parse_copy_lines(tf.render_copy_lines(visit), spec), spec, "visit")


def visit_dump_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    visit = _visit(spark, folder)
    spec = TableSpec.from_schema("visit", visit.schema)
    return accepted(tf.parse_dump_lines(tf.render_dump_lines(visit), spec, keep=()), spec, "visit")


def write_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visit's load text written as part files under ``unloaded/visit.dat`` and read back."""
    out = session.scratch_dir(spark, "write-text")
    path = f"{out}/unloaded/visit.dat"
    files.write_text(encode_copy_text(spark, folder), path)
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def project_columns_job(spark: SparkSession, folder: str, columns=("memo", "id", "fee", "seen")) -> DataFrame:
    return project_columns(_visit(spark, folder), list(columns))


# ---------------------------------------------------------------- dumps


def dump_specs(spark: SparkSession, folder: str) -> dict[str, TableSpec]:
    return specs(spark, folder, DUMP_TABLES)


def dump_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Lines of one table's dump files (``unload/<table>/...``)."""
    return spark.read.parquet(f"{folder}/unload_lines.parquet").filter(
        F.col("file").startswith(f"unload/{table}/"))


def parsed_dump(spark: SparkSession, folder: str, table: str, spec: TableSpec | None = None) -> DataFrame:
    spec = spec or dump_specs(spark, folder)[table]
    return tf.parse_dump_lines(dump_lines(spark, folder, table), spec)


def _read_unload(spark, folder, table):
    spec = dump_specs(spark, folder)[table]
    return tf.split_parsed(parsed_dump(spark, folder, table, spec), spec, ("file", "line_no"))


def read_unload_patient(spark: SparkSession, folder: str) -> DataFrame:
    return _read_unload(spark, folder, "patient")[0]


def read_unload_charge(spark: SparkSession, folder: str) -> DataFrame:
    return _read_unload(spark, folder, "charge")[0]


def unload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every dump line that cannot be bound to its table, with reasons."""
    return _union([_read_unload(spark, folder, t)[1].select("file", "line_no", F.lit(t).alias("table_name"),
                                                           "reasons", "line") for t in DUMP_TABLES])


def unload_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, accepted rows and rejected lines per dump file, from one parse."""
    s = dump_specs(spark, folder)
    per_table = [parsed_dump(spark, folder, t, s[t]).groupBy("file").agg(
        F.count("*").alias("lines"), F.count_if(F.size("__reasons") == 0).alias("accepted"))
        .select("file", F.lit(t).alias("table_name"), "lines", "accepted",
                (F.col("lines") - F.col("accepted")).alias("rejected")) for t in DUMP_TABLES]
    return _union(per_table)


def patient_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    patients = read_unload_patient(spark, folder)
    return patients.groupBy("id").count().filter((F.col("count") > 1) | F.col("id").isNull()).select(
        "id", F.col("count").alias("rows"))


CHARGE_PATIENT = ForeignKey("fk_charge_patient", "charge", ("patient_id",), "patient", ("id",))


def charge_patient_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Dumped charges whose patient is not among the dumped patients."""
    # stored without the other columns, so that lines are parsed once
    charges = session.stored(read_unload_charge(spark, folder).select("file", "line_no", "id", "patient_id"), "charge-keys")
    return checks.orphan_rows(charges, read_unload_patient(spark, folder), CHARGE_PATIENT)


# ---------------------------------------------------------------- publishing


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store ward, staff and visit as catalog tables with their comments, and read the
    stored comments back from the catalog."""
    s, t = specs(spark, folder), data_tables(spark, folder)
    location = session.scratch_dir(spark, "published")
    database = "tableshift_" + location.rsplit("-", 1)[-1]
    publish.create_database(spark, database, location)
    out = []
    for n in DATA_TABLES:
        spec = s[n]
        publish.publish_table(t[n], f"{database}.{n}", spec.comment,
                              {c.name: c.comment for c in spec.columns if c.comment is not None},
                              {i.name: i.comment for i in spec.indexes if i.comment is not None})
        out.append(publish.read_comments(spark, f"{database}.{n}", n))
    return _union(out)


# ---------------------------------------------------------------- what the target will take


def quarantine_for_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split ward, staff and visit into rows that the target accepts with all constraints on, and
    rows that it would refuse. Returns the refused rows counted by table, reason and key."""
    return quarantine(data_tables(spark, folder), specs(spark, folder), out or session.scratch_dir(spark, "for-load"))
