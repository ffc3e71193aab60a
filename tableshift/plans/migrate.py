"""Whole migrations: bind data to declared schemas, check it, and write load text.

Four ways in, matching how the source can be reached:

* ``dump_to_load_files`` -- *script mode*: the source's dump files plus its catalog.
* ``hybrid_export`` -- a declared spec plus rows read from the source tables.
* ``catalog_driven_export`` -- everything from the source: specs built from the
  catalog, then every owned base table with data exported.
* ``jdbc_migration`` -- the same straight from the live source, catalog included.

Each writes one load-text folder per table and a manifest under a fresh output
folder, keeps rows that fail NOT NULL or key checks (they are reported, not dropped),
and returns a per-table summary. Tables are exported one after another, each as a
fully parallel Spark job; there is no driver-side thread pool.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tableshift import session
from tableshift.operators import checks
from tableshift.operators.conform import project_columns, target_identifier
from tableshift.operators.conform import quote_identifier as q
from tableshift.plans import catalog, clinic
from tableshift.functions import types as st
from tableshift.sources import files, jdbc
from tableshift.sources import textformats as tf
from tableshift.spec import TableSpec, parse_include


def export_tables_job(spark: SparkSession, folder: str, include: str = "ward,staff,visit",
                      mount_prefix: str = "/load", encoding: str = "UTF-8", out: str | None = None) -> DataFrame:
    """Export the allow-listed data tables as load text; returns the manifest."""
    names = parse_include(include) or list(clinic.DATA_TABLES)
    specs = clinic.specs(spark, folder, names)
    tables = clinic.data_tables(spark, folder, [n for n in names if n in specs])
    out = out or session.scratch_dir(spark, "export")
    return files.export_tables(tables, specs, out, include, mount_prefix, encoding)


def late_changes_export(spark: SparkSession, folder: str, table: str = "visit", changed_column: str = "modified",
                        since: str = "2025-01-01 00:00:00", mount_prefix: str = "/load",
                        encoding: str = "UTF-8") -> DataFrame:
    """Delta load after a first migration: export only the rows of ``table`` changed at
    or after ``since`` (by ``changed_column``), as load text in declared column order with
    a manifest, so the target can replace those rows. The filter reaches the Parquet
    scan, so unchanged row groups are skipped by their statistics. Returns the manifest."""
    spec = clinic.specs(spark, folder, [table])[table]
    scan = spark.read.parquet(f"{folder}/{table}.parquet").filter(
        F.col(changed_column) >= F.lit(since).cast("timestamp_ntz"))
    changed = project_columns(scan, spec.names)
    out = session.scratch_dir(spark, f"{table}-changes")
    files.export_table(tf.render_copy_lines(changed, spec.names), table, spec.names, out, mount_prefix, encoding)
    return files.read_manifest(spark, out)


def load_plan(spark: SparkSession, folder: str, include: str = "ward,staff,visit",
              mount_prefix: str = "/load") -> DataFrame:
    """Export the allow-listed tables and return their manifest rows with each table's
    load level from the foreign-key graph, so a bulk loader that loads level by level
    never inserts a child before its parent. Tables on a cycle of foreign keys have
    level NULL and must be loaded with deferred checks."""
    manifest = export_tables_job(spark, folder, include, mount_prefix)
    levels = (catalog.fk_load_order(catalog.load_catalog(spark, folder))
              .filter(F.col("db_id") == clinic.DB_ID).select("table_name", "level"))
    return manifest.join(levels, "table_name", "left").select("level", "table_name", "path", "rows")


def hybrid_export(spark: SparkSession, folder: str, include: str = "ward,staff,visit",
                  mount_prefix: str = "/load", encoding: str = "UTF-8") -> DataFrame:
    """Spec from the catalog, rows from the source tables: read each table by its
    declared column list, count NULLs in NOT NULL columns without dropping rows, and
    write load text plus a manifest."""
    names = parse_include(include) or list(clinic.DATA_TABLES)
    specs = clinic.specs(spark, folder, names)
    out = session.scratch_dir(spark, "hybrid")
    tables = {n: project_columns(spark.read.parquet(f"{folder}/{n}.parquet"), specs[n].names)
              for n in names}
    audits = checks.null_audits(tables, {n: specs[n] for n in names}).groupBy("table_name").agg(
        F.sum("null_rows").alias("null_cells"))
    manifest = files.export_tables(tables, specs, out, include, mount_prefix, encoding)
    per_table = manifest.groupBy("table_name").agg(F.first("columns").alias("columns"), F.sum("rows").alias("rows"),
                                                   F.count("*").alias("files"))
    return (per_table.join(audits, "table_name", "left")
            .select("table_name", "columns", F.col("rows").cast("bigint"),
                    F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells"),
                    F.col("files").cast("bigint")))


def catalog_driven_export(spark: SparkSession, folder: str, overrides: dict[str, TableSpec] | None = None,
                          mount_prefix: str = "/load") -> DataFrame:
    """Build specs for every owned base table of the database from the catalog and
    export those whose data is present in ``folder``; tables without content are
    skipped. An exported table with an unsupported column type fails the job unless
    ``overrides`` gives its spec."""
    raw = catalog.load_catalog(spark, folder)
    tables = catalog.catalog_tables(raw).filter(F.col("db_id") == clinic.DB_ID).select("table_name")
    unsupported = (catalog.map_column_types(raw).filter(F.col("db_id") == clinic.DB_ID)
                   .groupBy("table_name").agg(F.count_if(~F.col("supported")).alias("unsupported")))
    names = [r.table_name for r in tables.collect()]  # one name per catalog table
    available = [n for n in names if session.path_exists(spark, f"{folder}/{n}.parquet")]
    specs = clinic.specs(spark, folder, available)
    specs.update(overrides or {})
    for n in available:
        bad = [c.name for c in specs[n].columns if not c.supported]
        if bad:
            raise ValueError(f"table {n}: unsupported column types in {bad}; pass an override spec")
    data = {n: project_columns(spark.read.parquet(f"{folder}/{n}.parquet"), specs[n].names)
            for n in available}
    out = session.scratch_dir(spark, "catalog-export")
    manifest = files.export_tables(data, specs, out, None, mount_prefix)
    written = manifest.groupBy("table_name").agg(F.sum("rows").cast("bigint").alias("rows"))
    return (tables.join(written, "table_name", "left").join(unsupported, "table_name", "left")
            .select("table_name", F.col("rows").isNotNull().alias("exported"), "rows",
                    F.coalesce("unsupported", F.lit(0)).cast("bigint").alias("unsupported")))


def dump_to_load_files(spark: SparkSession, folder: str, mount_prefix: str = "/load",
                       encoding: str = "UTF-8") -> DataFrame:
    """Script-mode migration of the dumped tables: bind each table's dump lines to its
    declared columns, quarantine lines that do not bind, write the accepted rows as load
    text with a manifest, and report NULL, key and reference violations (rows that
    break them are still written)."""
    specs = clinic.dump_specs(spark, folder)
    out = session.scratch_dir(spark, "dump-load")
    run_id = uuid.uuid4().hex[:12]
    accepted, metrics = {}, []
    for name in clinic.DUMP_TABLES:
        spec = specs[name]
        parsed = session.stored(clinic.parsed_dump(spark, folder, name, spec), f"parsed-{name}")
        good, rejects = tf.split_parsed(parsed, spec, ("file", "line_no"))
        accepted[name] = good
        rejects.write.mode("errorifexists").parquet(f"{out}/quarantine/{name}")
        files.export_table(tf.render_copy_lines(good, spec.names), name, spec.names, out, mount_prefix, encoding,
                           run_id)
        fits = F.size("__reasons") == 0
        nulls = [F.count_if(fits & F.col(f"__v{i}").isNull()) for i, c in enumerate(spec.columns) if not c.nullable]
        counts = parsed.agg(F.count_if(fits).alias("rows"), F.count_if(~fits).alias("rejected"),
                            reduce(lambda a, b: a + b, nulls, F.lit(0)).alias("null_violations"))
        keys = checks.pk_violations(good, spec).agg(F.sum("rows").alias("key_violations"))
        metrics += [(name, counts), (name, keys)]
    orphans = checks.orphan_rows(accepted["charge"], accepted["patient"], clinic.CHARGE_PATIENT)
    metrics.append(("charge", orphans.agg(F.count("*").alias("orphans"))))
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [df.withColumn("table_name", F.lit(name)) for name, df in metrics])
    columns = spark.createDataFrame([(name, specs[name].names) for name in clinic.DUMP_TABLES], "table_name string, columns array<string>")
    figures = ("rows", "rejected", "null_violations", "key_violations", "orphans")
    sums = found.groupBy("table_name").agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in figures])
    return columns.join(sums, "table_name").select("table_name", "columns", *figures)


def _split_column(spec: TableSpec) -> str | None:
    """A whole-number column to divide a table by: an identity, else part of the primary key."""
    whole = [c for c in spec.columns if c.logical_type in st.INTEGER_TYPES and (c.autoinc or c.name in spec.primary_key)]
    return min(whole, key=lambda c: not c.autoinc).name if whole else None


def jdbc_migration(spark: SparkSession, url: str, db_id: int = clinic.DB_ID, owners=catalog.DEFAULT_OWNERS, readers: int = 8,
                   mount_prefix: str = "/load", out: str | None = None, properties=None) -> DataFrame:
    """Migrate every owned base table that a live source holds, reading catalog and rows over JDBC.

    Each table is read once, by ``readers`` queries of about equally many rows, and goes straight to
    load text. The NULLs in its NOT NULL columns are counted on the way; their rows stay. Under ``out``
    are ``unloaded`` with a folder per table, ``manifest``, and ``null_audit``. Returns the lines as
    written: ``table_name`` and ``line``."""
    out = out or session.scratch_dir(spark, "jdbc-migration")
    held = {name.lower(): name for name in jdbc.table_names(spark, url, properties)}
    raw = {name: session.stored(jdbc.read_jdbc(spark, url, target_identifier(held[name]), properties=properties), name)
           for name in catalog.CATALOG_TABLES}
    specs = {name: spec for name, spec in catalog.specs_from_catalog(raw, db_id, owners=owners).items() if name.lower() in held}
    nulls = []
    for name, spec in specs.items():
        split = _split_column(spec)
        rows = project_columns(jdbc.read_jdbc(spark, url, target_identifier(held[name.lower()]), split_column=split and target_identifier(split),
                                              num_partitions=readers, properties=properties), spec.names)
        seen = Observation(f"nulls of {name}")
        counts = [F.count_if(F.col(q(c)).isNull()).alias(f"n{i}") for i, c in enumerate(spec.not_null)]
        rows = rows.observe(seen, F.count("*").alias("rows"), *counts)
        if files.export_table(tf.render_copy_lines(rows, spec.names), name, spec.names, out, mount_prefix):
            nulls += [(name, c, seen.get[f"n{i}"]) for i, c in enumerate(spec.not_null)]
    spark.createDataFrame(nulls, "table_name string, column_name string, null_rows bigint").write.parquet(f"{out}/null_audit")
    return _written_lines(spark, out)


def _written_lines(spark: SparkSession, out: str) -> DataFrame:
    """``table_name`` and ``line`` of everything exported to ``out``."""
    lines = spark.createDataFrame([], "table_name string, line string")
    for name in sorted(files.exported_tables(spark, out)):
        written = spark.read.option("lineSep", "\n").text(f"{out}/unloaded/{name}.dat")
        lines = lines.union(written.select(F.lit(name), "value"))
    return lines


def export_quoted_tables(spark: SparkSession, folder: str, null_token: str = "", out: str | None = None) -> DataFrame:
    """The clinic's data tables exported as quoted text, which tells an empty text from NULL:
    ``table_name`` and ``line`` of every row, read back from the files."""
    out = out or session.scratch_dir(spark, "quoted")
    specs, tables = clinic.specs(spark, folder), clinic.data_tables(spark, folder)
    files.export_tables(tables, specs, out, render=lambda df: tf.render_quoted_lines(df, df.columns, null_token))
    return _written_lines(spark, out)
