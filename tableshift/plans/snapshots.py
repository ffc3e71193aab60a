"""Jobs over the snapshots of many source databases in one folder.

``source_rows`` holds rows of any table as text cells in column order, ``unload_bytes`` the
raw lines of dump files, and ``unload_files`` what is declared about each file. The catalog
says which column a cell belongs to, so one plan serves all tables of all databases.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tableshift import session
from tableshift.functions import cells, charset, text
from tableshift.operators.conform import one_pass
from tableshift.operators.conform import quote_identifier as q
from tableshift.plans import catalog, clinic


def _positions(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table a map from column name to the place of its cell, from 0."""
    order = Window.partitionBy("db_id", "table_id").orderBy("column_id")
    places = raw["systabcol"].select("db_id", "table_id", "column_name", (F.row_number().over(order) - 1).alias("at"))
    return places.groupBy("db_id", "table_id").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "at"))).alias("places"))


def _source_text(c: Column, dtype: T.DataType) -> Column:
    """A typed value as the source writes it into a text cell."""
    return F.concat(F.lit("0x"), text.iso_value(c, dtype)) if isinstance(dtype, T.BinaryType) else text.iso_value(c, dtype)


def _cells(spark: SparkSession, folder: str, raw: dict[str, DataFrame], used: set[tuple[int, str]]) -> DataFrame:
    """Rows of all tables with data: ``db_id``, ``table_id`` and ``cells``. Of tables stored
    under their own name, only the columns in ``used`` (table id and name) are read; other cells
    are NULL."""
    named = (catalog.catalog_tables(raw).filter((F.col("db_id") == clinic.DB_ID) & F.col("table_name").isin(*clinic.DATA_TABLES))
             .join(_positions(raw), ["db_id", "table_id"]).select("table_id", "table_name", "places").collect())
    rows = (spark.read.parquet(f"{folder}/source_rows.parquet").select("db_id", "table_id", "cells")
            .filter((F.col("db_id") != clinic.DB_ID) | ~F.col("table_id").isin([r.table_id for r in named])))
    for r in named:
        table = clinic.data_tables(spark, folder, [r.table_name])[r.table_name]
        values = [_source_text(F.col(q(c)), table.schema[c].dataType) if (r.table_id, c) in used else F.lit(None).cast("string")
                  for c in sorted(r.places, key=r.places.get)]
        rows = rows.union(table.select(F.lit(clinic.DB_ID), F.lit(r.table_id), F.array(*values)))
    return rows


def _columns_in(keys: DataFrame) -> set[tuple[int, str]]:
    """Columns of the named tables that foreign keys use."""
    own = keys.filter(F.col("db_id") == clinic.DB_ID)
    sides = own.select("table_id", F.explode("columns")).union(own.select("ref_table_id", F.explode("ref_columns")))
    return {tuple(r) for r in sides.distinct().collect()}


def fk_orphans_by_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Child key values without a parent, for every declared foreign key of every database
    whose two tables have data, with the number of child rows that hold each.

    Key parts compare as text. A child key with a NULL part is exempt, and a NULL matches
    nothing. Keys are counted per value before they meet the parents' distinct keys, so a
    value that most rows share is one row by then."""
    raw = catalog.load_catalog(spark, folder)
    keys = catalog.foreign_keys_by_id(raw)
    rows = _cells(spark, folder, raw, _columns_in(keys))
    filled = rows.select("db_id", "table_id").distinct()
    child, parent = (_positions(raw).withColumnsRenamed({"table_id": i, "places": p})
                     for i, p in (("table_id", "child"), ("ref_table_id", "parent")))
    keys = (keys.join(filled, ["db_id", "table_id"], "left_semi")
            .join(filled.withColumnRenamed("table_id", "ref_table_id"), ["db_id", "ref_table_id"], "left_semi")
            .join(child, ["db_id", "table_id"]).join(parent, ["db_id", "ref_table_id"])
            .select("db_id", "table_id", "table_name", "fk_name", "ref_table_id", "ref_table",
                    F.transform("columns", lambda c: F.col("child")[c]).alias("at"),
                    F.transform("ref_columns", lambda c: F.col("parent")[c]).alias("ref_at")))
    # stored, so that its size is known when it is joined with all rows
    keys = session.stored(keys, "foreign-keys")

    def values(wanted: DataFrame, places: str) -> DataFrame:
        found = rows.join(wanted, ["db_id", "table_id"]).withColumn(
            "key", F.transform(places, lambda at: F.get("cells", at)))
        return found.filter(~F.exists("key", lambda part: part.isNull()))

    group = ["db_id", "table_id", "table_name", "fk_name", "ref_table_id", "ref_table", "ref_at", "key"]
    held = one_pass(values(keys, "at").groupBy(*group).agg(F.count("*").alias("rows")), [*group, "rows"])
    parents = values(keys.select("db_id", F.col("ref_table_id").alias("table_id"), "ref_at").distinct(), "ref_at").select(
        "db_id", F.col("table_id").alias("ref_table_id"), "ref_at", "key").distinct()
    return held.join(parents, ["db_id", "ref_table_id", "ref_at", "key"], "left_anti").select(
        "db_id", "table_id", "table_name", "fk_name", "ref_table", "key", "rows")


def discover_foreign_keys(spark: SparkSession, folder: str, percent: int = 5) -> DataFrame:
    """References between the tables of each database, recovered from the data: every ordered list of
    columns in which at most ``percent`` of the rows hold no primary key of some table.

    Rows with a NULL in such a list don't count, and values compare as text. First each column meets each
    part of each key on its own, as distinct values with their number of rows. A list matches in no more rows
    than its weakest column does, so only lists that can still pass are then looked up as whole keys.
    ``parents`` is the number of different keys found, ``declared`` whether the catalog has the reference."""
    raw = catalog.load_catalog(spark, folder)
    own = raw["systabcol"].filter(F.col("db_id") == clinic.DB_ID)
    rows = _cells(spark, folder, raw, {tuple(r) for r in own.select("table_id", "column_name").collect()})
    table, parent = ["db_id", "table_id"], ["db_id", "ref_table_id"]

    def values(at: str) -> Column:
        return F.transform(at, lambda i: F.get("cells", i))

    def whole(key: str) -> Column:
        return ~F.exists(key, lambda part: part.isNull())

    # small tables are stored, so that their size is known when they are joined with all rows
    keys = session.stored(catalog.index_columns(raw).filter("index_id = 0").join(_positions(raw), table).select(
        *table, F.transform("columns", lambda c: F.col("places")[c["name"]]).alias("key_at")), "keys")
    held = session.stored(rows.join(keys, table).select("db_id", F.col("table_id").alias("ref_table_id"), values("key_at").alias("key"))
                          .filter(whole("key")).distinct(), "held-keys")
    parts = held.select(*parent, F.posexplode("key").alias("part", "value")).distinct()
    longest = parts.agg(F.max(F.char_length("value"))).first()[0] or 0
    cell = rows.select(*table, F.posexplode("cells").alias("at", "value")).filter(F.char_length("value") <= longest)
    alone = (cell.groupBy(*table, "at", "value").agg(F.count("*").alias("rows")).join(parts, ["db_id", "value"])
             .groupBy(*table, *parent[1:], "part", "at").agg(F.sum("rows").alias("matched"), F.count("*").alias("parents")))

    def grown(lists: Column, part: Column) -> Column:
        """Each list with each column that matches the next part of the key and is not in it yet."""
        return F.flatten(F.transform(lists, lambda some: F.transform(
            F.filter("hits", lambda x: (x["part"] == part) & ~F.exists(some, lambda y: y["at"] == x["at"])),
            lambda x: F.concat(some, F.array(x)))))

    hit = "array<struct<part:int,at:int,matched:bigint,parents:bigint>>"
    lists = (alone.groupBy(*table, "ref_table_id").agg(F.collect_list(F.struct("part", "at", "matched", "parents")).cast(hit).alias("hits"))
             .join(keys.withColumnRenamed("table_id", "ref_table_id"), parent)
             .withColumn("list", F.explode(F.aggregate(F.sequence(F.lit(0), F.size("key_at") - 1), F.array(F.array().cast(hit)), grown)))
             .select(*table, "ref_table_id", "key_at", F.transform("list", lambda x: x["at"]).alias("at"),
                     F.array_min(F.transform("list", lambda x: x["matched"])).alias("matched"), F.get("list", F.lit(0))["parents"].alias("parents"))
             .filter((F.col("table_id") != F.col("ref_table_id")) | (F.col("at") != F.col("key_at"))))
    filled = rows.groupBy(*table, F.transform("cells", lambda x: x.isNotNull()).alias("filled")).agg(F.count("*").alias("n"))
    candidate = [*table, "ref_table_id", "key_at", "at"]
    passes = 100 * (F.col("rows") - F.col("matched")) <= percent * F.col("rows")
    lists = session.stored(lists.join(filled, table).filter(F.forall("at", lambda i: F.get("filled", i)))
                           .groupBy(*candidate, "matched", "parents").agg(F.sum("n").alias("rows")).filter(passes), "candidates")

    several = lists.filter(F.size("at") > 1).drop("matched", "parents")
    counted = (rows.join(several, table).select(*several.columns, values("at").alias("key")).filter(whole("key"))
               .groupBy(*several.columns, "key").agg(F.count("*").alias("n")).join(held, [*parent, "key"])
               .groupBy(*several.columns).agg(F.sum("n").alias("matched"), F.count("*").alias("parents")).filter(passes))
    found = lists.filter(F.size("at") == 1).unionByName(counted)

    columns = raw["systabcol"].groupBy(*table).agg(F.sort_array(F.collect_list(F.struct("column_id", "column_name")))["column_name"].alias("names"))
    named = raw["systab"].select(*table, "table_name").join(columns, table)
    declared = catalog.foreign_keys_by_id(raw).select(*table, "ref_table_id", F.array_sort(F.arrays_zip(
        F.col("columns").alias("a"), F.col("ref_columns").alias("b"))).alias("pairs")).distinct().withColumn("declared", F.lit(True))
    return (found.join(named, table).join(named.toDF("db_id", "ref_table_id", "ref_table", "ref_names"), parent)
            .withColumns({"columns": F.transform("at", lambda i: F.get("names", i)), "ref_columns": F.transform("key_at", lambda i: F.get("ref_names", i))})
            .withColumn("pairs", F.array_sort(F.arrays_zip(F.col("columns").alias("a"), F.col("ref_columns").alias("b"))))
            .join(declared, [*table, "ref_table_id", "pairs"], "left")
            .select(*table, "table_name", "columns", "ref_table_id", "ref_table", "ref_columns", "rows",
                    (F.col("rows") - F.col("matched")).alias("orphans"), "parents", F.coalesce("declared", F.lit(False)).alias("declared")))


def _dump_lines(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Raw dump lines with the columns of their file's row in ``files``, their charset (UTF-8 where
    none is declared), their ``text``, NULL where they are not valid in it, and the other charset if
    the line ``fits`` it instead."""
    lines = spark.read.parquet(f"{folder}/unload_bytes.parquet").join(files, "file", "left")
    data, legacy = F.col("line"), F.coalesce(F.lower("encoding") == "windows-1252", F.lit(False))
    utf8, cp1252 = charset.decodable(data, "UTF-8"), charset.decodable(data, "windows-1252")
    decoded = F.when(legacy & cp1252, charset.decode(data, "windows-1252")).when(~legacy & utf8, data.cast("string"))
    fits = F.when(legacy & ~cp1252 & utf8, "UTF-8").when(~legacy & ~utf8 & cp1252, "windows-1252")
    return lines.withColumns({"encoding": F.when(legacy, "windows-1252").otherwise("UTF-8"), "text": decoded, "fits": fits})


def dump_encoding_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Raw dump lines that are not valid in the charset declared for their file (UTF-8 where
    none is), and the other charset if the line ``fits`` it. All other lines are written as
    decoded text (``file``, ``line_no``, ``line``) to a scratch folder."""
    files = spark.read.parquet(f"{folder}/unload_files.parquet").select("file", "db_id", "table_id", "encoding").distinct()
    lines = _dump_lines(spark, folder, files)
    session.stored(lines.filter(F.col("text").isNotNull()).select("file", "line_no", F.col("text").alias("line")), "decoded-lines")
    return lines.filter(F.col("text").isNull()).select("file", "line_no", "db_id", "table_id", "encoding", "fits")


def _declared(raw: dict[str, DataFrame]) -> DataFrame:
    """Every column of every table with its ``type`` as ``functions.cells`` reads it."""
    return raw["systabcol"].join(raw["sysdomain"], ["db_id", "domain_id"], "left").select(
        "db_id", "table_id", "column_id", "column_name", cells.column_type(F.col("domain_name"), F.col("width"), F.col("scale")).alias("type"),
        (F.upper("nulls") == "N").alias("not_null"), (F.lower("default") == "autoincrement").alias("autoinc"), "max_identity")


def _scales(declared: DataFrame) -> list[int]:
    return sorted(r[0] for r in declared.filter("type.kind = 'decimal'").select("type.scale").distinct().collect())


def _bound_lines(lines: DataFrame, scales: list[int]) -> DataFrame:
    """Dump lines bound to the columns of their file: ``line`` becomes load text, and ``reasons`` says
    why a line can't be loaded: ``file`` (not declared), ``charset``, ``field_count``, or a column and
    what is wrong with its value."""
    kept = ["file", "line_no", "db_id", "table_id", "layout"]
    fields = text.split_dump_line(F.regexp_replace("text", r"\r\z", ""))
    split = one_pass(lines, [*kept, F.col("line").alias("raw"), "columns", "text", fields.alias("fields")])

    def cell(x: Column) -> Column:
        value, misquoted = text.dump_value(x["fields"])
        return F.struct(value.alias("cell"), misquoted.alias("misquoted"), x["columns"]["type"].alias("type"), x["columns"]["name"].alias("name"))

    def judged(x: Column) -> Column:
        found = cells.judged(x, scales)
        return F.struct(found["text"].alias("text"), F.when(x["misquoted"], "cast").otherwise(found["reason"]).alias("reason"), x["name"].alias("name"))

    fits = F.size("fields") == F.size("columns")
    split = one_pass(split, [*kept, "raw", "text", "columns", fits.alias("fits"), F.when(fits, F.transform(F.arrays_zip("fields", "columns"), cell)).alias("cells")])
    split = one_pass(split, [*kept, "raw", "text", "columns", "fits", F.transform("cells", judged).alias("cells")])
    wrong = F.transform(F.filter("cells", lambda x: x["reason"].isNotNull()), lambda x: F.concat_ws(":", x["name"], x["reason"]))
    reasons = (F.when(F.col("columns").isNull(), F.array(F.lit("file"))).when(F.col("text").isNull(), F.array(F.lit("charset")))
               .when(~F.col("fits"), F.array(F.lit("field_count"))).otherwise(wrong))
    return split.select(*kept, "raw", F.array_join(F.transform("cells", lambda x: x["text"]), ",").alias("line"), reasons.alias("reasons"))


def _file_columns(spark: SparkSession, folder: str, raw: dict[str, DataFrame]) -> DataFrame:
    """Each dump file with its table, charset, ``columns`` (name and type, in the file's order), and the
    ``layout``, a number for each order of columns that a table's files have."""
    files = spark.read.parquet(f"{folder}/unload_files.parquet").withColumn(
        "layout", F.dense_rank().over(Window.partitionBy("db_id", "table_id").orderBy("columns")))
    typed = (files.select("file", "db_id", "table_id", F.posexplode("columns").alias("at", "column_name"))
             .join(_declared(raw), ["db_id", "table_id", "column_name"], "left").groupBy("file")
             .agg(F.sort_array(F.collect_list(F.struct("at", F.col("column_name").alias("name"), "type"))).alias("types")))
    any_text = F.from_json(F.lit('{"kind": "any"}'), cells.TYPE)
    bound = F.transform("types", lambda c: F.struct(c["name"].alias("name"), F.coalesce(c["type"], any_text).alias("type")))
    # stored, so that its size is known when it is joined with all lines
    return session.stored(files.join(typed, "file").select("file", "db_id", "table_id", "layout", "encoding", bound.alias("columns")), "file-columns")


def _write_load_text(lines: DataFrame, named: DataFrame, raw: dict[str, DataFrame], out: str, mount_prefix: str) -> None:
    """Write each ``line`` to ``<out>/unloaded``, a folder per table, and in it one per ``layout`` of
    columns; and to ``<out>/manifest`` the table, columns, path, encoding and rows of each file. ``named``
    has the ``columns`` of each layout."""
    place = ["db_id", "table_id", "layout"]
    lines.select(*place, "line").hint("rebalance", *place).write.partitionBy(*place).option("lineSep", "\n").text(f"{out}/unloaded")
    # folders are read from the path, since without any line there are none to find
    written = (lines.sparkSession.read.options(lineSep="\n", recursiveFileLookup=True).text(f"{out}/unloaded")
               .groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count("*").alias("rows"))
               .select("path", "rows", *[F.regexp_extract("path", f"/{c}=([0-9]+)/", 1).cast("int").alias(c) for c in place]))
    path = F.concat(F.lit(f"{mount_prefix}/unloaded"), F.element_at(F.split("path", "/unloaded"), -1))
    tables = raw["systab"].select("db_id", "table_id", "table_name")
    written.join(named.select(*place, "columns").distinct(), place).join(tables, ["db_id", "table_id"]).select(
        "db_id", "table_name", "columns", path.alias("path"), F.lit("UTF-8").alias("encoding"), "rows").write.parquet(f"{out}/manifest")


def _write_bound(lines: DataFrame, files: DataFrame, raw: dict[str, DataFrame], out: str, mount_prefix: str) -> DataFrame:
    """Write ``lines`` of ``_bound_lines`` as load text with a manifest, and those with ``reasons`` as they
    were to ``<out>/quarantine``. Returns the accepted lines."""
    good = F.size("reasons") == 0
    accepted = lines.filter(good)
    names = files.withColumn("columns", F.transform("columns", lambda c: c["name"]))
    _write_load_text(accepted, names, raw, out, mount_prefix)
    lines.filter(~good).select("file", "line_no", "db_id", "table_id", "reasons", F.col("raw").alias("line")).write.parquet(f"{out}/quarantine")
    return accepted


def raw_dump_migration(spark: SparkSession, folder: str, mount_prefix: str = "/load", out: str | None = None) -> DataFrame:
    """Turn the raw dump files of all tables into UTF-8 load text in one go.

    The schema is data here: each line meets the types of its file's columns in a join, so one plan and
    the same few jobs serve any number of tables. Writes load text, quarantined lines and a manifest
    under ``out``. Returns the accepted lines: ``file``, ``line_no`` and ``line``."""
    raw = catalog.load_catalog(spark, folder)
    files = _file_columns(spark, folder, raw)
    lines = session.stored(_bound_lines(_dump_lines(spark, folder, files), _scales(_declared(raw))), "bound-lines")
    return _write_bound(lines, files, raw, out or session.scratch_dir(spark, "raw-dumps"), mount_prefix).select("file", "line_no", "line")


def repair_dump_text(spark: SparkSession, folder: str, mount_prefix: str = "/load", out: str | None = None) -> DataFrame:
    """Dump lines whose text is not what their file's charset makes of it: ``file``, ``line_no``, the
    repaired ``text``, and how many bytes are ``lost``.

    Such files were written by programs that disagreed on the charset, often within a line. Repaired
    lines go through the same steps as in ``raw_dump_migration``: those that fit their table are written
    to ``out`` as load text, the others and those with lost bytes are quarantined there."""
    raw = catalog.load_catalog(spark, folder)
    files = _file_columns(spark, folder, raw)
    beyond_ascii = F.octet_length("line") != F.length(F.regexp_replace(F.decode("line", "ISO-8859-1"), "[^\\x{0}-\\x{7F}]", ""))
    lines = _dump_lines(spark, folder, files).filter(beyond_ascii)
    lines = one_pass(lines, [*lines.columns, charset.decode_mixed(F.col("line")).alias("mixed")])
    repaired = session.stored(lines.filter(~F.col("text").eqNullSafe(F.col("mixed.text"))), "repaired-lines")
    whole = repaired.withColumn("text", F.when(F.col("mixed.lost") == 0, F.col("mixed.text")))
    bound = session.stored(_bound_lines(whole, _scales(_declared(raw))), "bound-lines")
    _write_bound(bound, files, raw, out or session.scratch_dir(spark, "repaired-dumps"), mount_prefix)
    return repaired.select("file", "line_no", "mixed.*")


def _rules(raw: dict[str, DataFrame], filled: DataFrame) -> DataFrame:
    """What to look for in each table with data, as ``rules``: which cells form a ``key`` of what.

    A foreign key is a key ``of`` the parent table, for the child's rows (``child`` is then set) as well
    as for the parent's, so that both meet in one group."""
    places = _positions(raw)
    columns = catalog.index_columns(raw).select("db_id", "table_id", "index_id", F.transform("columns", lambda c: c["name"]).alias("names"))

    def at(names: str, of: str = "places") -> Column:
        return F.transform(names, lambda n: F.col(of)[n])

    def rule(what: Column, of: Column, child: Column, key: Column) -> Column:
        return F.struct(what.alias("what"), of.cast("int").alias("of"), child.cast("int").alias("child"), key.alias("at")).alias("rule")

    keys = raw["sysidx"].filter("index_id = 0 or index_category = 3 and `unique` = 2").join(columns, ["db_id", "table_id", "index_id"]).join(
        places, ["db_id", "table_id"]).select("db_id", "table_id", rule(
            F.when(F.col("index_id") == 0, "key").otherwise(F.concat(F.lit("unique "), "index_id")), F.col("table_id"), F.lit(None), at("names")))
    parents = places.withColumnsRenamed({"table_id": "ref_table_id", "places": "ref_places"})
    links = (catalog.foreign_keys_by_id(raw).join(filled, ["db_id", "table_id"], "left_semi")
             .join(filled.withColumnRenamed("table_id", "ref_table_id"), ["db_id", "ref_table_id"], "left_semi")
             .join(places, ["db_id", "table_id"]).join(parents, ["db_id", "ref_table_id"])
             .withColumn("what", F.concat(F.lit("row of "), at("ref_columns", "ref_places").cast("string"))))
    children = links.select("db_id", "table_id", rule(F.col("what"), F.col("ref_table_id"), F.col("table_id"), at("columns")))
    held = links.select("db_id", F.col("ref_table_id").alias("table_id"), rule(
        F.col("what"), F.col("ref_table_id"), F.lit(None), at("ref_columns", "ref_places"))).distinct()
    return keys.unionByName(children).unionByName(held).groupBy("db_id", "table_id").agg(F.collect_list("rule").alias("rules"))


def snapshot_preload_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and rows failing each pre-load check, for every table with data in any database.

    All checks of all tables share one pass. A row gives its keys, each marked with what it is a key
    of, and one entry for itself with its unfit values, NULLs and identity. These are counted together,
    so a key that many rows hold is one row per task before it is shuffled."""
    raw = catalog.load_catalog(spark, folder)
    declared = _declared(raw)
    key_columns = raw["sysidxcol"].select("db_id", "table_id", "column_id").distinct().withColumn("in_key", F.lit(True))
    read = declared.filter(F.col("db_id") == clinic.DB_ID).join(key_columns, ["db_id", "table_id", "column_id"], "left").filter(
        "in_key or not_null or autoinc or type.kind not in ('any', 'binary')")     # other cells can't fail
    rows = _cells(spark, folder, raw, {tuple(r) for r in read.select("table_id", "column_name").collect()})
    tables = declared.groupBy("db_id", "table_id").agg(F.sort_array(F.collect_list(F.struct(
        "column_id", "type", "not_null", F.coalesce("autoinc", F.lit(False)).alias("autoinc"), "max_identity"))).alias("columns"))
    filled = session.stored(rows.select("db_id", "table_id").distinct(), "filled-tables")
    # stored, so that its size is known when it is joined with all rows
    tables = session.stored(filled.join(tables, ["db_id", "table_id"]).join(_rules(raw, filled), ["db_id", "table_id"], "left"), "table-rules")

    scales = _scales(declared)
    unfit = F.exists(F.arrays_zip("cells", "columns"), lambda x: cells.judged(
        F.struct(x["cells"].alias("cell"), x["columns"]["type"].alias("type")), scales)["reason"].isNotNull())
    nulls = F.size(F.filter(F.arrays_zip("cells", "columns"), lambda x: x["cells"].isNull() & x["columns"]["not_null"]))
    identity = F.array_max(F.transform(F.filter(F.arrays_zip("cells", "columns"), lambda x: x["columns"]["autoinc"]), lambda x: x["cells"].try_cast("bigint")))
    found = F.transform("rules", lambda r: F.struct(
        r["what"].alias("what"), r["of"].alias("of"), r["child"].alias("child"), F.transform(r["at"], lambda i: F.get("cells", i)).alias("key"),
        F.lit(0).alias("unfit"), F.lit(0).alias("nulls"), F.lit(None).cast("bigint").alias("identity")))
    itself = F.struct(F.lit("row").alias("what"), F.col("table_id").alias("of"), F.lit(None).cast("int").alias("child"), F.array().cast("array<string>").alias("key"),
                      unfit.cast("int").alias("unfit"), nulls.alias("nulls"), identity.alias("identity"))
    facts = rows.join(tables, ["db_id", "table_id"]).select("db_id", F.inline(F.concat(F.array(itself), F.coalesce(found, F.array().cast(
        "array<struct<what:string,of:int,child:int,key:array<string>,unfit:int,nulls:int,identity:bigint>>")))))
    partial_key = F.exists("key", lambda part: part.isNull())
    counted = facts.filter(F.col("what").isin("row", "key") | ~partial_key).groupBy("db_id", "of", "what", "key", "child").agg(
        F.count("*").alias("rows"), F.sum("unfit").alias("unfit"), F.sum("nulls").alias("nulls"), F.max("identity").alias("identity"))
    own = F.col("child").isNull()
    groups = one_pass(counted.groupBy("db_id", "of", "what", "key").agg(
        F.coalesce(F.sum(F.when(own, F.col("rows"))), F.lit(0)).alias("own"), F.max("unfit").alias("unfit"), F.max("nulls").alias("nulls"),
        F.max("identity").alias("identity"), F.collect_list(F.when(~own, F.struct("child", "rows"))).alias("children")),
        ["db_id", "of", "what", "key", "own", "unfit", "nulls", "identity", "children"])
    none, what, many = F.lit(0).cast("bigint"), F.col("what"), F.col("own") > 1

    def count(table: Column, **figures: Column) -> Column:
        names = ("rows", "rejected", "null_cells", "key_rows", "unique_rows", "orphan_rows", "identity")
        return F.struct(table.alias("table_id"), *[figures.get(n, F.lit(None).cast("bigint") if n == "identity" else none).cast("bigint").alias(n) for n in names])

    parts = (F.when(what == "row", F.array(count(F.col("of"), rows=F.col("own"), rejected=F.col("unfit"), null_cells=F.col("nulls"), identity=F.col("identity"))))
             .when((what == "key") & (many | partial_key), F.array(count(F.col("of"), key_rows=F.col("own"))))
             .when(what.startswith("unique ") & many, F.array(count(F.col("of"), unique_rows=F.col("own"))))
             .when(what.startswith("row of ") & (F.col("own") == 0), F.transform("children", lambda c: count(c["child"], orphan_rows=c["rows"]))))
    sums = groups.select("db_id", F.inline(parts)).groupBy("db_id", "table_id").agg(
        *[F.sum(c).alias(c) for c in ("rows", "rejected", "null_cells", "key_rows", "unique_rows", "orphan_rows")], F.max("identity").alias("identity"))
    after = F.array_max(F.transform(F.filter("columns", lambda c: c["autoinc"]), lambda c: F.coalesce(c["max_identity"] + 1, F.lit(1).cast("bigint"))))
    checks = ["rejected", "null_cells", "key_rows", "unique_rows", "orphan_rows"]
    return (sums.join(tables, ["db_id", "table_id"]).join(raw["systab"].select("db_id", "table_id", "table_name"), ["db_id", "table_id"])
            .select("db_id", "table_id", "table_name", "rows", *checks, F.when(after.isNotNull(), F.greatest(after, F.col("identity") + 1)).alias("next_id"),
                    reduce(lambda a, b: a & b, [F.col(c) == 0 for c in checks]).alias("clean")))


def fit_target_types(spark: SparkSession, folder: str) -> DataFrame:
    """Target types that hold every value, for columns of tables with data whose declared type has no
    target or does not fit some of their values.

    Each cell is measured once by the type beside it: characters, digits, and the whole number it is.
    The largest of these per column decide: text gets the width of its longest value, whole numbers the
    smallest type that also holds the declared range, decimals their declared scale and as many digits
    as they need. Whatever else does not fit becomes ``text``."""
    raw = catalog.load_catalog(spark, folder)
    declared = _declared(raw)
    typed = declared.filter((F.col("db_id") == clinic.DB_ID) & ~F.col("type.kind").isin("any", "binary"))     # stored binary values fit
    rows = _cells(spark, folder, raw, {tuple(r) for r in typed.select("table_id", "column_name").collect()})
    # stored, so that its size is known when it is joined with all rows
    columns = session.stored(declared.join(rows.select("db_id", "table_id").distinct(), ["db_id", "table_id"], "left_semi").groupBy("db_id", "table_id").agg(
        F.sort_array(F.collect_list(F.struct("column_id", "column_name", "type"))).alias("columns")), "column-types")
    each = rows.join(columns, ["db_id", "table_id"]).select("db_id", "table_id", F.explode(F.filter(
        F.arrays_zip("cells", "columns"), lambda x: x["cells"].isNotNull() & (x["columns"]["type"]["kind"] != "any"))).alias("x"))
    cell, of, kind = F.col("cell"), F.col("type"), F.col("type.kind")
    judged = one_pass(each.select("db_id", "table_id", "x.columns.column_id", "x.columns.type", F.col("x.cells").alias("cell")),
                      ["db_id", "table_id", "column_id", "type", "cell", cells.judged(F.struct("cell", "type"), _scales(declared)).alias("found")])
    plain = cell.rlike(text.INT_TEXT) | (kind == "decimal") & cell.rlike(text.DECIMAL_TEXT)
    # a number beyond 38 digits has no rounded form: its own digits count, and as many as the scale
    unrounded = F.concat(F.split_part(F.trim(cell), F.lit("."), F.lit(1)), F.when(kind == "decimal", F.repeat(F.lit("0"), of["scale"])).otherwise(""))
    digits = F.length(F.regexp_replace(F.translate(F.coalesce("found.text", unrounded), "-.", ""), "^0+", ""))
    whole = F.trim(cell).try_cast("decimal(38,0)")
    found = judged.groupBy("db_id", "table_id", "column_id").agg(
        F.count_if(F.col("found.reason").isNotNull()).alias("unfit"), F.max(F.char_length(cell)).alias("chars"),
        F.bool_and(plain).alias("plain"), F.max(F.when(plain, digits)).alias("digits"), F.min(whole).alias("least"), F.max(whole).alias("most"))

    low, high = F.least("least", "type.low"), F.greatest("most", "type.high")
    number = F.when(F.col("digits") > 38, F.format_string("NUMERIC(%d,0)", "digits"))
    for name, bits in (("SMALLINT", 15), ("INTEGER", 31), ("BIGINT", 63)):
        number = number.when((low >= -2 ** bits) & (high <= 2 ** bits - 1), name)
    fitted = (F.when(kind == "text", F.format_string("VARCHAR(%d)", "chars"))
              .when((kind == "whole") & F.col("plain"), number.otherwise(F.format_string("NUMERIC(%d,0)", "digits")))
              .when((kind == "decimal") & F.col("plain"), F.format_string("NUMERIC(%d,%d)", F.greatest("digits", F.lit(1)), "type.scale"))
              .otherwise("text"))
    targets = catalog.map_column_types(raw).select("db_id", "table_name", "column_name", "target_type")
    return (columns.select("db_id", "table_id", F.inline("columns")).join(found, ["db_id", "table_id", "column_id"], "left")
            .join(raw["systab"].select("db_id", "table_id", "table_name"), ["db_id", "table_id"])
            .join(targets, ["db_id", "table_name", "column_name"], "left").filter(F.col("target_type").isNull() | (F.col("unfit") > 0))
            .select("db_id", "table_id", "table_name", "column_name", "target_type", F.coalesce("unfit", F.lit(0)).alias("unfit"), fitted.alias("fitted_type")))


def trial_extract(spark: SparkSession, folder: str, share: int = 100, mount_prefix: str = "/load", out: str | None = None) -> DataFrame:
    """Cut a small database that refers to nothing outside itself out of each snapshot.

    It starts with the rows whose key is one whole number divisible by ``share``, and takes in every row
    that a kept row refers to. Rounds look only at rows whose key was asked for last; they read the keys
    of rows, not the rows. The kept rows are written under ``out`` as load text with a manifest, a folder
    per table. Returns ``key`` and ``rows`` of each kept key per table."""
    out = out or session.scratch_dir(spark, "trial")
    raw = catalog.load_catalog(spark, folder)
    declared = _declared(raw)
    scales = _scales(declared)
    everything = declared.filter(F.col("db_id") == clinic.DB_ID).select("table_id", "column_name").collect()
    rows = session.stored_with_ids(_cells(spark, folder, raw, {tuple(r) for r in everything}), "all-rows", "row")
    filled = session.stored(rows.select("db_id", "table_id").distinct(), "filled-tables")
    kinds = declared.groupBy("db_id", "table_id").agg(F.sort_array(F.collect_list(F.struct("column_id", "column_name", "type"))).alias("columns"))
    rules = session.stored(filled.join(kinds, ["db_id", "table_id"]).join(_rules(raw, filled), ["db_id", "table_id"], "left"), "table-rules")

    def keys(child: bool) -> Column:
        """Keys that other rows refer to a row by, or with ``child`` those that it refers to, without those
        that have a NULL part."""
        found = F.transform(F.filter("rules", lambda r: r["what"].startswith("row of ") & (r["child"].isNotNull() == F.lit(child))), lambda r: F.struct(
            r["what"].alias("what"), r["of"].alias("of"), F.transform(r["at"], lambda i: F.get("cells", i)).alias("value")))
        return F.filter(found, lambda k: ~F.exists(k["value"], lambda part: part.isNull()))

    own = F.element_at(F.filter("rules", lambda r: r["what"] == "key"), 1)["at"]
    first = F.get("cells", F.get(own, F.lit(0)))
    whole = F.get("columns", F.get(own, F.lit(0)))["type"]["kind"] == "whole"
    starts = F.coalesce((F.size(own) == 1) & whole & (first.try_cast("decimal(38,0)") % share == 0), F.lit(False))
    linked = session.stored(rows.join(rules, ["db_id", "table_id"]).select(
        "db_id", "row", starts.alias("starts"), keys(False).alias("holds"), keys(True).alias("needs")), "row-keys")
    held = linked.select("db_id", "row", "needs", F.explode("holds").alias("key"))

    # each round appends the rows and the keys it finds to folders of its own under these two
    kept, asked = session.scratch_dir(spark, "kept-rows"), session.scratch_dir(spark, "asked-keys")
    fresh, turn = linked.filter("starts").select("db_id", "row", "needs"), 0
    while True:
        fresh.write.parquet(f"{kept}/turn={turn}")
        now = spark.read.schema(fresh.schema).parquet(f"{kept}/turn={turn}")
        wanted = now.select("db_id", F.explode("needs").alias("key")).distinct()
        if turn:
            wanted = wanted.join(spark.read.schema(wanted.schema).parquet(asked), ["db_id", "key"], "left_anti")
        wanted.write.parquet(f"{asked}/turn={turn}")
        wanted = spark.read.schema(wanted.schema).parquet(f"{asked}/turn={turn}")
        if wanted.isEmpty():
            break
        # a row may hold several keys and be kept already
        fresh = held.join(wanted, ["db_id", "key"], "left_semi").select("db_id", "row", "needs").dropDuplicates(["row"]).join(
            spark.read.schema(fresh.schema).parquet(kept).select("row"), "row", "left_anti").select("db_id", "row", "needs")
        turn += 1
    chosen = session.stored(rows.join(spark.read.schema(fresh.schema).parquet(kept).select("row"), "row", "left_semi").join(rules, ["db_id", "table_id"]).select(
        "db_id", "table_id", "cells", "columns", F.coalesce(F.transform(own, lambda i: F.get("cells", i)), F.array().cast("array<string>")).alias("key")), "trial-rows")

    def load_text(x: Column) -> Column:     # what does not fit its type stays as the source has it
        found = cells.judged(F.struct(x["cells"].alias("cell"), x["columns"]["type"].alias("type")), scales)
        return F.when(found["reason"].isNull(), found["text"]).otherwise(text.copy_field(x["cells"], T.StringType()))

    lines = chosen.select("db_id", "table_id", F.lit(1).alias("layout"), F.array_join(F.transform(F.arrays_zip("cells", "columns"), load_text), ",").alias("line"))
    listed = rules.select("db_id", "table_id", F.lit(1).alias("layout"), F.transform("columns", lambda c: c["column_name"]).alias("columns"))
    _write_load_text(lines, listed, raw, out, mount_prefix)
    names = raw["systab"].select("db_id", "table_id", "table_name")
    return (chosen.groupBy("db_id", "table_id", "key").agg(F.count("*").alias("rows")).join(names, ["db_id", "table_id"])
            .select("db_id", "table_id", "table_name", "key", "rows"))
