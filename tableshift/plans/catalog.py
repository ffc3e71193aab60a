"""Source catalog jobs: tables, columns, keys, indexes and comments as DataFrames.

The input is the source system catalog (``sysuser``, ``systab``, ``sysremark``,
``sysdomain``, ``systabcol``, ``sysidx``, ``sysidxcol``, ``sysfkey``), each table starting
with ``db_id`` so that one job can serve catalog snapshots of many databases. Every
join matches within one ``db_id``. The owners that are migrated are a parameter
(``owners``, default ``("dba",)``), matched case-sensitively.

The catalog is small next to table data, but nothing here assumes that: all results
are DataFrames built from joins and grouped, ordered ``collect_list`` aggregations.
Only ``specs_from_catalog`` collects, and only one database's metadata, to build
column expressions.
"""

from __future__ import annotations

import json
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tableshift import session
from tableshift.functions import types as st
from tableshift.spec import ColumnSpec, ForeignKey, IndexSpec, TableSpec, parse_include

# The source's system tables and their columns, each with the database it describes. Declared here, so that
# no job has to look into the files for them.
SCHEMAS = {
    "sysuser": "db_id int, user_id int, user_name string",
    "systab": "db_id int, table_id int, table_name string, creator int, table_type int, object_id bigint",
    "sysremark": "db_id int, object_id bigint, remarks string",
    "sysdomain": "db_id int, domain_id int, domain_name string",
    "systabcol": "db_id int, table_id int, column_id int, column_name string, domain_id int, nulls string, width int, scale int, "
                 "`default` string, max_identity bigint, object_id bigint",
    "sysidx": "db_id int, table_id int, index_id int, index_name string, index_category int, `unique` int, object_id bigint",
    "sysidxcol": "db_id int, table_id int, index_id int, column_id int, sequence int, `order` string",
    "sysfkey": "db_id int, foreign_table_id int, foreign_index_id int, primary_table_id int, primary_index_id int",
}
CATALOG_TABLES = tuple(SCHEMAS)
DEFAULT_OWNERS = ("dba",)


def load_catalog(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The eight catalog tables stored as ``<folder>/<name>.parquet``."""
    return {name: spark.read.schema(schema).parquet(f"{folder}/{name}.parquet") for name, schema in SCHEMAS.items()}


def _owners(raw, owners) -> DataFrame:
    return (raw["sysuser"].filter(F.col("user_name").isin(list(owners)))
            .select("db_id", F.col("user_id").alias("creator"), F.col("user_name").alias("owner")))


def _remarks(raw, key: str = "object_id", name: str = "comment") -> DataFrame:
    return raw["sysremark"].select("db_id", F.col("object_id").alias(key), F.col("remarks").alias(name))


def catalog_tables(raw: dict[str, DataFrame], owners=DEFAULT_OWNERS) -> DataFrame:
    """Base tables (``table_type`` 1) created by one of ``owners``, with their comment."""
    t = raw["systab"].filter(F.col("table_type") == 1)
    return (t.join(_owners(raw, owners), ["db_id", "creator"])
            .join(_remarks(raw), ["db_id", "object_id"], "left")
            .select("db_id", "owner", "table_name", "table_id", "comment"))


def select_tables(raw: dict[str, DataFrame], include: str | None = None, owners=DEFAULT_OWNERS) -> DataFrame:
    """``catalog_tables`` limited to a comma-separated allow-list of names (trimmed,
    empty items dropped, unset or empty meaning all). Only data is limited: the other
    catalog jobs still see every table."""
    names = parse_include(include)
    tables = catalog_tables(raw, owners)
    return tables if names is None else tables.filter(F.col("table_name").isin(names))


def _columns_with_domains(raw, owners) -> DataFrame:
    tables = catalog_tables(raw, owners).select("db_id", "owner", "table_name", "table_id")
    pk = (raw["sysidxcol"].filter(F.col("index_id") == 0)
          .select("db_id", "table_id", "column_id").distinct().withColumn("primary_key", F.lit(True)))
    domains = raw["sysdomain"].select("db_id", "domain_id", F.col("domain_name").alias("source_type"))
    return (raw["systabcol"].join(tables, ["db_id", "table_id"])
            .join(domains, ["db_id", "domain_id"], "left")
            .join(pk, ["db_id", "table_id", "column_id"], "left")
            .join(_remarks(raw), ["db_id", "object_id"], "left")
            .select("db_id", "owner", "table_name", "table_id", "column_id", "column_name", "source_type",
                    "width", "scale",
                    (F.upper("nulls") == "Y").alias("nullable"),
                    F.coalesce("primary_key", F.lit(False)).alias("primary_key"),
                    F.coalesce(F.lower("default") == "autoincrement", F.lit(False)).alias("autoinc"),
                    F.when(F.lower("default") == "autoincrement", F.lit(None)).otherwise(F.col("default"))
                    .alias("default_expr"),
                    F.coalesce(F.col("max_identity") + 1, F.lit(1)).cast("bigint").alias("next_value"),
                    "comment"))


def catalog_columns(raw: dict[str, DataFrame], owners=DEFAULT_OWNERS) -> DataFrame:
    """Every column of the selected tables whose type exists in ``sysdomain``: type,
    width, nullability, primary-key membership, default, identity and comment. The
    ordinal counts columns of known type in ``column_id`` order."""
    cols = _columns_with_domains(raw, owners).filter(F.col("source_type").isNotNull())
    order = Window.partitionBy("db_id", "table_id").orderBy("column_id")
    return cols.select("db_id", "owner", "table_name", F.row_number().over(order).cast("int").alias("ordinal"),
                       "column_name", "source_type", "width", "scale", "nullable", "primary_key", "autoinc",
                       "default_expr", "next_value", "comment")


def _type_lookup(spark: SparkSession) -> DataFrame:
    rows = [(name, logical, target, sparkt) for name, logical, target, sparkt in st.SOURCE_TYPES]
    return F.broadcast(spark.createDataFrame(
        rows, "source_type string, logical_type string, target_template string, spark_template string"))


def _with_types(df: DataFrame) -> DataFrame:
    lookup = _type_lookup(df.sparkSession)
    typed = df.join(lookup, "source_type", "left")
    lt = F.col("logical_type")
    # as in functions.types, a decimal without a width is the widest
    w = F.when(lt.isin("NUMERIC", "DECIMAL"), F.coalesce("width", F.lit(38))).otherwise(F.col("width"))
    s = F.coalesce(F.col("scale"), F.lit(0))
    target = (F.when(lt == "NUMERIC", F.format_string("NUMERIC(%d,%d)", w, s))
              .when(lt == "DECIMAL", F.format_string("DECIMAL(%d,%d)", w, s))
              .when(lt.isin("CHAR", "VARCHAR"),
                    F.when(w.isNull(), F.lit("VARCHAR")).otherwise(F.format_string("VARCHAR(%d)", w)))
              .otherwise(F.col("target_template")))
    sparkt = (F.when(lt.isin("NUMERIC", "DECIMAL"), F.format_string("decimal(%d,%d)", w, s))
              .otherwise(F.col("spark_template")))
    return typed.withColumn("target_type", target).withColumn("spark_type", sparkt).withColumn(
        "supported", lt.isNotNull())


def map_column_types(raw: dict[str, DataFrame], owners=DEFAULT_OWNERS) -> DataFrame:
    """``catalog_columns`` with logical, target and Spark type, and whether the source
    type can be migrated at all. Source names match case-sensitively."""
    return _with_types(catalog_columns(raw, owners)).select(
        "db_id", "table_name", "column_name", "source_type", "logical_type", "target_type", "spark_type",
        "supported")


def unsupported_columns(raw: dict[str, DataFrame], owners=DEFAULT_OWNERS) -> DataFrame:
    """Columns whose type has no target mapping, including columns whose domain is
    missing from ``sysdomain`` (source type NULL)."""
    return (_with_types(_columns_with_domains(raw, owners)).filter(~F.col("supported"))
            .select("db_id", "table_name", "column_name", "source_type", "nullable", "primary_key"))


def index_columns(raw: dict[str, DataFrame]) -> DataFrame:
    """Per index: its columns as ``array<struct<name, desc>>`` ordered by sequence."""
    names = raw["systabcol"].select("db_id", "table_id", "column_id", "column_name")
    entries = raw["sysidxcol"].join(names, ["db_id", "table_id", "column_id"])
    return (entries.groupBy("db_id", "table_id", "index_id")
            .agg(F.sort_array(F.collect_list(F.struct(
                F.col("sequence"), F.col("column_name").alias("name"),
                (F.col("order") == "D").alias("desc")))).alias("entries"))
            .select("db_id", "table_id", "index_id",
                    F.transform("entries", lambda e: F.struct(e["name"].alias("name"), e["desc"].alias("desc")))
                    .alias("columns")))


def catalog_primary_keys(raw: dict[str, DataFrame], owners=DEFAULT_OWNERS) -> DataFrame:
    """Each selected table's primary key (index 0) as one ordered column list."""
    keys = index_columns(raw).filter(F.col("index_id") == 0)
    return (catalog_tables(raw, owners).join(keys, ["db_id", "table_id"])
            .select("db_id", "owner", "table_name", F.transform("columns", lambda e: e["name"]).alias("key_columns")))


def catalog_indexes(raw: dict[str, DataFrame], owners=DEFAULT_OWNERS) -> DataFrame:
    """Secondary indexes (category 3) of tables created by ``owners``, keyed by table
    and name so that equal names on different tables stay apart. ``unique`` code 2
    is a unique index; codes 1 and 4 are not."""
    tables = (raw["systab"].join(_owners(raw, owners), ["db_id", "creator"])
              .select("db_id", "table_id", "table_name", "owner"))
    idx = raw["sysidx"].filter(F.col("index_category") == 3)
    return (idx.join(tables, ["db_id", "table_id"])
            .join(index_columns(raw), ["db_id", "table_id", "index_id"])
            .join(_remarks(raw), ["db_id", "object_id"], "left")
            .select("db_id", "owner", "table_name", "index_name", (F.col("unique") == 2).alias("is_unique"),
                    "columns", "comment"))


def foreign_keys_by_id(raw: dict[str, DataFrame], owners=DEFAULT_OWNERS) -> DataFrame:
    """``catalog_foreign_keys`` with the ids of both tables, which stay apart where two owners
    use one table name, and without actions."""
    cols = index_columns(raw).select("db_id", "table_id", "index_id",
                                     F.transform("columns", lambda e: e["name"]).alias("names"))
    child_index = (raw["sysidx"].filter(F.col("index_category") == 2)
                   .select("db_id", F.col("table_id").alias("foreign_table_id"),
                           F.col("index_id").alias("foreign_index_id"), F.col("index_name").alias("fk_name")))
    child_table = raw["systab"].select("db_id", F.col("table_id").alias("foreign_table_id"),
                                       F.col("table_name").alias("table_name"))
    parent_table = (raw["systab"].join(_owners(raw, owners), ["db_id", "creator"])
                    .select("db_id", F.col("table_id").alias("primary_table_id"),
                            F.col("table_name").alias("ref_table"), "owner"))
    child_cols = cols.select("db_id", F.col("table_id").alias("foreign_table_id"),
                             F.col("index_id").alias("foreign_index_id"), F.col("names").alias("columns"))
    parent_cols = cols.select("db_id", F.col("table_id").alias("primary_table_id"),
                              F.col("index_id").alias("primary_index_id"), F.col("names").alias("ref_columns"))
    return (raw["sysfkey"]
            .join(child_index, ["db_id", "foreign_table_id", "foreign_index_id"])
            .join(parent_table, ["db_id", "primary_table_id"])
            .join(child_table, ["db_id", "foreign_table_id"])
            .join(child_cols, ["db_id", "foreign_table_id", "foreign_index_id"])
            .join(parent_cols, ["db_id", "primary_table_id", "primary_index_id"])
            .select("db_id", "owner", "fk_name", F.col("foreign_table_id").alias("table_id"), "table_name", "columns",
                    F.col("primary_table_id").alias("ref_table_id"), "ref_table", "ref_columns"))


def catalog_foreign_keys(raw: dict[str, DataFrame], owners=DEFAULT_OWNERS) -> DataFrame:
    """Foreign keys whose parent table is created by ``owners``: child columns in the
    order of the child index, paired position by position with the parent key's
    columns. The catalog records no actions, so both are ``NO_ACTION``."""
    return foreign_keys_by_id(raw, owners).select(
        "db_id", "owner", "fk_name", "table_name", "columns", "ref_table", "ref_columns",
        F.lit("NO_ACTION").alias("on_update"), F.lit("NO_ACTION").alias("on_delete"))


def catalog_comments(raw: dict[str, DataFrame], owners=DEFAULT_OWNERS) -> DataFrame:
    """Remarks on the selected tables, their columns and their secondary indexes, to be
    stored with the migrated tables. Objects without a remark give no row."""
    tables = catalog_tables(raw, owners)
    on_tables = tables.filter(F.col("comment").isNotNull()).select(
        "db_id", "table_name", F.lit("table").alias("kind"), F.lit(None).cast("string").alias("object_name"),
        "comment")
    keys = tables.select("db_id", "table_id", "table_name")
    on_columns = (raw["systabcol"].join(keys, ["db_id", "table_id"]).join(_remarks(raw), ["db_id", "object_id"])
                  .select("db_id", "table_name", F.lit("column").alias("kind"),
                          F.col("column_name").alias("object_name"), "comment"))
    on_indexes = (raw["sysidx"].filter(F.col("index_category") == 3).join(keys, ["db_id", "table_id"])
                  .join(_remarks(raw), ["db_id", "object_id"])
                  .select("db_id", "table_name", F.lit("index").alias("kind"),
                          F.col("index_name").alias("object_name"), "comment"))
    return on_tables.unionByName(on_columns).unionByName(on_indexes)


def _dangling(child: DataFrame, parent: DataFrame, child_keys, parent_keys, check: str) -> DataFrame:
    """Child rows whose key matches no parent row, counted per dangling value."""
    p = parent.select("db_id", *[F.col(pk).alias(f"__k{i}") for i, pk in enumerate(parent_keys)]).distinct()
    c = child.select("db_id", *[F.col(ck).alias(f"__k{i}") for i, ck in enumerate(child_keys)])
    keys = [f"__k{i}" for i in range(len(child_keys))]
    ref = F.concat_ws(":", *[F.col(k).cast("string") for k in keys])
    return (c.join(p, ["db_id", *keys], "left_anti")
            .groupBy("db_id", *keys).count()
            .select("db_id", F.lit(check).alias("check"), ref.alias("ref"), F.col("count").alias("rows")))


def catalog_integrity(raw: dict[str, DataFrame]) -> DataFrame:
    """Catalog rows that point at missing objects, one row per rule and dangling value.
    An empty result means specs can be built for every table."""
    r = raw
    checks = [
        _dangling(r["systab"], r["sysuser"], ["creator"], ["user_id"], "systab.creator->sysuser"),
        _dangling(r["systabcol"], r["systab"], ["table_id"], ["table_id"], "systabcol.table_id->systab"),
        _dangling(r["systabcol"], r["sysdomain"], ["domain_id"], ["domain_id"], "systabcol.domain_id->sysdomain"),
        _dangling(r["sysidx"], r["systab"], ["table_id"], ["table_id"], "sysidx.table_id->systab"),
        _dangling(r["sysidxcol"], r["sysidx"], ["table_id", "index_id"], ["table_id", "index_id"],
                  "sysidxcol.index_id->sysidx"),
        _dangling(r["sysidxcol"], r["systabcol"], ["table_id", "column_id"], ["table_id", "column_id"],
                  "sysidxcol.column_id->systabcol"),
        _dangling(r["sysfkey"], r["systab"], ["foreign_table_id"], ["table_id"], "sysfkey.foreign_table_id->systab"),
        _dangling(r["sysfkey"], r["systab"], ["primary_table_id"], ["table_id"], "sysfkey.primary_table_id->systab"),
        _dangling(r["sysfkey"], r["sysidx"], ["foreign_table_id", "foreign_index_id"], ["table_id", "index_id"],
                  "sysfkey.foreign_index_id->sysidx"),
        _dangling(r["sysfkey"], r["sysidx"], ["primary_table_id", "primary_index_id"], ["table_id", "index_id"],
                  "sysfkey.primary_index_id->sysidx"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def fk_load_order(raw: dict[str, DataFrame], owners=DEFAULT_OWNERS) -> DataFrame:
    """Load level per table: 0 without parents, else one more than its deepest parent,
    so loading level by level never inserts a child before its parent. Self-references
    are ignored; tables on or below a cycle of several tables get level NULL.

    Levels are found by rounds over the key graph, one level per round; each round's
    result is checkpointed, and the loop stops when a round assigns no table.
    """
    nodes = catalog_tables(raw, owners).select("db_id", "table_name").distinct()
    fks = catalog_foreign_keys(raw, owners)
    edges = (fks.filter(F.col("ref_table") != F.col("table_name"))
             .select("db_id", F.col("ref_table").alias("parent"), F.col("table_name").alias("child"))
             .join(nodes.withColumnRenamed("table_name", "parent"), ["db_id", "parent"], "left_semi")
             .join(nodes.withColumnRenamed("table_name", "child"), ["db_id", "child"], "left_semi")
             .distinct())
    edges = session.reliable_checkpoint(edges)
    parents = edges.groupBy("db_id", "child").agg(F.count("*").alias("n_parents"))
    levels = session.reliable_checkpoint(
        nodes.join(edges.select("db_id", F.col("child").alias("table_name")).distinct(), ["db_id", "table_name"],
                   "left_anti").withColumn("level", F.lit(0)))
    while True:
        known = levels.select("db_id", F.col("table_name").alias("parent"), F.col("level").alias("parent_level"))
        ready = (edges.join(known, ["db_id", "parent"])
                 .groupBy("db_id", "child").agg(F.count("*").alias("n_known"), F.max("parent_level").alias("top"))
                 .join(parents, ["db_id", "child"])
                 .filter(F.col("n_known") == F.col("n_parents"))
                 .select("db_id", F.col("child").alias("table_name"), (F.col("top") + 1).alias("level"))
                 .join(levels, ["db_id", "table_name"], "left_anti"))
        ready = session.reliable_checkpoint(ready)
        if ready.isEmpty():
            break
        levels = session.reliable_checkpoint(levels.unionByName(ready))
    return nodes.join(levels, ["db_id", "table_name"], "left").select("db_id", "table_name",
                                                                       F.col("level").cast("int"))


def _metadata(raw: dict[str, DataFrame], db_id: int) -> dict[str, list[dict]]:
    """All catalog rows of one database, gathered in a single Spark job. NULLs are left out."""
    parts = [raw[name].filter(F.col("db_id") == db_id).select(F.lit(name).alias("name"), F.to_json(F.struct("*")).alias("row"))
             for name in CATALOG_TABLES]
    found: dict[str, list[dict]] = {name: [] for name in CATALOG_TABLES}
    for r in reduce(DataFrame.union, parts).collect():
        found[r.name].append(json.loads(r.row))
    return found


def specs_from_catalog(raw: dict[str, DataFrame], db_id: int, tables=None, owners=DEFAULT_OWNERS,
                       ) -> dict[str, TableSpec]:
    """``TableSpec`` per selected table of one database, by name; where several owners use one name,
    by ``owner.name``. This is the one place metadata is collected to the driver: the catalog of
    that database, a row per column, key part, index and comment."""
    rows = _metadata(raw, db_id)
    owner_of = {u["user_id"]: u["user_name"] for u in rows["sysuser"] if u["user_name"] in owners}
    owned = {t["table_id"]: t for t in rows["systab"] if t["creator"] in owner_of}
    comments = {r["object_id"]: r["remarks"] for r in rows["sysremark"]}
    domains = {d["domain_id"]: d["domain_name"] for d in rows["sysdomain"]}
    columns: dict[int, dict[int, dict]] = {}
    for c in sorted(rows["systabcol"], key=lambda c: c["column_id"]):
        columns.setdefault(c["table_id"], {})[c["column_id"]] = c
    entries: dict[tuple[int, int], list[tuple[str, bool]]] = {}     # columns of each index, and whether they descend
    in_key = {(e["table_id"], e["column_id"]) for e in rows["sysidxcol"] if e["index_id"] == 0}
    for e in sorted(rows["sysidxcol"], key=lambda e: e["sequence"]):
        column = columns.get(e["table_id"], {}).get(e["column_id"])
        if column:
            entries.setdefault((e["table_id"], e["index_id"]), []).append((column["column_name"], e["order"] == "D"))

    def column_spec(c: dict) -> ColumnSpec:
        default = c.get("default")
        counts = (default or "").lower() == "autoincrement"
        return ColumnSpec(c["column_name"], domains.get(c["domain_id"]), c.get("width"), c.get("scale"), c["nulls"].upper() == "Y",
                          (c["table_id"], c["column_id"]) in in_key, counts, None if counts else default,
                          c.get("max_identity", 0) + 1, comments.get(c["object_id"]))

    indexes: dict[int, list[IndexSpec]] = {}
    names = {}      # of foreign keys
    for i in rows["sysidx"]:
        place = i["table_id"], i["index_id"]
        if i["index_category"] == 3 and place in entries:
            indexes.setdefault(i["table_id"], []).append(
                IndexSpec(i["index_name"], tuple(entries[place]), i["unique"] == 2, comments.get(i["object_id"])))
        elif i["index_category"] == 2:
            names[place] = i["index_name"]
    fks: dict[int, list[ForeignKey]] = {}
    for f in rows["sysfkey"]:
        child, parent = (f["foreign_table_id"], f["foreign_index_id"]), (f["primary_table_id"], f["primary_index_id"])
        if child[0] in owned and parent[0] in owned and child in names and child in entries and parent in entries:
            fks.setdefault(child[0], []).append(ForeignKey(
                names[child], owned[child[0]]["table_name"], tuple(c for c, _ in entries[child]),
                owned[parent[0]]["table_name"], tuple(c for c, _ in entries[parent])))
    found = []
    for table_id, t in owned.items():
        if t["table_type"] == 1 and table_id in columns and (tables is None or t["table_name"] in tables):
            found.append(TableSpec(
                t["table_name"], tuple(map(column_spec, columns[table_id].values())), tuple(c for c, _ in entries.get((table_id, 0), ())),
                tuple(sorted(indexes.get(table_id, ()), key=lambda i: i.name)), tuple(sorted(fks.get(table_id, ()), key=lambda f: f.name)),
                comments.get(t["object_id"]), owner_of[t["creator"]], db_id))
    used = Counter(spec.name for spec in found)
    return {spec.name if used[spec.name] == 1 else f"{spec.owner}.{spec.name}": spec for spec in sorted(found, key=lambda s: s.name)}
