"""Publish migrated tables to the Spark catalog with their comments.

A table is stored as a catalog table whose description is the table comment, whose
column metadata carries the column comments, and whose table properties carry index
comments (``index.<name>.comment``), so that comments travel with the data instead of
living in a separate script. A missing comment stays missing; it never becomes the text
``null``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INDEX_PROPERTY = "index.{}.comment"


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    out = []
    for ch in value:
        if ch in ("\\", "'"):
            out.append("\\" + ch)
        elif ord(ch) < 0x20 or ord(ch) == 0x7F:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def publish_table(df: DataFrame, name: str, comment: str | None = None, column_comments=None,
                  index_comments=None, path: str | None = None) -> None:
    """Create catalog table ``name`` with comments and load ``df`` into it."""
    spark = df.sparkSession
    column_comments = column_comments or {}
    fields = [T.StructField(f.name, f.dataType, True,
                            {"comment": column_comments[f.name]} if f.name in column_comments else {})
              for f in df.schema.fields]
    options = {"path": path} if path else {}
    spark.catalog.createTable(name, source="parquet", schema=T.StructType(fields), description=comment, **options)
    for index, text in (index_comments or {}).items():
        if text is not None:
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES "
                      f"({sql_string(INDEX_PROPERTY.format(index))} = {sql_string(text)})")
    df.write.insertInto(name)


def read_comments(spark: SparkSession, name: str, table_label: str | None = None) -> DataFrame:
    """Stored comments of a catalog table as ``(table_name, kind, object_name, comment)``.
    Only metadata is read: one row per commented object."""
    label = table_label or name.split(".")[-1]
    rows = []
    table = spark.catalog.getTable(name)
    if table.description is not None:
        rows.append((label, "table", None, table.description))
    for c in spark.catalog.listColumns(name):
        if c.description is not None:
            rows.append((label, "column", c.name, c.description))
    props = spark.sql(f"SHOW TBLPROPERTIES {name}").filter(
        F.col("key").startswith("index.") & F.col("key").endswith(".comment"))
    meta = spark.createDataFrame(rows, "table_name string, kind string, object_name string, comment string")
    indexes = props.select(F.lit(label).alias("table_name"), F.lit("index").alias("kind"),
                           F.regexp_extract("key", r"^index\.(.*)\.comment$", 1).alias("object_name"),
                           F.col("value").alias("comment"))
    return meta.unionByName(indexes)


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {sql_string(location)}")
