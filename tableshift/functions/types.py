"""Source type names and the target and Spark types they migrate to.

A source column is declared by a lower-case type name plus a width and a scale. Each
supported name maps to one logical type, one PostgreSQL target type and one Spark type;
names outside the table (``time``, ``varbit``, ``uniqueidentifier`` ...) are unsupported
and must be overridden or skipped before a load.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Supported source spellings: source name, logical type, target type, Spark type.
# ``{w}`` and ``{s}`` stand for the declared width and scale of the column.
SOURCE_TYPES: tuple[tuple[str, str, str, str], ...] = (
    ("bit", "BIT", "BOOLEAN", "boolean"),
    ("tinyint", "TINYINT", "SMALLINT", "smallint"),
    ("smallint", "SMALLINT", "SMALLINT", "smallint"),
    ("integer", "INTEGER", "INTEGER", "int"),
    ("bigint", "BIGINT", "BIGINT", "bigint"),
    ("unsigned smallint", "UNSIGNED_SMALLINT", "NUMERIC(5)", "decimal(5,0)"),
    ("unsigned int", "UNSIGNED_INT", "NUMERIC(10)", "decimal(10,0)"),
    ("numeric", "NUMERIC", "NUMERIC({w},{s})", "decimal({w},{s})"),
    ("decimal", "DECIMAL", "DECIMAL({w},{s})", "decimal({w},{s})"),
    ("double", "DOUBLE", "DOUBLE PRECISION", "double"),
    ("float", "FLOAT", "DOUBLE PRECISION", "double"),
    ("char", "CHAR", "VARCHAR({w})", "string"),
    ("varchar", "VARCHAR", "VARCHAR({w})", "string"),
    ("long varchar", "LONG_VARCHAR", "text", "string"),
    ("xml", "XML", "XML", "string"),
    ("binary", "BINARY", "BYTEA", "binary"),
    ("long binary", "LONG_BINARY", "BYTEA", "binary"),
    ("date", "DATE", "DATE", "date"),
    ("timestamp", "TIMESTAMP", "TIMESTAMP", "timestamp_ntz"),
    ("datetime", "DATETIME", "TIMESTAMP", "timestamp_ntz"),
)

# Logical types that can only come from a hand-written spec (no source spelling).
SPEC_ONLY_TYPES: tuple[tuple[str, str, str, str], ...] = (
    ("image", "IMAGE", "BYTEA", "binary"),
    ("datetimeoffset", "DATETIME_OFFSET", "TIMESTAMP WITH TIME ZONE", "timestamp"),
)

_BY_NAME = {row[0]: row for row in SOURCE_TYPES + SPEC_ONLY_TYPES}

INTEGER_TYPES = frozenset({"TINYINT", "SMALLINT", "INTEGER", "BIGINT"})
DECIMAL_TYPES = frozenset({"NUMERIC", "DECIMAL", "UNSIGNED_SMALLINT", "UNSIGNED_INT"})
FLOAT_TYPES = frozenset({"DOUBLE", "FLOAT"})
TEXT_TYPES = frozenset({"CHAR", "VARCHAR", "LONG_VARCHAR", "XML"})
WIDTH_TYPES = frozenset({"CHAR", "VARCHAR"})
BINARY_TYPES = frozenset({"BINARY", "LONG_BINARY", "IMAGE"})
TIMESTAMP_TYPES = frozenset({"TIMESTAMP", "DATETIME"})


def lookup(source_type: str | None) -> tuple[str, str, str, str] | None:
    """The type row for a source spelling, matched case-sensitively, or None."""
    if source_type is None:
        return None
    return _BY_NAME.get(source_type)


def _fill(template: str, width: int | None, scale: int | None) -> str:
    if "{w}" in template and width is None:
        # A missing width is unbounded text, and a missing precision the widest decimal.
        if template.startswith("VARCHAR"):
            return "VARCHAR"
        width = 38
    return template.format(w=width, s=scale or 0)


def logical_type(source_type: str | None) -> str | None:
    row = lookup(source_type)
    return row[1] if row else None


def target_type(source_type: str | None, width: int | None, scale: int | None) -> str | None:
    row = lookup(source_type)
    return _fill(row[2], width, scale) if row else None


def spark_type_name(source_type: str | None, width: int | None, scale: int | None) -> str | None:
    row = lookup(source_type)
    return _fill(row[3], width, scale) if row else None


def spark_type(source_type: str | None, width: int | None, scale: int | None) -> T.DataType | None:
    name = spark_type_name(source_type, width, scale)
    if name is None:
        return None
    if name.startswith("decimal("):
        precision, sc = (int(x) for x in name[8:-1].split(","))
        return T.DecimalType(precision, sc)
    return {
        "boolean": T.BooleanType(),
        "smallint": T.ShortType(),
        "int": T.IntegerType(),
        "bigint": T.LongType(),
        "double": T.DoubleType(),
        "string": T.StringType(),
        "binary": T.BinaryType(),
        "date": T.DateType(),
        "timestamp_ntz": T.TimestampNTZType(),
        "timestamp": T.TimestampType(),
    }[name]


def source_type_of(dtype: T.DataType) -> tuple[str, int | None, int | None]:
    """A source spelling, width and scale that round-trips a Spark type; used for specs
    derived from a DataFrame schema rather than from a catalog."""
    if isinstance(dtype, T.BooleanType):
        return "bit", None, None
    if isinstance(dtype, (T.ByteType, T.ShortType)):
        return "smallint", None, None
    if isinstance(dtype, T.IntegerType):
        return "integer", None, None
    if isinstance(dtype, T.LongType):
        return "bigint", None, None
    if isinstance(dtype, T.DecimalType):
        return "numeric", dtype.precision, dtype.scale
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return "double", None, None
    if isinstance(dtype, T.StringType):
        return "long varchar", None, None
    if isinstance(dtype, T.BinaryType):
        return "long binary", None, None
    if isinstance(dtype, T.DateType):
        return "date", None, None
    if isinstance(dtype, T.TimestampNTZType):
        return "timestamp", None, None
    if isinstance(dtype, T.TimestampType):
        return "datetimeoffset", None, None
    raise TypeError(f"no source type for Spark type {dtype.simpleString()}")
