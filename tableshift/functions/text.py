"""Per-value text codecs as built-in column expressions.

Three text formats meet in a migration:

* **load text** -- PostgreSQL ``COPY ... FROM`` text: comma-separated, ``\\N`` for NULL,
  backslash escapes, binary as ``\\\\x`` plus lower-case hex. Written by ``copy_line``,
  read back by ``split_copy_line`` / ``unescape_copy``.
* **quoted text** -- the dialect of the JDBC export: text in double quotes, a
  configurable NULL token, binary as ``x`` plus hex. Written by ``quoted_line``.
* **dump text** -- the source database's unload files: strings, dates and times in
  single quotes with ``''``, ``\\\\``, ``\\n``, ``\\r`` and ``\\xHH`` escapes, binary as
  ``0x`` plus hex, NULL as an empty unquoted field. Written by ``dump_line``, read by
  ``split_dump_line`` / ``unescape_dump``.

Everything here is a Catalyst expression over whole columns; nothing runs in Python
per row. Fixed formats: dates ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss.SSSSSS``,
booleans ``1``/``0``, decimals in plain notation at their declared scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableshift.functions import charset
from tableshift.functions import types as st

NULL_MARKER = "\\N"

# Load-text escapes, applied in this order (the backslash must come first).
COPY_ESCAPES = (
    ("\\", "\\\\"),
    ("\x00", ""),
    ('"', '\\"'),
    ("\b", "\\b"),
    ("\f", "\\f"),
    ("\n", "\\n"),
    ("\r", "\\r"),
    ("\t", "\\t"),
    (",", "\\,"),
)

# Quoted-text escapes of the JDBC export dialect, in order; tab, backspace and form
# feed stay as they are.
QUOTED_ESCAPES = (
    ("\\", "\\\\"),
    ("\x00", ""),
    ('"', '\\"'),
    ("\n", "\\n"),
    (",", "\\,"),
    ("\r", "\\r"),
)

# Dump-text escapes inside single quotes, in order.
DUMP_ESCAPES = (
    ("\x00", ""),
    ("\\", "\\\\"),
    ("'", "''"),
    ("\n", "\\n"),
    ("\r", "\\r"),
)

# What a backslash escape in load text stands for; any other escaped character is
# taken literally.
COPY_UNESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\x0b"}

# Plain number text: an optional minus, digits, and for decimals an optional point
# followed by digits; no exponent; spaces around are ignored.
INT_TEXT = r"^\s*-?[0-9]+\s*\z"
DECIMAL_TEXT = r"^\s*-?[0-9]+(\.[0-9]+)?\s*\z"
FLOAT_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z|^\s*[+-]?(Infinity|NaN)\s*\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
OFFSET_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
               r"\s*(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z")
HEX_TEXT = r"^([0-9A-Fa-f]{2})*\z"

COPY_FIELDS = r"(?s)((?:[^,\\]++|\\.)*+),"
# Fields end at commas outside single quotes, wherever in a field the quotes stand.
DUMP_FIELDS = r"(?s)((?:[^',]++|'(?:[^']++|'')*+'|')*+),"


def _replace_all(c: Column, pairs) -> Column:
    for search, repl in pairs:
        c = F.replace(c, F.lit(search), F.lit(repl))
    return c


def iso_timestamp(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` of a timestamp without zone, built from its string
    form so that no session time zone (and no daylight-saving gap) is involved."""
    s = c.cast("string")
    return F.when(F.instr(s, ".") == 0, F.concat(s, F.lit(".000000"))).otherwise(F.rpad(s, 26, "0"))


def plain_decimal(c: Column, dtype: T.DecimalType) -> Column:
    """A decimal in plain notation at its declared scale. Spark's cast prints plain text
    only in ANSI mode (outside it, ``1E-8`` style); ``format_number`` is plain in both,
    less its grouping commas."""
    from pyspark.sql import SparkSession

    if SparkSession.active().conf.get("spark.sql.ansi.enabled", "true").lower() == "true":
        return c.cast("string")
    return F.replace(F.format_number(c, dtype.scale), F.lit(","), F.lit(""))


def iso_value(c: Column, dtype: T.DataType) -> Column:
    """A value as plain text in the fixed formats, for keys and reports."""
    if isinstance(dtype, T.DecimalType):
        return plain_decimal(c, dtype)
    if isinstance(dtype, T.TimestampNTZType):
        return iso_timestamp(c)
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    if isinstance(dtype, T.BinaryType):
        return F.lower(F.hex(c))
    return c.cast("string")


def copy_field(c: Column, dtype: T.DataType) -> Column:
    """One load-text field; NULL becomes ``\\N``."""
    if isinstance(dtype, T.StringType):
        field = _replace_all(c, COPY_ESCAPES)
    elif isinstance(dtype, T.BinaryType):
        field = F.when(F.length(c) == 0, F.lit("")).otherwise(F.concat(F.lit("\\\\x"), F.lower(F.hex(c))))
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType,
                            T.DateType, T.TimestampNTZType, T.BooleanType)):
        field = iso_value(c, dtype)
    else:
        field = _replace_all(iso_value(c, dtype), COPY_ESCAPES)
    return F.coalesce(field, F.lit(NULL_MARKER))


def quoted_field(c: Column, dtype: T.DataType, null_token: str = NULL_MARKER) -> Column:
    """One field of the quoted JDBC-export dialect; NULL becomes ``null_token``."""
    if isinstance(dtype, T.StringType):
        field = F.concat(F.lit('"'), _replace_all(c, QUOTED_ESCAPES), F.lit('"'))
    elif isinstance(dtype, T.BinaryType):
        field = F.concat(F.lit("x"), F.lower(F.hex(c)))
    else:
        field = _replace_all(iso_value(c, dtype), QUOTED_ESCAPES)
    return F.coalesce(field, F.lit(null_token))


def dump_field(c: Column, dtype: T.DataType) -> Column:
    """One field of the source's dump format; NULL becomes an empty unquoted field."""
    if isinstance(dtype, T.BinaryType):
        field = F.concat(F.lit("0x"), F.lower(F.hex(c)))
    elif isinstance(dtype, (T.StringType, T.DateType, T.TimestampNTZType, T.TimestampType)):
        field = F.concat(F.lit("'"), _replace_all(iso_value(c, dtype), DUMP_ESCAPES), F.lit("'"))
    else:
        field = iso_value(c, dtype)
    return F.coalesce(field, F.lit(""))


def _line(df_schema: T.StructType, columns, render) -> Column:
    fields = {f.name: f.dataType for f in df_schema.fields}
    return F.concat_ws(",", *[render(F.col(f"`{name}`"), fields[name]) for name in columns])


def copy_line(schema: T.StructType, columns) -> Column:
    return _line(schema, columns, copy_field)


def quoted_line(schema: T.StructType, columns, null_token: str = NULL_MARKER) -> Column:
    return _line(schema, columns, lambda c, t: quoted_field(c, t, null_token))


def dump_line(schema: T.StructType, columns) -> Column:
    return _line(schema, columns, dump_field)


def _split(line: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(pattern), 1)


def covers(fields: Column, line: Column) -> Column:
    """True when the fields and their separators account for every character of the
    line, i.e. no text was skipped by the field pattern."""
    used = F.aggregate(fields, F.lit(0), lambda acc, f: acc + F.char_length(f) + 1)
    return used == F.char_length(line) + 1


def split_copy_line(line: Column) -> Column:
    """Load-text fields: split at commas that no backslash escapes."""
    return _split(line, COPY_FIELDS)


def split_dump_line(line: Column) -> Column:
    """Dump fields: split at commas outside single quotes."""
    return _split(line, DUMP_FIELDS)


def unescape_copy(field: Column) -> Column:
    """Undo load-text escapes in one pass; ``\\\\`` is one backslash even before ``n``."""
    def token(t: Column) -> Column:
        out = F.when(F.substring(t, 1, 1) != "\\", t)
        for letter, char in COPY_UNESCAPES.items():
            out = out.when(t == "\\" + letter, F.lit(char))
        return out.otherwise(F.substring(t, 2, 1))

    tokens = F.regexp_extract_all(field, F.lit(r"(?s)\\.|[^\\]++|\\"), 0)
    return F.when(F.instr(field, "\\") == 0, field).otherwise(F.array_join(F.transform(tokens, token), ""))


def unescape_dump(content: Column) -> Column:
    """Undo dump escapes in one pass: ``''``, ``\\\\``, ``\\n``, ``\\r`` and ``\\xHH``
    (a Windows-1252 code); other text, unknown escapes included, is kept."""
    def token(t: Column) -> Column:
        return (F.when(t == "''", F.lit("'"))
                .when(t == "\\\\", F.lit("\\"))
                .when(t == "\\n", F.lit("\n"))
                .when(t == "\\r", F.lit("\r"))
                .when((F.char_length(t) == 4) & t.startswith("\\x"), charset.char_of_code(F.substring(t, 3, 2)))
                .otherwise(t))

    tokens = F.regexp_extract_all(content, F.lit(r"(?s)\\x[0-9A-Fa-f]{2}|\\.|''|[^\\']++|[\\']"), 0)
    plain = (F.instr(content, "\\") == 0) & (F.instr(content, "'") == 0)
    return F.when(plain, content).otherwise(F.array_join(F.transform(tokens, token), ""))


def dump_value(raw: Column) -> tuple[Column, Column]:
    """Text of one dump field without quotes and escapes, NULL for an empty unquoted one, and
    whether a quote stands where none may."""
    n = F.char_length(raw)
    quoted = raw.startswith("'") & raw.endswith("'") & (n >= 2)
    content = F.substring(raw, F.lit(2), n - 2)
    lone_quote = F.instr(F.replace(content, F.lit("''"), F.lit("")), "'") > 0
    value = F.when(quoted, unescape_dump(content)).when(raw == "", F.lit(None).cast("string")).otherwise(raw)
    return value, raw.startswith("'") & (~quoted | lone_quote)


def parse_text(raw: Column, col, binary_prefix: str | None = None) -> tuple[Column, Column]:
    """Typed value and failure kind of one text field for a declared column.

    ``raw`` is the field text with escapes already undone, NULL for SQL NULL. The kind is
    NULL when the value is acceptable, else ``cast`` (not parseable), ``precision``
    (a number too large for the declared type) or ``width`` (text longer than declared).
    """
    lt = col.logical_type
    target = col.spark_type
    ok = F.lit(None).cast("string")
    if lt in st.INTEGER_TYPES or lt in st.DECIMAL_TYPES:
        form = INT_TEXT if lt in st.INTEGER_TYPES else DECIMAL_TEXT
        value = F.trim(raw).try_cast(target)
        kind = F.when(raw.isNull(), ok).when(~raw.rlike(form), "cast").when(value.isNull(), "precision")
    elif lt in st.FLOAT_TYPES:
        value = F.trim(raw).try_cast(target)
        kind = F.when(raw.isNull(), ok).when(~raw.rlike(FLOAT_TEXT) | value.isNull(), "cast")
    elif lt == "BIT":
        value = F.when(F.trim(raw).isin("1", "true", "TRUE"), F.lit(True)).when(
            F.trim(raw).isin("0", "false", "FALSE"), F.lit(False))
        kind = F.when(raw.isNotNull() & value.isNull(), "cast")
    elif lt == "DATE":
        value = raw.try_cast(T.DateType())
        kind = F.when(raw.isNotNull() & (~raw.rlike(DATE_TEXT) | value.isNull()), "cast")
    elif lt in st.TIMESTAMP_TYPES:
        value = raw.try_cast(T.TimestampNTZType())
        kind = F.when(raw.isNotNull() & (~raw.rlike(TIMESTAMP_TEXT) | value.isNull()), "cast")
    elif lt == "DATETIME_OFFSET":
        value = raw.try_cast(T.TimestampType())
        kind = F.when(raw.isNotNull() & (~raw.rlike(OFFSET_TEXT) | value.isNull()), "cast")
    elif lt in st.BINARY_TYPES:
        if binary_prefix:
            digits = F.when(raw.startswith(binary_prefix), F.substring(raw, len(binary_prefix) + 1, 1 << 30))
        else:
            digits = raw
        good = digits.isNotNull() & digits.rlike(HEX_TEXT)
        value = F.when(good, F.unhex(digits))
        kind = F.when(raw.isNotNull() & ~good, "cast")
    else:
        value = raw
        kind = F.lit(None).cast("string")
        if col.max_chars:
            kind = F.when(F.char_length(raw) > col.max_chars, "width")
    return value.cast(target), kind
