"""Text cells judged by declared types that are data themselves.

Where one plan reads rows of many tables, a cell's type cannot be part of the plan. Here it is a value
beside the cell: a struct that ``column_type`` makes from the catalog's type name, width and scale.
``judged`` tells whether a cell fits it, and how the value reads in load text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableshift.functions import text
from tableshift.functions import types as st

# Smallest and largest value of each whole-number type of the source.
RANGES = {"BIT": (0, 1), "TINYINT": (0, 255), "SMALLINT": (-2 ** 15, 2 ** 15 - 1), "INTEGER": (-2 ** 31, 2 ** 31 - 1),
          "BIGINT": (-2 ** 63, 2 ** 63 - 1), "UNSIGNED_SMALLINT": (0, 2 ** 16 - 1), "UNSIGNED_INT": (0, 2 ** 32 - 1)}

TYPE = "struct<kind:string,width:int,scale:int,low:bigint,high:bigint>"


def column_type(source_type: Column, width: Column, scale: Column) -> Column:
    """The ``TYPE`` of a column. Types without a target, and text without a width, take any text."""
    kind, low, high = F.lit("any"), F.lit(None), F.lit(None)
    for name, logical, *_ in st.SOURCE_TYPES:
        is_it = source_type == name
        if logical in RANGES:
            low, high = (F.when(is_it, F.lit(x)).otherwise(y) for x, y in zip(RANGES[logical], (low, high), strict=True))
            kind = F.when(is_it, "whole").otherwise(kind)
        elif logical in st.DECIMAL_TYPES:
            kind = F.when(is_it, "decimal").otherwise(kind)
        elif logical in st.FLOAT_TYPES:
            kind = F.when(is_it, "float").otherwise(kind)
        elif logical in st.WIDTH_TYPES:
            kind = F.when(is_it & (width > 0), "text").otherwise(kind)
        elif logical in st.BINARY_TYPES:
            kind = F.when(is_it, "binary").otherwise(kind)
        elif logical == "DATE":
            kind = F.when(is_it, "date").otherwise(kind)
        elif logical in st.TIMESTAMP_TYPES:
            kind = F.when(is_it, "timestamp").otherwise(kind)
    width = F.when(kind == "decimal", F.coalesce(width, F.lit(38))).otherwise(width)
    return F.struct(kind.alias("kind"), width.cast("int").alias("width"), F.coalesce(scale, F.lit(0)).cast("int").alias("scale"),
                    low.cast("bigint").alias("low"), high.cast("bigint").alias("high")).cast(TYPE)


def _decimal(cell: Column, scales) -> Column:
    """A plain number rounded half up to the scale of its type; NULL beyond 38 digits."""
    def at(scale: int) -> Column:
        dtype = T.DecimalType(38, scale)
        return text.plain_decimal(F.trim(cell["cell"]).try_cast(dtype), dtype)

    out = F.lit(None).cast("string")
    for scale in scales:
        out = F.when(cell["type"]["scale"] == scale, at(scale)).otherwise(out)
    return out


def judged(cell: Column, scales) -> Column:
    """``struct<text, reason>`` of a struct of ``cell`` (text, NULL for SQL NULL) and ``type``: the
    load text, and ``cast``, ``precision`` or ``width`` where the cell does not fit. ``scales`` are all
    scales that decimal types have."""
    raw, of = cell["cell"], cell["type"]
    kind, any_text = of["kind"], text.copy_field(raw, T.StringType())
    number = F.trim(raw).try_cast(T.DecimalType(38, 0))
    rounded = _decimal(cell, scales)
    digits = F.length(F.regexp_replace(F.translate(rounded, "-.", ""), "^0+", ""))

    def result(value: Column, reason: Column) -> Column:
        return F.struct(value.alias("text"), reason.alias("reason"))

    fits = F.lit(None).cast("string")
    return (F.when(raw.isNull() | (kind == "any"), result(any_text, fits))
            .when(kind == "text", result(any_text, F.when(F.char_length(raw) > of["width"], "width")))
            .when(kind == "whole", result(number.cast("string"), F.when(~raw.rlike(text.INT_TEXT), "cast").when(
                ~F.coalesce(number.between(of["low"], of["high"]), F.lit(False)), "precision")))
            .when(kind == "decimal", result(rounded, F.when(~raw.rlike(text.DECIMAL_TEXT), "cast").when(
                F.coalesce(digits > of["width"], F.lit(True)), "precision")))
            .when(kind == "float", result(any_text, F.when(~raw.rlike(text.FLOAT_TEXT) | F.trim(raw).try_cast("double").isNull(), "cast")))
            .when(kind == "date", result(raw, F.when(~raw.rlike(text.DATE_TEXT) | raw.try_cast("date").isNull(), "cast")))
            .when(kind == "timestamp", result(text.iso_timestamp(raw.try_cast("timestamp_ntz")), F.when(
                ~raw.rlike(text.TIMESTAMP_TEXT) | raw.try_cast("timestamp_ntz").isNull(), "cast")))
            .otherwise(result(F.when(raw == "0x", "").otherwise(F.concat(F.lit("\\\\x"), F.lower(F.substring(raw, 3, 1 << 30)))),
                              F.when(~raw.rlike("^0x([0-9A-Fa-f]{2})*\\z"), "cast"))))
