"""Source column defaults as Spark expressions.

A column the extract lacks is filled from its declared default. Keyword defaults match
ignoring case; the clock and the session user can be bound (``now``, ``user``) so that
a migration is reproducible, and ``now`` may be a column, e.g. each row's own
timestamp. Date formats of the source (``YYYY``, ``MM``, ``DD``, ``HH``, ``NN`` for
minutes, ``SS``, and ``SSS`` for milliseconds) are cut from the timestamp's fixed text
form, which involves no session time zone.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableshift.functions import types as st
from tableshift.functions.text import iso_timestamp
from tableshift.spec import ColumnSpec

# Keyword defaults that stand for the current time.
TIMESTAMP_KEYWORDS = ("CURRENT TIMESTAMP", "TIMESTAMP", "CURRENT SERVER TIMESTAMP")
USER_KEYWORDS = ("CURRENT USER",)
DATE_KEYWORDS = ("CURRENT DATE",)
NOW_CALL = re.compile(r'^"?NOW"?\s*\(\s*\)$', re.IGNORECASE)
DATEFORMAT_CALL = re.compile(r"""^"?DATEFORMAT"?\s*\(\s*"?NOW"?\s*\(\s*\)\s*,\s*'([^']*)'\s*\)$""", re.IGNORECASE)
NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")

# Positions of each date-format token in ``yyyy-MM-dd HH:mm:ss.SSSSSS`` (start, length).
_TOKENS = {"YYYY": (1, 4), "MM": (6, 2), "DD": (9, 2), "HH": (12, 2), "NN": (15, 2), "SS": (18, 2), "SSS": (21, 3)}
_TOKEN_RE = re.compile(r"YYYY|SSS|MM|DD|HH|NN|SS|.", re.DOTALL)


def clock(now=None) -> Column:
    """The migration clock as ``timestamp_ntz``: a bound value, a column or the local time."""
    if now is None:
        return F.localtimestamp()
    if isinstance(now, Column):
        return now.cast("timestamp_ntz")
    if isinstance(now, datetime.datetime):
        return F.lit(now).cast("timestamp_ntz")
    return F.lit(str(now)).cast("timestamp_ntz")


def source_dateformat(now: Column, pattern: str) -> Column:
    """Text of ``now`` in a source date format such as ``YYYY.MM.DD HH:NN:SS.SSS``."""
    iso = iso_timestamp(now)
    parts = []
    for token in _TOKEN_RE.findall(pattern):
        if token in _TOKENS:
            start, length = _TOKENS[token]
            parts.append(F.substring(iso, start, length))
        else:
            parts.append(F.lit(token))
    return F.concat(*parts)


def default_value(col: ColumnSpec, now=None, user=None, overrides=None) -> Column:
    """The value a default gives, cast to the column's Spark type.

    Raises ``ValueError`` for a default that is neither a supported keyword nor a
    literal, unless ``overrides`` maps the column name to a ``Column``.
    """
    if overrides and col.name in overrides:
        return overrides[col.name].cast(col.spark_type)
    text = (col.default or "").strip()
    key = " ".join(text.upper().split())
    target = col.spark_type
    if col.autoinc or not text or key == "NULL":
        value = F.lit(None)
    elif key in USER_KEYWORDS:
        who = F.current_user() if user is None else F.lit(str(user))
        return who.try_cast(target) if col.logical_type in st.INTEGER_TYPES else who.cast(target)
    elif key in TIMESTAMP_KEYWORDS or NOW_CALL.match(text):
        value = clock(now)
    elif key in DATE_KEYWORDS:
        value = clock(now).cast("date")
    elif DATEFORMAT_CALL.match(text):
        value = source_dateformat(clock(now), DATEFORMAT_CALL.match(text).group(1))
    elif NUMBER.match(text):
        value = F.lit(text)
    elif len(text) >= 2 and text[0] == "'" and text[-1] == "'":
        value = F.lit(text[1:-1].replace("''", "'"))
    else:
        raise ValueError(f"column {col.name}: default {col.default!r} has no translation; pass an override")
    return value.cast(target)


def apply_defaults(df, spec, now=None, user=None, overrides=None):
    """Add the declared columns ``df`` lacks, filled from their defaults, and return the
    columns in declared order. A column that is present keeps its values, NULLs included.
    Columns ``df`` has beyond the spec are kept at the end."""
    present = set(df.columns)
    out = []
    for col in spec.columns:
        if col.name in present:
            out.append(F.col(f"`{col.name}`"))
        else:
            out.append(default_value(col, now, user, overrides).alias(col.name))
    extra = [F.col(f"`{c}`") for c in df.columns if c not in set(spec.names)]
    return df.select(*out, *extra)
