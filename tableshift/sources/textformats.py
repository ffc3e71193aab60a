"""Readers and renderers of line-oriented table text: source dumps and load text.

Readers take a DataFrame with one text line per row (plus any columns to keep, such
as file and line number) and a ``TableSpec`` whose column order is the order of the
fields. They return ``(good, rejects)``: typed rows of lines that split into the right
number of fields and whose every field parses and fits its declared type, and the
other lines unchanged with their reasons. No line is dropped silently.

Splitting, unescaping and casting are built-in expressions (``regexp_extract_all``
with possessive patterns, ``transform`` over tokens, ``try_cast``), so one line of tens
of thousands of characters is as safe as a short one, and a table of lines is parsed
in one narrow stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tableshift import session
from tableshift.functions import charset, text
from tableshift.functions import types as st
from tableshift.operators.conform import quote_identifier as q
from tableshift.operators.conform import one_pass, reasons_column
from tableshift.operators.skew import join_keys
from tableshift.spec import TableSpec


def _parse(staged: DataFrame, keep, values, kinds) -> DataFrame:
    """One row per line with ``__line``, typed ``__v<i>`` and ``__reasons``. Each stage is
    its own projection, so an expensive split or unescape runs once per row."""
    keep_cols = [F.col(q(k)) for k in keep]
    reasons = F.when(~F.col("__count_ok"), F.array(F.lit("field_count"))).otherwise(reasons_column(kinds))
    return one_pass(staged, [*keep_cols, F.col("__line"), *[v.alias(f"__v{i}") for i, v in enumerate(values)],
                             reasons.alias("__reasons")])


def split_parsed(parsed: DataFrame, spec: TableSpec, keep=(), line_col: str = "line"):
    """``(good, rejects)`` from a parsed frame of ``parse_dump_lines``/``parse_copy_lines``."""
    keep_cols = [F.col(q(k)) for k in keep]
    good = parsed.filter(F.size("__reasons") == 0).select(
        *keep_cols, *[F.col(f"__v{i}").alias(c.name) for i, c in enumerate(spec.columns)])
    rejects = parsed.filter(F.size("__reasons") > 0).select(
        *keep_cols, F.col("__reasons").alias("reasons"), F.col("__line").alias(line_col))
    return good, rejects


def _fields(lines: DataFrame, keep, line_col, line, splitter, n, extra_ok=None) -> DataFrame:
    keep_cols = [F.col(q(k)) for k in keep]
    split = lines.select(*keep_cols, F.col(q(line_col)).alias("__line"), splitter(line).alias("__fields"))
    ok = F.size("__fields") == n
    if extra_ok is not None:
        ok = ok & extra_ok(F.col("__fields"), F.col("__line"))
    return split.select(*keep_cols, "__line", ok.alias("__count_ok"),
                        *[F.get("__fields", i).alias(f"__f{i}") for i in range(n)])


def read_dump_lines(lines: DataFrame, spec: TableSpec, keep=("file", "line_no"), line_col: str = "line"):
    """``(good, rejects)`` of ``parse_dump_lines``."""
    return split_parsed(parse_dump_lines(lines, spec, keep, line_col), spec, keep, line_col)


def parse_dump_lines(lines: DataFrame, spec: TableSpec, keep=("file", "line_no"), line_col: str = "line"):
    """Bind source dump lines to ``spec``.

    One trailing CR is dropped; fields split at commas outside single quotes and must
    number exactly as the declared columns, else the reason is ``field_count``. An
    empty unquoted field is NULL; a quoted one has its quotes removed and ``''``,
    ``\\\\``, ``\\n``, ``\\r`` and ``\\xHH`` (Windows-1252) undone. Binary is ``0x`` plus an
    even number of hex digits. A field that fails its type gives ``<column>:<kind>``.
    """
    line = F.regexp_replace(F.col(q(line_col)), r"\r\z", "")
    n_cols = len(spec.columns)
    fields = _fields(lines, keep, line_col, line, text.split_dump_line, n_cols)
    keep_cols = [F.col(q(k)) for k in keep]
    unquoted = []
    for i in range(n_cols):
        value_text, bad_quote = text.dump_value(F.col(f"__f{i}"))
        unquoted += [value_text.alias(f"__t{i}"), bad_quote.alias(f"__bq{i}")]
    staged = fields.select(*keep_cols, "__line", "__count_ok", *unquoted)
    values, kinds = [], []
    for i, col in enumerate(spec.columns):
        value, kind = text.parse_text(F.col(f"__t{i}"), col, binary_prefix="0x")
        values.append(value)
        kinds.append((col.name, F.when(F.col(f"__bq{i}"), F.lit("cast")).otherwise(kind)))
    return _parse(staged, keep, values, kinds)


def read_copy_lines(lines: DataFrame, spec: TableSpec, keep=(), line_col: str = "line"):
    """``(good, rejects)`` of ``parse_copy_lines``."""
    return split_parsed(parse_copy_lines(lines, spec, keep, line_col), spec, keep, line_col)


def parse_copy_lines(lines: DataFrame, spec: TableSpec, keep=(), line_col: str = "line"):
    """Bind load-text lines to ``spec``: the inverse of ``render_copy_lines``.

    Fields split at commas not escaped by a backslash; a field that is exactly ``\\N``
    is NULL; escapes are undone in one pass; binary is the hex after ``\\\\x``; an
    empty field is an empty string or empty binary.
    """
    line = F.col(q(line_col))
    n_cols = len(spec.columns)
    fields = _fields(lines, keep, line_col, line, text.split_copy_line, n_cols, text.covers)
    keep_cols = [F.col(q(k)) for k in keep]
    unescaped = []
    for i, col in enumerate(spec.columns):
        raw = F.col(f"__f{i}")
        is_null = raw == F.lit(text.NULL_MARKER)
        if col.logical_type in st.BINARY_TYPES:
            unescaped.append(F.when(~is_null, raw).alias(f"__t{i}"))
        else:
            unescaped.append(F.when(~is_null, text.unescape_copy(raw)).alias(f"__t{i}"))
    staged = fields.select(*keep_cols, "__line", "__count_ok", *unescaped)
    values, kinds = [], []
    for i, col in enumerate(spec.columns):
        t = F.col(f"__t{i}")
        if col.logical_type in st.BINARY_TYPES:
            value, kind = text.parse_text(F.when(t != "", t), col, binary_prefix="\\\\x")
            value = F.when(t == "", F.lit(bytearray()).cast("binary")).otherwise(value)
        else:
            value, kind = text.parse_text(t, col)
        values.append(value)
        kinds.append((col.name, kind))
    return _parse(staged, keep, values, kinds)


def render_copy_lines(df: DataFrame, columns=None, keep=()) -> DataFrame:
    """One load-text ``line`` per row, fields in ``columns`` order (default: all)."""
    columns = list(columns or df.columns)
    return df.select(*[F.col(q(k)) for k in keep], text.copy_line(df.schema, columns).alias("line"))


def render_quoted_lines(df: DataFrame, columns=None, null_token: str = text.NULL_MARKER) -> DataFrame:
    """One line per row in the quoted JDBC-export dialect."""
    columns = list(columns or df.columns)
    return df.select(text.quoted_line(df.schema, columns, null_token).alias("line"))


def render_dump_lines(df: DataFrame, columns=None, keep=()) -> DataFrame:
    """One source-dump line per row (the format ``read_dump_lines`` reads)."""
    columns = list(columns or df.columns)
    return df.select(*[F.col(q(k)) for k in keep], text.dump_line(df.schema, columns).alias("line"))


def read_text_files(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Lines of text files as ``(file, line)``, decoded from ``encoding``.

    The text source splits files into parallel reads; the raw bytes of each line are
    kept and decoded here, so single-byte charsets such as Windows-1252 need no legacy
    charset setting.
    """
    return _read_lines(spark, path, encoding).select("file", "line")


def _read_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """``read_text_files`` with the ``__block`` of its file that a line was read in, and numbers
    ``__at`` that rise by one from line to line in a block."""
    data = F.col("value") if charset.canonical(encoding) == "UTF-8" else charset.decode(F.col("value").cast(T.BinaryType()), encoding)
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("__block"),
                                        F.monotonically_increasing_id().alias("__at"), data.alias("line"))


def _read_files(spark: SparkSession, path: str, spec: TableSpec, encoding: str, parse) -> tuple[DataFrame, DataFrame]:
    """``(good, rejects)`` of files, with ``file`` and ``line_no`` (from 1 in each file).

    Lines are parsed once, in parallel blocks, and stored, since the blocks may be others when the files
    are read again. Then the lines of each block are counted, and the counts of the blocks before it in
    its file give the number of its first line."""
    parsed = session.stored(parse(_read_lines(spark, path, encoding), spec, ("file", "__block", "__at")), "parsed-lines")
    blocks = parsed.groupBy("file", "__block").agg(F.count("*").alias("n"), F.min("__at").alias("first"))
    earlier = F.sum("n").over(Window.partitionBy("file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1))
    starts = session.stored(blocks.select("file", "__block", (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("__start")), "blocks")
    numbered = join_keys(parsed, starts, ["file", "__block"], "left").withColumn("line_no", F.col("__start") + F.col("__at"))
    return split_parsed(numbered, spec, ("file", "line_no"))


def in_field_order(spec: TableSpec, columns=None) -> TableSpec:
    """``spec`` with its columns in the order a file lists them (a dump's column list);
    every listed name must be declared."""
    if columns is None:
        return spec
    by_name = {c.name: c for c in spec.columns}
    missing = [c for c in columns if c not in by_name]
    if missing:
        raise ValueError(f"{spec.name}: columns not declared: {missing}")
    return TableSpec(spec.name, tuple(by_name[c] for c in columns), spec.primary_key, spec.indexes,
                     spec.foreign_keys, spec.comment, spec.owner, spec.db_id)


def read_unload(spark: SparkSession, path: str, spec: TableSpec, columns=None, encoding: str = "UTF-8"):
    """Read source dump files under ``path`` whose fields follow ``columns`` (default:
    declared order). Returns ``(good, rejects)`` keyed by ``file`` and ``line_no``."""
    return _read_files(spark, path, in_field_order(spec, columns), encoding, parse_dump_lines)


def read_copy_text(spark: SparkSession, path: str, spec: TableSpec, columns=None, encoding: str = "UTF-8"):
    """Read load-text files under ``path`` (the inverse of ``files.write_text``).
    Returns ``(good, rejects)`` keyed by ``file`` and ``line_no``."""
    return _read_files(spark, path, in_field_order(spec, columns), encoding, parse_copy_lines)
