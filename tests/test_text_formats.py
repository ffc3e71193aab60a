"""Load text, quoted text and dump text: golden vectors, round trips and rejects."""

import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableshift.functions import charset
from tableshift.sources import textformats as tf
from tableshift.spec import ColumnSpec, TableSpec

# input, load-text field, quoted-text field (NULL token \N)
VECTORS = [
    (None, "\\N", "\\N"),
    ("", "", '""'),
    ("plain", "plain", '"plain"'),
    ("a,b", "a\\,b", '"a\\,b"'),
    ('say "hi"', 'say \\"hi\\"', '"say \\"hi\\""'),
    ("C:\\new", "C:\\\\new", '"C:\\\\new"'),
    ("\\N", "\\\\N", '"\\\\N"'),
    ("end\\", "end\\\\", '"end\\\\"'),
    ("a\r\nb", "a\\r\\nb", '"a\\r\\nb"'),
    ("\t\b\f", "\\t\\b\\f", '"\t\b\f"'),
    ("a\x00b", "ab", '"ab"'),
    ("it's Grüße", "it's Grüße", "\"it's Grüße\""),
]


def _text_frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, txt string")


def test_load_text_and_quoted_text_vectors(spark):
    df = _text_frame(spark, [v[0] for v in VECTORS])
    copy = dict(tf.render_copy_lines(df, ["txt"], keep=("id",)).collect())
    lines = tf.render_quoted_lines(df.orderBy("id"), ["id", "txt"]).collect()
    quoted = {int(r.line.split(",", 1)[0]): r.line.split(",", 1)[1] for r in lines}
    for i, (_, copy_field, quoted_field) in enumerate(VECTORS):
        assert copy[i] == copy_field, (i, copy[i])
        assert quoted[i] == quoted_field, (i, quoted[i])


def test_load_text_reads_back_everything_but_nul(spark):
    values = [v[0] for v in VECTORS]
    df = _text_frame(spark, values)
    good, rejects = tf.read_copy_lines(tf.render_copy_lines(df), TableSpec.from_schema("t", df.schema))
    assert rejects.count() == 0
    back = dict(good.collect())
    for i, v in enumerate(values):
        assert back[i] == (v.replace("\x00", "") if v is not None else None)


def test_binary_fields(spark):
    df = spark.createDataFrame([(1, bytearray(b"\x00\xff")), (2, bytearray(b"")), (3, None)], "id int, b binary")
    copy = dict(tf.render_copy_lines(df, ["b"], keep=("id",)).collect())
    assert copy == {1: "\\\\x00ff", 2: "", 3: "\\N"}
    quoted = sorted(r.line for r in tf.render_quoted_lines(df, ["id", "b"]).collect())
    assert quoted == ["1,x00ff", "2,x", "3,\\N"]
    good, rejects = tf.read_copy_lines(tf.render_copy_lines(df), TableSpec.from_schema("t", df.schema))
    assert rejects.count() == 0
    assert {r.id: (bytes(r.b) if r.b is not None else None) for r in good.collect()} == {
        1: b"\x00\xff", 2: b"", 3: None}


def test_copy_reader_rejects_bad_lines(spark):
    spec = TableSpec("t", (ColumnSpec("id", "integer"), ColumnSpec("b", "long binary"), ColumnSpec("d", "date")))
    lines = spark.createDataFrame([("1,\\\\x0,2024-01-01",), ("2,\\\\x00",), ("x,,2024-01-01",),
                                   ("3,,2023-02-29",), ("4,\\\\x0a,\\N",)], "line string")
    good, rejects = tf.read_copy_lines(lines, spec)
    reasons = {r.line: r.reasons for r in rejects.collect()}
    assert reasons == {"1,\\\\x0,2024-01-01": ["b:cast"], "2,\\\\x00": ["field_count"],
                       "x,,2024-01-01": ["id:cast"], "3,,2023-02-29": ["d:cast"]}
    assert [(r.id, bytes(r.b), r.d) for r in good.collect()] == [(4, b"\n", None)]


DUMP_SPEC = TableSpec("t", (
    ColumnSpec("id", "integer"), ColumnSpec("name", "varchar", 20), ColumnSpec("amount", "numeric", 7, 2),
    ColumnSpec("payload", "long binary")))

# Source dump lines, made up for the test.
DUMP_LINES = [
    "1,'it''s, ok',12.50,0x00ff",
    "2,'',,",
    "3,,0.00,",
    "4,'a\\x0Ab\\\\c',1.00,",
    "5,' Grüße € ',2.00,",
    "6,'short'",
    "7,'\\x80 and \\x93q\\x94',3.00,\r",
    "8,'x',123456.78,",
    "9,'x',1e3,",
    "10,'x',1.00,0xabc",
    "11,'this name is far too long',1.00,",
]


def test_dump_reader_rules(spark):
    lines = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(DUMP_LINES)],
                                  "file string, line_no bigint, line string")
    good, rejects = tf.read_dump_lines(lines, DUMP_SPEC)
    rows = {r.id: r for r in good.collect()}
    assert rows[1].name == "it's, ok" and bytes(rows[1].payload) == b"\x00\xff" and rows[1].amount == Decimal("12.50")
    assert rows[2].name == "" and rows[2].amount is None and rows[2].payload is None
    assert rows[3].name is None
    assert rows[4].name == "a\nb\\c"
    assert rows[5].name == " Grüße € "
    assert rows[7].name == "€ and “q”"
    reasons = {r.line_no: r.reasons for r in rejects.collect()}
    assert reasons == {6: ["field_count"], 8: ["amount:precision"], 9: ["amount:cast"], 10: ["payload:cast"],
                       11: ["name:width"]}


def test_windows_1252_round_trip(spark):
    texts = ["plain", "€ “quoted” – Œuvre", "café", "x\x81y"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select("t", charset.encodable(F.col("t"), "windows-1252").alias("ok"),
                    charset.encode(F.col("t"), "windows-1252").alias("b")).filter("ok")
    got = {r.t: bytes(r.b) for r in out.collect()}
    assert set(got) == {"plain", "€ “quoted” – Œuvre", "café"}
    for text, data in got.items():
        assert data == text.encode("cp1252")
    back = out.select(charset.decode(F.col("b"), "windows-1252").alias("t")).collect()
    assert sorted(r.t for r in back) == sorted(got)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40), min_size=30, max_size=30))
def test_text_survives_both_formats(spark, texts):
    rows = [(i, t, datetime.datetime(2024, 1, 1, 0, 0, i % 60, i * 7), Decimal(i) / 4) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id int, t string, ts timestamp_ntz, d decimal(10,2)")
    spec = TableSpec.from_schema("t", df.schema)
    expect = {(i, t.replace("\x00", ""), ts, d) for i, t, ts, d in rows}
    copy_good, copy_bad = tf.read_copy_lines(tf.render_copy_lines(df), spec)
    dump_good, dump_bad = tf.read_dump_lines(tf.render_dump_lines(df), spec, keep=())
    assert copy_bad.count() == 0 and dump_bad.count() == 0
    assert {tuple(r) for r in copy_good.collect()} == expect
    assert {tuple(r) for r in dump_good.collect()} == expect


def test_dump_files_with_their_own_column_order(spark, tmp_path):
    folder = tmp_path / "dump"
    folder.mkdir()
    # dump lines made up for the test, in the order (name, id)
    (folder / "0001.dat").write_bytes("'caf\\xE9',1\n'x',2\n".encode("cp1252"))
    spec = TableSpec("t", (ColumnSpec("id", "integer"), ColumnSpec("name", "varchar", 10)))
    good, rejects = tf.read_unload(spark, str(folder), spec, columns=["name", "id"], encoding="windows-1252")
    assert rejects.count() == 0
    assert sorted((r.id, r.name) for r in good.collect()) == [(1, "café"), (2, "x")]


def test_decimals_stay_plain_without_ansi_mode(spark):
    df = spark.sql("SELECT CAST(x AS DECIMAL(20,10)) AS d FROM VALUES (0.00000001), (0), (-1234567.5) AS t(x)")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            lines = sorted(r.line for r in tf.render_copy_lines(df).collect())
            assert lines == ["-1234567.5000000000", "0.0000000000", "0.0000000100"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_line_breaks_at_the_end_do_not_pass(spark):
    """Values made up to end in a line break, and quotes within a field."""
    spec = TableSpec("t", (ColumnSpec("photo", "long binary"), ColumnSpec("day", "date"), ColumnSpec("note", "varchar", 20)))
    lines = [r"0xab\n,'2024-01-01',x", r"0xab,'2024-01-01\n',x", "0xab,'2024-01-01',x'a,b'"]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file string, line_no long, line string")
    good, rejects = tf.read_dump_lines(df, spec)
    assert [(r.line_no, r.note) for r in good.collect()] == [(2, "x'a,b'")]
    assert {r.line_no for r in rejects.collect()} == {0, 1}
    one = spark.createDataFrame([("a\u2028",), ("a\n",)], "s string")
    assert [r[0] for r in one.select(charset.encodable(F.col("s"), "cp1252")).collect()] == [False, True]


def test_rejects_name_file_and_line_also_in_split_files(spark, tmp_path):
    """Made-up dump files, read in blocks of a few lines each."""
    spec = TableSpec("t", (ColumnSpec("id", "integer"), ColumnSpec("name", "varchar", 300)))
    lines = {f"{f}.dat": [f"{i},'{'x' * (i % 200)}'" if i % 7 else f"bad {i}" if i % 2 else "" for i in range(1, n)] for f, n in (("a", 900), ("b", 40), ("c", 2))}
    for name, some in lines.items():
        (tmp_path / name).write_text("\n".join(some) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert spark.read.text(f"file://{tmp_path}").rdd.getNumPartitions() > 10
        good, rejects = tf.read_unload(spark, f"file://{tmp_path}", spec)
        found = {(r.file.rsplit("/", 1)[1], r.line_no): r.line for r in rejects.collect()}
        numbers = sorted((r.file.rsplit("/", 1)[1], r.line_no, r.id) for r in good.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {(name, i + 1): line for name, some in lines.items() for i, line in enumerate(some) if "," not in line}
    assert numbers == [(name, i + 1, i + 1) for name, some in sorted(lines.items()) for i, line in enumerate(some) if "," in line]
