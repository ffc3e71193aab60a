"""Jobs over many source databases against plain Python over the same tables."""

import datetime
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tableshift.functions import cells, charset
from tableshift.plans import clinic, snapshots

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
WHOLE = {"bit": (0, 1), "tinyint": (0, 255), "smallint": (-32768, 32767), "integer": (-2 ** 31, 2 ** 31 - 1), "bigint": (-2 ** 63, 2 ** 63 - 1),
         "unsigned smallint": (0, 65535), "unsigned int": (0, 4294967295)}
ESCAPES = {"\\": "\\\\", "\0": "", '"': '\\"', "\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t", ",": "\\,"}


def load_text(cell, of, width, scale):
    """Load text of a cell of a declared type, None where it does not fit."""
    if cell is None:
        return "\\N"
    if of in WHOLE:
        return str(int(cell)) if re.fullmatch(r"\s*-?[0-9]+\s*", cell) and WHOLE[of][0] <= int(cell) <= WHOLE[of][1] else None
    if of in ("numeric", "decimal"):
        if not re.fullmatch(r"\s*-?[0-9]+(\.[0-9]+)?\s*", cell):
            return None
        with localcontext(prec=99):
            value = Decimal(cell.strip()).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
            return f"{value + 0:f}" if abs(value.scaleb(scale)) < 10 ** width else None
    if of in ("double", "float"):
        return cell if re.fullmatch(r"-?[0-9.]+([eE][+-]?[0-9]+)?", cell) else None
    if of in ("date", "timestamp", "datetime"):
        form = r"\d{4}-\d\d-\d\d" + ("" if of == "date" else r" \d\d:\d\d:\d\d(\.\d{1,6})?")
        try:
            value = datetime.datetime.fromisoformat(cell) if re.fullmatch(form, cell, re.A) else None
        except ValueError:
            value = None
        return value and (cell if of == "date" else value.strftime("%Y-%m-%d %H:%M:%S.%f"))
    if of in ("binary", "long binary"):
        return ("\\\\" + cell[1:].lower() if len(cell) > 2 else "") if re.fullmatch("0x([0-9a-fA-F]{2})*", cell) else None
    if of in ("char", "varchar") and len(cell) > width:
        return None
    return "".join(ESCAPES.get(c, c) for c in cell)


TYPED = [("tinyint", 0, 0, x) for x in ("0", "255", "256", "-1", " 7 ", "07", "x", "", None)] + [
    ("unsigned int", 0, 0, x) for x in ("4294967295", "4294967296", "-0")] + [("bit", 0, 0, x) for x in ("0", "1", "2")] + [
    ("bigint", 8, 0, x) for x in ("9223372036854775807", "9223372036854775808", "9" * 60)] + [
    ("decimal", 3, 4, x) for x in ("0.0123", "0.1", "0.09994", "0.09995", "-0.00001")] + [
    ("numeric", 10, 2, x) for x in ("99999999.994", "99999999.995", "-5", "1e3", "+1", "1.", "-0.004")] + [("numeric", 38, 0, "9" * 38)] + [
    ("double", 8, 0, x) for x in ("1.5", "1e5", "-2E-3", "abc", "")] + [("date", 4, 0, x) for x in ("2024-02-29", "2023-02-29", "2024-2-1")] + [
    ("timestamp", 8, 0, x) for x in ("2024-02-29 23:59:59", "2024-02-29 23:59:59.5", "2024-02-29 25:00:00", "2024-02-29")] + [
    ("long binary", 0, 0, x) for x in ("0x", "0xAb", "0xabc", "ab")] + [("char", 2, 0, x) for x in ("ab", "abc", "é,", "")] + [
    ("time", 8, 0, "any, text"), ("long varchar", 8, 0, "a\tb\\N\0"), (None, None, None, "x"), ("varchar", 0, 0, "unbounded")]


def test_cells_are_judged_by_the_type_beside_them(spark):
    rows = spark.createDataFrame(TYPED, "source string, width int, scale int, cell string")
    typed = rows.select("*", F.struct("cell", cells.column_type(F.col("source"), F.col("width"), F.col("scale")).alias("type")).alias("x"))
    for r in typed.select("*", cells.judged(F.col("x"), [0, 2, 4]).alias("found")).collect():
        width = 10 ** 9 if r.source == "varchar" else r.width
        assert (None if r.found.reason else r.found.text) == load_text(r.cell, r.source, width, r.scale), r


@pytest.fixture(scope="module")
def tables(spark):
    """Rows of the catalog and of the data, by table name."""
    names = ("systab", "systabcol", "sysdomain", "sysidx", "sysidxcol", "unload_files", "unload_bytes", "source_rows")
    return {n: spark.read.parquet(f"{FOLDER}/{n}.parquet").collect() for n in names}


@pytest.fixture(scope="module")
def columns(tables):
    """Columns of each table in order."""
    domains, out = {(d.db_id, d.domain_id): d.domain_name for d in tables["sysdomain"]}, defaultdict(list)
    for c in sorted(tables["systabcol"], key=lambda c: c.column_id):
        out[c.db_id, c.table_id].append((c, (domains.get((c.db_id, c.domain_id)), c.width, c.scale)))
    return out


def unquoted(field):
    if not field.startswith("'"):
        return field or None
    names = {"''": "'", "\\\\": "\\", "\\n": "\n", "\\r": "\r"}
    return re.sub(r"''|\\[\\nr]", lambda m: names[m[0]], field[1:-1])


def test_raw_dumps_become_load_text(spark, tmp_path, tables, columns):
    out = f"file://{tmp_path}/dumps"
    found = snapshots.raw_dump_migration(spark, FOLDER, out=out).collect()
    files, want = {f.file: f for f in tables["unload_files"]}, Counter()
    for r in tables["unload_bytes"]:
        f = files[r.file]
        of = {c.column_name: t for c, t in columns[f.db_id, f.table_id]}
        try:
            line = bytes(r.line).decode("cp1252" if f.encoding.lower() == "windows-1252" else "utf-8").removesuffix("\r")
        except UnicodeDecodeError:
            continue
        fields = re.findall(r"((?:[^',]|'(?:[^']|'')*')*),", line + ",")
        values = [load_text(unquoted(x), *of[c]) for x, c in zip(fields, f.columns)]
        if len(fields) == len(f.columns) and None not in values:
            want[r.file, r.line_no, ",".join(values)] += 1
    assert Counter(tuple(r) for r in found) == want
    manifest = spark.read.parquet(f"{out}/manifest").collect()
    assert sum(m["rows"] for m in manifest) == len(found) and all(m.path.startswith("/load/unloaded/db_id=") for m in manifest)
    written = spark.read.option("lineSep", "\n").text(f"{out}/unloaded").groupBy("value").count().collect()
    assert {r.value: r["count"] for r in written} == Counter(line for *_, line in want.elements())
    assert spark.read.parquet(f"{out}/quarantine").count() + len(found) == len(tables["unload_bytes"])


def test_more_tables_take_no_more_jobs(spark, tmp_path, tables):
    files = spark.read.parquet(f"{FOLDER}/unload_files.parquet")
    for name in ("systab", "systabcol", "sysdomain", "sysuser", "sysremark", "sysidx", "sysidxcol", "sysfkey", "unload_bytes"):
        os.symlink(f"{FOLDER}/{name}.parquet", tmp_path / f"{name}.parquet")
    files.limit(2).write.parquet(f"file://{tmp_path}/unload_files.parquet")
    jobs = []
    for group, folder in (("two", f"file://{tmp_path}"), ("all", FOLDER)):
        spark.sparkContext.setJobGroup(group, group)
        snapshots.raw_dump_migration(spark, folder).count()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] <= jobs[0] + 2     # adaptive execution may split a stage into a job more


def test_report_counts_every_table(spark, tables, columns):
    found = {(r.db_id, r.table_id): r for r in snapshots.snapshot_preload_report(spark, FOLDER).collect()}
    orphans = Counter()
    for r in snapshots.fk_orphans_by_catalog(spark, FOLDER).collect():
        orphans[r.db_id, r.table_id] += r["rows"]
    rows = defaultdict(list)
    for r in tables["source_rows"]:
        rows[r.db_id, r.table_id].append(r.cells)
    places = {(t, c.column_id): i for t, cs in columns.items() for i, (c, _) in enumerate(cs)}
    indexes = defaultdict(list)
    for c in sorted(tables["sysidxcol"], key=lambda c: c.sequence):
        indexes[c.db_id, c.table_id, c.index_id].append(places[(c.db_id, c.table_id), c.column_id])
    unique = {(i.db_id, i.table_id, i.index_id) for i in tables["sysidx"] if i.index_category == 3 and i.unique == 2}
    named = {r.table_name: r for r in found.values() if r.db_id == clinic.DB_ID and r.table_name in clinic.DATA_TABLES}
    assert set(found) == set(rows) | {(r.db_id, r.table_id) for r in named.values()}
    for table, some in rows.items():
        own = columns[table]
        rejected = sum(any(load_text(x, *t) is None for x, (_, t) in zip(r, own, strict=True)) for r in some)
        nulls = sum(x is None and c.nulls == "N" for r in some for x, (c, _) in zip(r, own, strict=True))
        keys = Counter(tuple(r[i] for i in indexes[*table, 0]) for r in some) if (*table, 0) in indexes else {}
        key_rows = sum(n for k, n in keys.items() if n > 1 or None in k)
        others = [Counter(tuple(r[i] for i in at) for r in some) for x, at in indexes.items() if x[:2] == table and x in unique]
        unique_rows = sum(n for c in others for k, n in c.items() if n > 1 and None not in k)
        ids = [(i, c.max_identity) for i, (c, _) in enumerate(own) if (c.default or "").lower() == "autoincrement"]
        next_id = max((max([(m or 0) + 1, *(int(r[i]) + 1 for r in some if r[i])]) for i, m in ids), default=None)
        r = found[table]
        assert tuple(r)[3:10] == (len(some), rejected, nulls, key_rows, unique_rows, orphans[table], next_id), table
    for r in clinic.preload_report(spark, FOLDER).collect():
        assert tuple(r)[1:7] == tuple(named[r.table_name])[3:9] and r.clean == named[r.table_name].clean


def fitted(values, of, scale):
    """A type that holds all values of a column of type ``of``."""
    if of in ("char", "varchar"):
        return f"VARCHAR({max(map(len, values))})"
    if of in WHOLE and all(re.fullmatch(r"\s*-?[0-9]+\s*", v) for v in values):
        low, high = min(WHOLE[of][0], *map(int, values)), max(WHOLE[of][1], *map(int, values))
        fits = [name for name, bits in (("SMALLINT", 15), ("INTEGER", 31), ("BIGINT", 63)) if -2 ** bits <= low and high < 2 ** bits]
        return (fits or [f"NUMERIC({max(len(str(abs(x))) for x in (low, high))},0)"])[0]
    if of in ("numeric", "decimal") and all(re.fullmatch(r"\s*-?[0-9]+(\.[0-9]+)?\s*", v) for v in values):
        with localcontext(prec=99):
            whole = [abs(int(Decimal(v.strip()).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP).scaleb(scale))) for v in values]
        return f"NUMERIC({len(str(max(whole)))},{scale})"
    return "text"


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_fitted_types_hold_all_values(spark, columns, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    values, rows = defaultdict(list), spark.read.parquet(f"{folder}/source_rows.parquet").collect()
    for r in rows:
        for x, (c, t) in zip(r.cells, columns[r.db_id, r.table_id], strict=True):
            values[r.db_id, r.table_id, c.column_name, t].append(x)
    want = {}
    for (db_id, table_id, name, (of, width, digits)), some in values.items():
        present = [x for x in some if x is not None]
        unfit = sum(load_text(x, of, width, digits) is None for x in present)
        if unfit or of in ("time", "varbit", "uniqueidentifier", "st_geometry", None):
            want[db_id, table_id, name] = (unfit, fitted(present, of, digits))
    found = {(r.db_id, r.table_id, r.column_name): r for r in snapshots.fit_target_types(spark, folder).collect()}
    named = {k: (r.unfit, r.fitted_type) for k, r in found.items() if r.table_name in clinic.DATA_TABLES}
    assert {k: (r.unfit, r.fitted_type) for k, r in found.items() if k not in named} == want
    assert any(t.startswith("NUMERIC(") for _, t in named.values()) and any(t.startswith("VARCHAR(") for _, t in named.values())
    assert all((r.target_type is None) == (r.unfit == 0) for r in found.values())


def mixed(data):
    """Text of bytes read as UTF-8 where they form a character, else as Windows-1252, and the lost bytes."""
    out, lost, at = "", 0, 0
    while at < len(data):
        for size in (1, 2, 3, 4):
            try:
                out += data[at:at + size].decode("utf-8")
                break
            except UnicodeDecodeError:
                pass
        else:
            size, char = 1, data[at:at + 1].decode("cp1252", "replace")
            lost, out = lost + (char == "\ufffd"), out + char
        at += size
    return out, lost


def test_mixed_charsets_are_told_apart(spark):
    """Made-up bytes: overlong forms, surrogates, cut characters and codes beyond Unicode among others."""
    data = [b"", b"plain \r", "é€😀".encode(), "é€".encode("cp1252"), "é".encode() + b"\xe9\x81\x8d", b"\xc0\x80\xe0\x80\x80\xed\xa0\x80", b"\xf4\x90\x80\x80\xf5",
            b"\xe2\x82", b"\xe2\x82\xe2\x82\xac", "\ufffd".encode(), bytes(range(256)), "naïve ".encode() * 3000 + b"\x90"]
    rows = spark.createDataFrame([(bytearray(d),) for d in data], "data binary")
    assert [tuple(r.found) for r in rows.select(charset.decode_mixed(F.col("data")).alias("found")).collect()] == [mixed(d) for d in data]


def test_lines_with_mixed_charsets_are_repaired(spark, tmp_path, tables):
    out = f"file://{tmp_path}/repaired"
    found = snapshots.repair_dump_text(spark, FOLDER, out=out).collect()
    encodings, want = {f.file: f.encoding.lower() for f in tables["unload_files"]}, Counter()
    for r in tables["unload_bytes"]:
        try:
            declared = bytes(r.line).decode("cp1252" if encodings[r.file] == "windows-1252" else "utf-8")
        except UnicodeDecodeError:
            declared = None
        if mixed(bytes(r.line))[0] != declared:
            want[r.file, r.line_no, *mixed(bytes(r.line))] += 1
    assert want and Counter(tuple(r) for r in found) == want
    assert spark.read.option("recursiveFileLookup", True).text(f"{out}/unloaded").count() + spark.read.parquet(f"{out}/quarantine").count() == len(found)
    lost = spark.read.parquet(f"{out}/quarantine").filter("array_contains(reasons, 'charset')").count()
    assert lost == sum(r.lost > 0 for r in found)


def test_trial_extract_holds_all_that_its_rows_refer_to(spark, tmp_path, tables, columns):
    out = f"file://{tmp_path}/trial"
    found = {(r.db_id, r.table_id, tuple(r.key)): r["rows"] for r in snapshots.trial_extract(spark, FOLDER, out=out).collect()}
    rows = [(r.db_id, r.table_id, dict(zip((c.column_name for c, _ in columns[r.db_id, r.table_id]), r.cells, strict=True))) for r in tables["source_rows"]]
    ids = {t.table_name: t.table_id for t in tables["systab"] if t.db_id == clinic.DB_ID}
    for name, keys in (("ward", ["site", "num"]), ("staff", ["id", "boss"]), ("visit", ["id", "site", "num", "staff_id"])):
        some = spark.read.parquet(f"{FOLDER}/{name}.parquet").select(*keys).collect()
        rows += [(clinic.DB_ID, ids[name], {k: None if r[k] is None else str(r[k]) for k in keys}) for r in some]
    raw = snapshots.catalog.load_catalog(spark, FOLDER)
    fks = snapshots.catalog.foreign_keys_by_id(raw).collect()
    keys = {(r.db_id, r.table_id): r.columns for r in snapshots.catalog.index_columns(raw).filter("index_id = 0").collect()}
    types = {(t, c.column_name): kind for t, cs in columns.items() for c, (kind, *_) in cs}

    def value(i, names):
        return tuple(rows[i][2][n] for n in names)

    holders = defaultdict(set)
    for i, (db, table, _) in enumerate(rows):
        for names in {tuple(f.ref_columns) for f in fks if (f.db_id, f.ref_table_id) == (db, table)}:
            holders[db, table, names, value(i, names)].add(i)
    key = {t: [c.name for c in cs] for t, cs in keys.items()}
    new = {i for i, (db, table, r) in enumerate(rows) if len(names := key.get((db, table), [])) == 1
           and types[(db, table), names[0]] in WHOLE and r[names[0]] and int(r[names[0]]) % 100 == 0}
    kept = set()
    while new:
        kept |= new
        new = {j for i in new for f in fks if (f.db_id, f.table_id) == rows[i][:2] and None not in value(i, f.columns)
               for j in holders.get((f.db_id, f.ref_table_id, tuple(f.ref_columns), value(i, f.columns)), ())} - kept
    assert found == Counter((*rows[i][:2], value(i, key.get(rows[i][:2], []))) for i in kept)
    manifest = spark.read.parquet(f"{out}/manifest").collect()
    assert sum(m["rows"] for m in manifest) == len(kept)
