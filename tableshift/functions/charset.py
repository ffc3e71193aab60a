"""Windows-1252 text as built-in column expressions.

Windows-1252 equals ISO-8859-1 except in the byte range 0x80-0x9F, where 27 codes
stand for typographic characters. Spark encodes and decodes ISO-8859-1 natively, so a
``translate`` between those 27 characters and the code points U+0080-U+009F turns
either charset into the other without a Python UDF or a legacy charset setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _windows_1252_high_range() -> tuple[str, str]:
    """The characters Windows-1252 assigns to bytes 0x80-0x9F, taken from Python's codec,
    paired with the ISO-8859-1 characters of the same bytes."""
    specials, placeholders = [], []
    for byte in range(0x80, 0xA0):
        try:
            char = bytes([byte]).decode("cp1252")
        except UnicodeDecodeError:
            continue  # five codes are unassigned and pass through unchanged
        specials.append(char)
        placeholders.append(chr(byte))
    return "".join(specials), "".join(placeholders)


CP1252_SPECIALS, LATIN1_PLACEHOLDERS = _windows_1252_high_range()

# Characters Windows-1252 can encode: ISO-8859-1 minus its C1 range, plus the specials.
CP1252_ENCODABLE = "^[\\x{0}-\\x{7F}\\x{A0}-\\x{FF}" + CP1252_SPECIALS + "]*\\z"


def canonical(charset: str) -> str:
    """The standard name of a charset, e.g. ``WINDOWS-1252`` for ``cp1252``."""
    name = charset.strip().upper().replace("_", "-")
    if name in {"WINDOWS-1252", "CP1252", "CP-1252"}:
        return "WINDOWS-1252"
    if name in {"LATIN1", "LATIN-1", "ISO8859-1"}:
        return "ISO-8859-1"
    if name in {"UTF8"}:
        return "UTF-8"
    if name in {"ASCII"}:
        return "US-ASCII"
    return name


def encodable(text: Column, charset: str) -> Column:
    """True where every character of ``text`` exists in ``charset``."""
    cs = canonical(charset)
    if cs == "WINDOWS-1252":
        return text.rlike(CP1252_ENCODABLE)
    if cs == "ISO-8859-1":
        return text.rlike("^[\\x{0}-\\x{FF}]*\\z")
    if cs == "US-ASCII":
        return text.rlike("^[\\x{0}-\\x{7F}]*\\z")
    return F.lit(True)


def encode(text: Column, charset: str) -> Column:
    """The bytes of ``text`` in ``charset``; raises at run time on an unmappable character."""
    cs = canonical(charset)
    if cs == "WINDOWS-1252":
        return F.encode(F.translate(text, CP1252_SPECIALS, LATIN1_PLACEHOLDERS), "ISO-8859-1")
    return F.encode(text, cs)


def decode(data: Column, charset: str) -> Column:
    """Text from ``charset`` bytes."""
    cs = canonical(charset)
    if cs == "WINDOWS-1252":
        return F.translate(F.decode(data, "ISO-8859-1"), LATIN1_PLACEHOLDERS, CP1252_SPECIALS)
    return F.decode(data, cs)


def decodable(data: Column, charset: str) -> Column:
    """True where ``data`` is well-formed UTF-8, or holds no byte that Windows-1252 leaves
    unassigned."""
    cs = canonical(charset)
    if cs == "UTF-8":
        return F.is_valid_utf8(data.cast("string"))
    if cs == "WINDOWS-1252":
        return ~F.decode(data, "ISO-8859-1").rlike("[\\x{81}\\x{8D}\\x{8F}\\x{90}\\x{9D}]")
    raise ValueError(f"no check for charset {charset}")


# Well-formed characters of several UTF-8 bytes, each byte seen as its ISO-8859-1 character.
UTF8_SEQUENCE = ("[\\x{C2}-\\x{DF}][\\x{80}-\\x{BF}]|\\x{E0}[\\x{A0}-\\x{BF}][\\x{80}-\\x{BF}]"
                 "|[\\x{E1}-\\x{EC}\\x{EE}\\x{EF}][\\x{80}-\\x{BF}]{2}|\\x{ED}[\\x{80}-\\x{9F}][\\x{80}-\\x{BF}]"
                 "|\\x{F0}[\\x{90}-\\x{BF}][\\x{80}-\\x{BF}]{2}|[\\x{F1}-\\x{F3}][\\x{80}-\\x{BF}]{3}|\\x{F4}[\\x{80}-\\x{8F}][\\x{80}-\\x{BF}]{2}")
UNASSIGNED = "\x81\x8d\x8f\x90\x9d"    # bytes without a Windows-1252 character


def decode_mixed(data: Column) -> Column:
    """``struct<text, lost>`` of bytes that mix UTF-8 and Windows-1252. Bytes that form a UTF-8
    character are that character; others are read as Windows-1252, or become U+FFFD and count as
    ``lost`` where that has none."""
    latin = F.decode(data, "ISO-8859-1")
    runs = F.regexp_extract_all(latin, F.lit(f"(?:{UTF8_SEQUENCE})++|[\\x{{0}}-\\x{{7F}}]++|[\\x{{80}}-\\x{{FF}}]"), F.lit(0))

    def read(run: Column) -> Column:
        single = F.translate(run, LATIN1_PLACEHOLDERS + UNASSIGNED, CP1252_SPECIALS + "\ufffd" * len(UNASSIGNED))
        return F.when((F.char_length(run) > 1) & (run >= "\x80"), F.decode(F.encode(run, "ISO-8859-1"), "UTF-8")).otherwise(single)

    lost = F.size(F.filter(runs, lambda run: run.isin(*UNASSIGNED)))
    return F.struct(F.array_join(F.transform(runs, read), "").alias("text"), lost.cast("bigint").alias("lost"))


def char_of_code(hex_code: Column) -> Column:
    """The Windows-1252 character of a two-digit hex byte code."""
    return F.translate(F.chr(F.conv(hex_code, 16, 10).cast("int")), LATIN1_PLACEHOLDERS, CP1252_SPECIALS)


def transcode_lines(lines: Column, charset: str) -> Column:
    """Re-encode text so that a text sink writes ``charset`` bytes: the bytes are carried
    in a string column unchanged, which ``DataFrameWriter.text`` writes as they are."""
    if canonical(charset) == "UTF-8":
        return lines
    return encode(lines, charset).cast("string")
