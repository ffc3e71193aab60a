"""Write web pages into WARC archives, and read archives in parallel byte ranges.

Archives are gzip files with one member per record, as crawlers publish them. A payload that
occurs again is stored once; later records refer to the first. The reader gives each task a
byte range: the task looks for gzip members by their magic bytes, takes a place for a record
only if it decodes to a WARC header, and reads every record that starts in its range.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift import session

SMALLEST_SHARED = 100       # bytes of the smallest payload that is stored once
RANGE = 32 << 20            # bytes of archive that a task reads
BLOCK = 1 << 20             # bytes read at once

_MAGIC = b"\x1f\x8b\x08"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record(page_id: str | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: str | None) -> bytes:
    """One WARC record as a gzip member. A record that refers to another has no payload, but
    names the digest and the size of the full one."""
    revisit = refers_to is not None
    block = _HTTP if revisit else _HTTP + payload
    target = re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id or ''}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}",
             f"X-Payload-Length: {size}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    head = "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n"
    return pack.compress(head) + pack.compress(block) + pack.compress(b"\r\n\r\n") + pack.flush()


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of pages (``page_id``, ``url``, ``html``) as a record.

    Among equal payloads of at least ``SMALLEST_SHARED`` bytes, that with the smallest page_id
    is stored and the others refer to it; rows without a page_id are stored. Returns the archives: ``file`` and ``length``. Each
    task attempt writes a file of its own, and only those of finished tasks are listed."""
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    sized = pages.select("page_id", "url", payload.alias("payload")).select(
        "page_id", "url", "payload", F.sha2("payload", 256).alias("digest"))
    shared = (pages.select("page_id", payload.alias("payload")).filter(F.octet_length("payload") >= SMALLEST_SHARED)
              .select("page_id", F.sha2("payload", 256).alias("same"))
              .groupBy("same").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    rows = (sized.join(session.stored(shared, "payloads"), F.col("digest") == F.col("same"), "left")
            .select(F.col("page_id").cast("string").alias("page_id"), "url", "digest", F.octet_length("payload").alias("size"),
                    F.when(F.col("page_id") != F.col("first"), F.col("first").cast("string")).alias("refers_to"), "payload")
            .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))))

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.gz"
        length = 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.itertuples():
                    length += out.write(record(row.page_id, row.url, row.payload or b"", row.digest, row.size, row.refers_to))
        if length:
            yield pd.DataFrame({"file": [f"{folder}/{name}"], "length": [length]})

    return session.stored(rows.mapInPandas(archive, "file string, length long"), "archives")


class _Bytes:
    """A file read forward in blocks, with random access to what lies ahead."""

    def __init__(self, file, start: int) -> None:
        self.file, self.at, self.held = file, start, b""
        file.seek(start)

    def more(self) -> bool:
        block = self.file.read(BLOCK)
        self.held += block
        return bool(block)

    def drop(self, n: int) -> None:
        self.held, self.at = self.held[n:], self.at + n


def _begins_record(data: _Bytes) -> bool:
    """Whether the bytes at hand are a gzip member that decodes to a WARC header."""
    while len(data.held) < 512 and data.more():
        pass
    try:
        return zlib.decompressobj(31).decompress(data.held[:4096], 16).startswith(b"WARC/")
    except zlib.error:
        return False


def _member(data: _Bytes) -> bytes:
    """Decode the member that begins here, and move behind it."""
    unpack, out = zlib.decompressobj(31), []
    while True:
        out.append(unpack.decompress(data.held))
        if unpack.eof:
            data.drop(len(data.held) - len(unpack.unused_data))
            return b"".join(out)
        data.drop(len(data.held))
        if not data.more():
            raise EOFError("an archive ends within a record")


def members(file, start: int, end: int) -> Iterator[bytes]:
    """Records of an archive that start in ``[start, end)``, decoded."""
    data = _Bytes(file, start)
    while True:
        while len(data.held) < len(_MAGIC) and data.more():
            pass
        found = data.held.find(_MAGIC)
        if found < 0:
            if data.at >= end or not data.held:
                return
            data.drop(max(len(data.held) - len(_MAGIC) + 1, 0))
            if not data.more():
                return
            continue
        data.drop(found)
        if data.at >= end:
            return
        if _begins_record(data):
            yield _member(data)
        else:
            data.drop(1)


def parse(raw: bytes) -> dict[str, object]:
    """Fields of a decoded record: headers in lower case, and ``payload``, the body behind the
    HTTP header (None for records that refer to another)."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields: dict[str, object] = {}
    for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    block = rest[:int(str(fields.get("content-length", 0)))]
    fields["payload"] = None if fields.get("warc-type") == "revisit" else block.partition(b"\r\n\r\n")[2]
    return fields


def read(archives: DataFrame, *, size: int = RANGE) -> DataFrame:
    """Records of archives (``file``, ``length``) in any file system that pyarrow opens.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` and ``payload`` (NULL where the record refers to another). The digest and
    size of stored payloads are computed from what was read."""
    ranges = archives.select("file", F.explode(F.sequence(F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(size))).alias("start"))
    ranges = ranges.repartition(ranges.sparkSession.sparkContext.defaultParallelism * 4, "file", "start")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def number(urn: object) -> int | None:
            digits = str(urn or "").strip("<>").rpartition(":")[2]
            return int(digits) if digits else None

        for batch in batches:
            for row in batch.itertuples():
                store, path = fs.FileSystem.from_uri(row.file)
                found, held = [], 0
                with store.open_input_file(path) as file:
                    for x in map(parse, members(file, row.start, row.start + size)):
                        payload = x["payload"]
                        kept = payload is not None
                        found.append((number(x["warc-record-id"]), x.get("warc-target-uri"), x["warc-type"], number(x.get("warc-refers-to")),
                                      hashlib.sha256(payload).hexdigest() if kept else str(x["warc-payload-digest"]).removeprefix("sha256:"),
                                      len(payload) if kept else int(str(x["x-payload-length"])), payload))
                        held += len(payload or b"")
                        if held > 4 * BLOCK:
                            yield _frame(found)
                            found, held = [], 0
                if found:
                    yield _frame(found)

    return ranges.mapInPandas(scan, "page_id long, url string, record_type string, refers_to long, payload_digest string, "
                                    "payload_bytes long, payload binary")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"])
    return frame.astype({"refers_to": "Int64", "page_id": "Int64"})


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives on storage that all executors share."""
    return session.scratch_dir(spark, "warc")
