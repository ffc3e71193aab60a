"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableshift import session
from tableshift.llm.groups import components, smallest_ids, whole_groups

SEED = 42
BLOCKS = 8      # blocks of eight bits in a fingerprint
AT_ONCE = 1 << 16


def _shingle_hashes(text: str | None, words: int) -> Iterator[list[int]]:
    """XXH64 of each run of ``words`` words, in lists of bounded length."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return
    joined = memoryview(b" ".join(found))
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[min(words, len(found)) - 1:]
    for k in range(0, len(ends), AT_ONCE):
        cuts = map(slice, begins[k:k + AT_ONCE].tolist(), ends[k:k + AT_ONCE].tolist())
        yield list(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(SEED)))


def fingerprints(texts: list[str | None], words: int) -> np.ndarray:
    """SimHash of each text: a bit is 1 if it is set in over half of the hashes of the text's
    shingles, repeats included. Only A-Z are lower-cased, and only ASCII white space parts
    words. A text with fewer words is one shingle; one without words gets 0."""
    votes, sizes = np.zeros((len(texts), 64), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
    rows, held, n = [], [], 0

    def count() -> None:
        lengths = np.array([len(h) for h in held])
        bits = np.unpackbits(np.array([x for h in held for x in h], dtype=">u8").view(np.uint8)).reshape(-1, 64)
        np.add.at(votes, rows, np.add.reduceat(bits, np.cumsum(lengths) - lengths, axis=0, dtype=np.int64))
        np.add.at(sizes, rows, lengths)

    for row, text in enumerate(texts):
        for hashes in _shingle_hashes(text, words):
            rows.append(row)
            held.append(hashes)
            n += len(hashes)
            if n >= AT_ONCE:
                count()
                rows, held, n = [], [], 0
    if held:
        count()
    return np.packbits(2 * votes > sizes[:, None], axis=1).view(">u8")[:, 0].astype(np.uint64)


def fingerprint(text: Column, words: int) -> Column:
    """SimHash of a text column as a long that holds the 64 bits."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(texts.tolist(), words).view(np.int64))

    return simhash(text)


def _flips(distance: int) -> list[list[int]]:
    """For each choice of ``distance`` blocks, the changes of up to ``distance`` bits within
    them that no earlier choice covers."""
    seen: set[int] = set()
    found = []
    for blocks in combinations(range(BLOCKS), distance):
        bits = [8 * b + i for b in blocks for i in range(8)]
        masks = {sum(1 << i for i in c) for n in range(1, distance + 1) for c in combinations(bits, n)} - seen
        seen |= masks
        found.append(sorted(masks))
    return found


def links(classes: DataFrame, distance: int) -> DataFrame:
    """Pairs of different fingerprints that differ in at most ``distance`` bits.

    classes has unique longs ``fp`` and an ``id`` for each; the result has the ids ``a`` and
    ``b``. Two such fingerprints agree in all but ``distance`` of their eight blocks, so each
    is sent to one group for every choice of the other blocks. As fingerprints are unique, a
    group has at most 2 ** (8 * distance) of them, however many documents are alike. In its
    group, a fingerprint looks up those a few flipped bits away, so the work grows with the
    group's size, not with its square."""
    flips = _flips(distance)
    choices = list(combinations(range(BLOCKS), distance))
    mask = (~np.array([sum(0xFF << (8 * b) for b in blocks) for blocks in choices], dtype=np.uint64)).view(np.int64)
    keys = F.array(*(F.struct(F.lit(i).cast("byte").alias("choice"), F.col("fp").bitwiseAND(F.lit(int(m))).alias("block"))
                     for i, m in enumerate(mask)))
    rows = (classes.select("fp", "id", F.explode(keys).alias("k")).select("k.choice", "k.block", "fp", "id")
            .repartition("choice", "block").sortWithinPartitions("choice", "block", "fp"))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["choice", "block"]):
            same = (rows["choice"].values[1:] == rows["choice"].values[:-1]) & (rows["block"].values[1:] == rows["block"].values[:-1])
            several = np.concatenate((same, [False])) | np.concatenate(([False], same))
            for choice in np.unique(rows["choice"].values[several]):
                part = rows[several & (rows["choice"].values == choice)].sort_values("fp")
                fps, ids = part["fp"].values, part["id"].values
                for flip in flips[choice]:
                    other = fps ^ np.uint64(flip).view(np.int64)
                    at = np.minimum(np.searchsorted(fps, other), len(fps) - 1)
                    hit = np.flatnonzero((fps[at] == other) & (fps < other))
                    if len(hit):
                        yield pd.DataFrame({"a": ids[hit], "b": ids[at[hit]]})

    return rows.mapInPandas(probe, "a long, b long")


def near_duplicates(docs: DataFrame, *, words: int = 3, distance: int = 2) -> DataFrame:
    """Fingerprint and group of every row of docs (``doc_id``, ``text``).

    Returns ``doc_id``, ``fp`` (a long that holds the 64 bits) and ``component_id``, the
    smallest doc_id that links of at most ``distance`` differing bits reach. Texts without
    words have fingerprint 0 and are linked like others. Rows without a doc_id get their
    group, but lend it no id: a group of such rows alone has component_id NULL. Fingerprints, not
    ids, are linked, so texts that share a doc_id do not join their groups."""
    marked = session.stored(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fp")), "fingerprints")
    classes = session.stored(marked.groupBy("fp").agg(F.min("doc_id").alias("id")), "classes")
    found = components(links(classes.select("fp", F.col("fp").alias("id")), distance))
    named = classes.join(smallest_ids(found, classes.withColumnRenamed("fp", "node")), F.col("fp") == F.col("node"), "left").select(
        "fp", F.coalesce("smallest", "id").alias("component_id"))
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def one_of_each(docs: DataFrame, *, words: int = 3, distance: int = 2) -> DataFrame:
    """docs (``doc_id``, ``text`` and any others) with exactly one row of each near-duplicate group.

    The smallest doc_id is kept, NULL last; among different rows that share it, the one with the
    smallest hash of all columns; of equal rows, one."""
    columns = [docs[c] for c in docs.columns]
    row = F.xxhash64(*columns, *(c.isNull() for c in columns))
    marked = session.stored(docs.select(docs["doc_id"].alias("id"), row.alias("row"), fingerprint(docs["text"], words).alias("fp")), "fingerprints")
    found = components(links(marked.select("fp", F.col("fp").alias("id")).distinct(), distance))
    kinds = marked.groupBy("fp", "id", "row").agg(F.count("*").alias("n")).join(found, F.col("fp") == F.col("node"), "left")
    first = session.stored(kinds.groupBy(F.coalesce("component", "fp").alias("group")).agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row", "n")).alias("first")).select("first.*"), "first")
    repeated = session.stored(first.filter("n > 1"), "repeated")

    def rows_of(kept: DataFrame) -> DataFrame:
        return docs.join(kept, docs["doc_id"].eqNullSafe(kept["id"]) & (row == kept["row"]), "left_semi")

    return rows_of(first.filter("n = 1")).union(rows_of(repeated).dropDuplicates())
