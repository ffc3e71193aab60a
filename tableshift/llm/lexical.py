"""Ranked lexical search: the documents that match the words of a query best.

The words asked for and the documents span a grid whose cells hold what a word adds to a
document's score. Each range of documents keeps its part of the grid as a K2-treap: a compressed
quadtree of the cells that are not empty, each with the highest value below it. A query goes down
the tree along the rows of all its words at once, most promising ranges first, and
leaves out every range whose highest values together cannot beat what it has found.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from math import ceil, floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift import session

WORDS_AT_ONCE = 1 << 20     # words of queries that one pass over the documents looks for
DOCUMENTS = 1 << 14         # documents of a range with a tree of its own
ENTRIES = 1 << 22           # cells after which a range ends early
RANGES_AT_ONCE = 1 << 10    # ranges that a query opens in one step

# Term characters are ASCII letters and digits and all others beyond ASCII; only A-Z are lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_RANK = np.array([[bin(mask & ((1 << quarter) - 1)).count("1") for quarter in range(4)] for mask in range(16)], dtype=np.int32)


def terms(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order, repeats included."""
    return (text or b"").translate(_FOLD).split()


class Treap:
    """K2-treap over rows (terms) and columns (documents) of a grid of positive values.

    ``levels`` run from the single root cell down to the values. Each level holds for its non-empty
    cells which quarters are not empty, where these begin in the next level, and the highest value."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> None:
        self.depth = max(int(rows.max(initial=0)), int(columns.max(initial=0)), 1).bit_length()
        codes = np.zeros(len(rows), dtype=np.int64)
        for bit in range(self.depth):
            codes |= (rows.astype(np.int64) >> bit & 1) << 2 * bit + 1 | (columns.astype(np.int64) >> bit & 1) << 2 * bit
        order = np.argsort(codes, kind="stable")
        codes, high = codes[order], values[order]
        self.levels = [(np.zeros(0, dtype=np.uint8), np.zeros(0, dtype=np.int64), high)]
        for _ in range(self.depth):
            first = np.flatnonzero(np.concatenate(([True], codes[1:] >> 2 != codes[:-1] >> 2)))
            mask = np.bitwise_or.reduceat(np.left_shift(1, codes & 3), first).astype(np.uint8)
            high = np.maximum.reduceat(high, first)
            codes = codes[first] >> 2
            self.levels.insert(0, (mask, first, high))

    def top(self, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns with the k highest sums over ``rows``, and these sums; ties to the first column."""
        found, sums = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        least = 1
        # ranges of columns by their bound: the level, the number of each range, its cell in each row
        waiting = [(-1, 0, 0, np.zeros(1, dtype=np.int64), np.zeros((1, len(rows)), dtype=np.int64), np.array([np.iinfo(np.int64).max]))]
        made = 0
        while waiting:
            _, _, level, ranges, cells, bounds = heapq.heappop(waiting)
            fit = np.flatnonzero(bounds >= least)
            if len(fit) > RANGES_AT_ONCE:
                fit = fit[np.argpartition(-bounds[fit], RANGES_AT_ONCE)]
                rest = fit[RANGES_AT_ONCE:]
                made += 1
                heapq.heappush(waiting, (-int(bounds[rest].max()), made, level, ranges[rest], cells[rest], bounds[rest]))
                fit = fit[:RANGES_AT_ONCE]
            if not len(fit):
                continue
            if level == self.depth:
                found, sums = np.concatenate((found, ranges[fit])), np.concatenate((sums, bounds[fit]))
                order = np.lexsort((found, -sums))[:k]
                found, sums = found[order], sums[order]
                least = int(sums[-1]) if len(sums) == k else least
                continue
            masks, first, _ = self.levels[level]
            high = self.levels[level + 1][2]
            row_bit = rows >> self.depth - level - 1 & 1
            here, there = cells[fit], cells[fit] >= 0
            mask, begin = np.where(there, masks[here], 0), first[here]
            halves = []
            for half in (0, 1):
                quarter = 2 * row_bit + half
                below = np.where(mask >> quarter & 1, begin + _RANK[mask, quarter], -1)
                halves.append((2 * ranges[fit] + half, below, np.where(below >= 0, high[below], 0).sum(axis=1)))
            ranges, cells, bounds = (np.concatenate(x) for x in zip(*halves, strict=True))
            made += 1
            heapq.heappush(waiting, (-int(bounds.max()), made, level + 1, ranges, cells, bounds))
        return found, sums


def impact(tf: np.ndarray, norm: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score; whole numbers, division rounds down."""
    return weight * (1_000_000_000 * tf // (1000 * tf + 8 * norm))


def _counted(documents: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms ``n``, and which of the asked terms it has how often."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = terms(text)
                held = sorted((number[w], n) for w, n in Counter(words).items() if w in number)
                rows.append((len(words), [w for w, _ in held], [n for _, n in held]))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, columns=["n", "term", "tf"], index=batch.index)], axis=1)

    # a missing id would turn the others into floats
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return session.stored(rows.mapInPandas(count, "doc_id long, n long, term array<int>, tf array<int>"), "term-counts")


def _ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches joined into ranges of documents, each sorted by doc_id."""
    held: list[pd.DataFrame] = []
    documents = entries = 0
    for batch in batches:
        held.append(batch)
        documents, entries = documents + len(batch), entries + int(batch["term"].map(len).sum())
        if documents >= DOCUMENTS or entries >= ENTRIES:
            yield pd.concat(held).sort_values("doc_id", ignore_index=True)
            held, documents, entries = [], 0, 0
    if documents:
        yield pd.concat(held).sort_values("doc_id", ignore_index=True)


def search(documents: DataFrame, items: DataFrame, *, k: int = 10) -> DataFrame:
    """The k documents with the highest score above 0 for each item.

    documents has ``doc_id`` and ``text``, items has ``item_id`` and ``text``. Returns ``item_id``,
    ``rank`` (from 1), ``doc_id`` and ``score``; equal scores go to the smaller doc_id. A term counts
    once per item, more the rarer it is among documents, and less in long documents. A missing
    text has no terms. Rows of items under one item_id are one item with the terms of all of them;
    each row of documents is a document, and one without doc_id comes first among equals.

    Terms of at most ``WORDS_AT_ONCE`` query words are looked for in one pass over the documents;
    more items take more passes."""
    @F.pandas_udf("array<binary>")
    def distinct_terms(text: pd.Series) -> pd.Series:
        return text.map(lambda x: sorted(set(terms(x))))

    wanted = session.stored(items.select("item_id", distinct_terms(F.col("text").cast("binary")).alias("terms")), "query-terms")
    words = wanted.agg(F.sum(F.size("terms"))).first()[0] or 0
    passes = max(1, ceil(words / WORDS_AT_ONCE))
    found = [_search(documents, wanted.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), k) for i in range(passes)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _search(documents: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    asked: dict[int | None, set[bytes]] = {}
    for row in wanted.collect():
        asked.setdefault(row.item_id, set()).update(bytes(t) for t in row.terms)
    number = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
    counted = _counted(documents, number)
    filled, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(number), dtype=np.int64)
    for term, df in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect():   # one row per asked term
        weight[term] = floor(1000 * log((2 * filled + 2) / (2 * df + 1)))
    items = list(asked)
    rows = [np.array(sorted(number[t] for t in asked[i]), dtype=np.int64) for i in items]

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _ranges(batches):
            held = part["term"].map(len).to_numpy()
            column = np.repeat(np.arange(len(part)), held)
            if not len(column):
                continue
            term, tf = (np.concatenate(part[c].to_list()).astype(np.int64) for c in ("term", "tf"))
            norm = np.array([10 + 90 * int(n) * filled // length if length else 10 for n in part["n"]], dtype=np.int64)
            value = impact(tf, norm[column], weight[term])
            grid = Treap(term, column, value)
            ids = part["doc_id"].to_numpy()
            out = [np.zeros((3, 0), dtype=np.int64)]
            for item, row in enumerate(rows):
                columns, sums = grid.top(row, k)
                out.append(np.stack([np.full(len(columns), item), ids[columns], sums]))
            yield pd.DataFrame(np.concatenate(out, axis=1).T, columns=["item", "doc_id", "score"])

    ranked = counted.filter(F.size("term") > 0).mapInPandas(best, "item int, doc_id long, score long").withColumn(
        "rank", F.expr("row_number() over (partition by item order by score desc, doc_id)")).filter(F.col("rank") <= k)
    names = documents.sparkSession.createDataFrame(list(enumerate(items)), f"item int, item_id {wanted.schema['item_id'].dataType.simpleString()}")
    return ranked.join(names, "item").select("item_id", "rank", F.nullif("doc_id", F.lit(-2 ** 63)).alias("doc_id"), "score")
