"""Hard negatives for contrastive training: rows of another label that score almost as high
against an anchor as its positives do.

Anchors meet all rows in tiles. A tile's inner products come from one exact product of
integer matrices, by Strassen's recursion. Each tile keeps only its best few rows per anchor, and
these short lists merge into those of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift import session
from tableshift.llm.vectors import usable

ANCHORS = 1 << 12       # anchors that meet one block of candidates
AT_ONCE = 1 << 9        # anchors of one matrix product
BLOCK = 1 << 13         # candidates in a block
LEAF = 32               # matrices with a side this short are multiplied directly


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices by Strassen's seven products of quarters.

    Odd sides are filled up with zeros. Sums and products are exact modulo 2^64, so the result is
    right whenever it fits in 64 bits, even if a sum on the way does not."""
    (m, n), p = a.shape, b.shape[1]
    if min(m, n, p) <= LEAF:
        return np.einsum("ij,jk->ik", a, b)
    a = np.pad(a, ((0, m % 2), (0, n % 2)))
    b = np.pad(b, ((0, n % 2), (0, p % 2)))
    i, j, k = (m + 1) // 2, (n + 1) // 2, (p + 1) // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    out = np.zeros((2 * i, 2 * k), dtype=np.int64)
    c11, c12, c21, c22 = out[:i, :k], out[:i, k:], out[i:, :k], out[i:, k:]
    for left, right, added, taken in (
            (a11 + a22, b11 + b22, (c11, c22), ()), (a21 + a22, b11, (c21,), (c22,)), (a11, b12 - b22, (c12, c22), ()),
            (a22, b21 - b11, (c11, c21), ()), (a11 + a12, b22, (c12,), (c11,)), (a21 - a11, b11 + b12, (c22,), ()),
            (a12 - a22, b21 + b22, (c11,), ())):
        part = product(left, right)
        for quarter in added:
            quarter += part
        for quarter in taken:
            quarter -= part
    return out[:m, :p]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id, in that order."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _whole(vectors: pd.Series, scale: int) -> np.ndarray:
    return np.floor(np.stack(vectors.to_list()).astype(np.float64) * scale).astype(np.int64)


def _in_tiles(anchors: DataFrame, candidates: DataFrame, scale: int, keep: Callable[..., Iterator[np.ndarray]], out: list[str]) -> DataFrame:
    """Rows of ``keep`` for every tile of anchors and candidates with vectors of one length.
    ``keep`` gets an anchor's row, its scores and the block of candidates."""
    n_left, n_right = (max(1, ceil(rows.count() / size)) for rows, size in ((anchors, ANCHORS), (candidates, BLOCK)))

    def dealt(rows: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id", "label", "embedding"), F.lit(n))
        return rows.withColumns({"length": F.size("embedding"), own: place,
                                 other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))})

    def multiply(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((len(out), 0), dtype=np.int64)]
        if len(some) and len(block):
            right = np.ascontiguousarray(_whole(block["embedding"], scale).T)
            columns = {c: block[c].to_numpy() for c in ("vec_id", "label")}
            for begin in range(0, len(some), AT_ONCE):
                part = some.iloc[begin:begin + AT_ONCE]
                for anchor, scores in zip(part.itertuples(), product(_whole(part["embedding"], scale), right), strict=True):
                    found += keep(anchor, scores, columns)
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=out)

    keys = ["length", "anchor_block", "block"]
    return (dealt(anchors, "anchor_block", n_left, "block", n_right).groupBy(keys)
            .cogroup(dealt(candidates, "block", n_right, "anchor_block", n_left).groupBy(keys))
            .applyInPandas(multiply, ", ".join(f"{c} long" for c in out)))


def mine(rows: DataFrame, anchors: DataFrame, *, positives: int = 5, negatives: int = 5, scale: int = 256,
         lowest: int = 80, highest: int = 100) -> DataFrame:
    """The first ``negatives`` hard negatives for each anchor and each of its positives.

    Both inputs have ``vec_id``, ``embedding`` and ``label``; components count as floor(scale * x),
    and a score is an inner product. Higher scores come first, ties by smaller vec_id. Positives are
    an anchor's first rows of its own label. Negatives have another label and a score of
    ``lowest`` to ``highest`` percent of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without vec_id or label, and vectors that are missing or hold a missing
    or non-finite component, take no part. Rows repeated as a whole count once. Of different anchors
    under one vec_id, the one with the smallest label and vector counts; an anchor never finds its
    own vec_id. Only vectors of one length are compared."""
    def whole(found: DataFrame) -> DataFrame:
        return found.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding"))).select("vec_id", "label", "embedding")

    candidates = session.stored(whole(rows).distinct(), "candidates")
    chosen = session.stored(whole(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
                            .select("vec_id", "row.*"), "anchors")

    def near(anchor, scores, block) -> list[np.ndarray]:
        same = np.flatnonzero((block["label"] == anchor.label) & (block["vec_id"] != anchor.vec_id))
        first = same[best(scores[same], block["vec_id"][same], positives)]
        return [np.stack([np.full(len(first), anchor.vec_id), block["vec_id"][first], scores[first]])]

    def merged(found: DataFrame, group: str, score: str, other: str, k: int) -> DataFrame:
        rank = F.expr(f"row_number() over (partition by {group} order by {score} desc, {other})")
        return found.withColumn("rank", rank).filter(F.col("rank") <= k)

    found = _in_tiles(chosen, candidates, scale, near, ["anchor_id", "positive_id", "positive_score"])
    kept = session.stored(merged(found, "anchor_id", "positive_score", "positive_id", positives).drop("rank"), "positives")
    targets = chosen.join(kept.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("targets")), "vec_id")

    def hard(anchor, scores, block) -> list[np.ndarray]:
        other = np.flatnonzero((block["label"] != anchor.label) & (block["vec_id"] != anchor.vec_id))
        out = []
        for target in anchor.targets:
            inside = other[(lowest * target <= 100 * scores[other]) & (100 * scores[other] <= highest * target)]
            first = inside[best(scores[inside], block["vec_id"][inside], negatives)]
            out.append(np.stack([np.full(len(first), anchor.vec_id), np.full(len(first), target), block["vec_id"][first], scores[first]]))
        return out

    found = _in_tiles(targets, candidates, scale, hard, ["anchor_id", "positive_score", "negative_id", "negative_score"])
    windows = merged(found, "anchor_id, positive_score", "negative_score", "negative_id", negatives)
    return kept.join(windows, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
