"""Quality filter by importance resampling.

Two generative models over hashed character n-grams are counted: one of the target text
(documents labelled good), one of the raw text (all documents). A document's weight is the
mean logarithm of the ratio of their probabilities over its n-grams. The k documents with
the largest weight plus Gumbel noise are kept, which samples them without replacement with
odds that follow the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableshift import session
from tableshift.llm import ngrams

LENGTH = 4          # characters in an n-gram
BITS = 18           # n-grams are hashed into 2 ** BITS buckets
PART = 1 << 13      # buckets sent together when counts are added up
PRIOR = 2.0         # counts that a bucket gets for the ratio 1
SHORT = 50          # characters of neutral text added to each document


def _buckets(pieces: list[str]) -> np.ndarray:
    return (ngrams.hashes(ngrams.codes(pieces), LENGTH) >> np.uint64(64 - BITS)).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, 1 << BITS), dtype=np.int64)
    for batch in batches:
        for kind, texts in ((0, batch["text"]), (1, batch["text"][batch["role"] == "fit"])):
            for _, pieces in ngrams.segments(texts.tolist(), LENGTH - 1):
                _, inside = ngrams.starts(pieces, LENGTH)
                counts[kind] += np.bincount(_buckets(pieces)[inside], minlength=1 << BITS)
    for part in range(0, 1 << BITS, PART):
        block = counts[:, part:part + PART]
        if block.any():
            yield pd.DataFrame({"part": [part], "counts": [block.tobytes()]})


def _add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["part"], batch["counts"], strict=True):
            total[part] = total.get(part, 0) + np.frombuffer(counts, dtype=np.int64)
    if total:
        yield pd.DataFrame({"part": list(total), "counts": [c.tobytes() for c in total.values()]})


def log_ratios(rows: DataFrame) -> np.ndarray:
    """Logarithm of target over raw probability for each bucket, from ``rows`` of
    (text, role); rows with the role ``fit`` are the target text, all rows the raw text."""
    schema = "part int, counts binary"
    counts = np.zeros((2, 1 << BITS))
    for row in rows.mapInPandas(_count, schema).repartition("part").mapInPandas(_add, schema).toLocalIterator():
        counts[:, row.part:row.part + PART] = np.frombuffer(row.counts, dtype=np.int64).reshape(2, -1)
    raw, target = counts
    return np.log((target + PRIOR) / (raw * target.sum() / max(raw.sum(), 1) + PRIOR)).astype(np.float32)


def weight(ratios, text: Column) -> Column:
    """Mean log ratio over a text's n-grams; 0 for texts that have none. ``ratios`` is a
    broadcast variable with the array of ``log_ratios``."""
    def score(pieces: list[str], inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(inside)
        return at, ratios.value[_buckets(pieces)[at]][:, None]

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        values = texts.tolist()
        sums = ngrams.sums_by_row(len(values), values, LENGTH, score)
        return pd.Series(sums[:, 0] / (np.array([len(t or "") for t in values]) + SHORT))

    return weigh(text)


def gumbel(key: Column, seed: int) -> Column:
    """Gumbel noise that depends on the key and the seed alone, so that reruns agree."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    return -F.log(-F.log(uniform))


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column of finite doubles, found by counting rows in ever
    narrower ranges; no rows are sorted or gathered."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    above = 0  # rows over ``high``
    while low < high:
        step = (high - low) / 1024
        if low + step == low or high - step == high:
            break
        slot = F.least(F.floor((F.col(column) - F.lit(low)) / F.lit(step)), F.lit(1023))
        found = (df.filter(F.col(column).between(low, high)).groupBy(slot.alias("slot"))
                 .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect())
        for row in sorted(found, key=lambda r: -r["slot"]):
            if above + row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
    return low


def resample(docs: DataFrame, labels: DataFrame, *, labelled: int = 20_000, keep_good: float = 0.997,
             temperature: float = 0.001, seed: int = 7) -> DataFrame:
    """The documents that importance resampling keeps, with all their columns.

    docs needs ``doc_id`` and ``text``; labels has ``doc_id`` and ``quality`` (1: good).
    At most ``labelled`` labelled documents are used: one half of the good ones is the target
    text, the other half fixes k, the number of documents whose weight is not below that of
    the share ``keep_good`` of them. Raw counts and weights cover all documents. Equal keys at
    the cut are all kept, so repeated rows stay or go together.

    NULL and empty texts have weight 0, that of average text. Without good labels, every
    document is kept. Other columns of docs are passed on whatever their names."""
    spark = docs.sparkSession
    known = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled).filter("quality = 1")
             .select("doc_id", F.when(F.xxhash64("doc_id", F.lit(1)) % 2 == 0, "fit").otherwise("check").alias("role")))
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left")
    ratios = spark.sparkContext.broadcast(log_ratios(rows.select("text", "role")))
    def key(w: Column) -> Column:
        return w + F.lit(temperature) * gumbel(F.col("doc_id"), seed)

    scored = session.stored(rows.select("doc_id", "role", weight(ratios, F.col("text")).alias("weight"))
                            .select("role", "weight", key(F.col("weight")).alias("key")), "weights")
    good = sorted(r.weight for r in scored.filter("role = 'check'").select("weight").limit(labelled).collect())
    if not good:
        return docs
    k = scored.filter(F.col("weight") >= good[int(len(good) * (1 - keep_good))]).count()
    return docs.filter(key(weight(ratios, F.col("text"))) >= kth_largest(scored, "key", k))
