"""Language identification by interpolated Kneser-Ney character models.

One model per language holds its n-grams as sorted arrays of 64-bit hashes. A text gets the
language whose model gives its characters the lowest cross-entropy. Models see letters in
lower case; everything else is one boundary symbol.
"""

from __future__ import annotations

import io
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableshift.llm import ngrams

ORDER = 4            # characters in the longest n-gram
DISCOUNT = 0.75      # taken from every count, and given to shorter n-grams
SYMBOLS = 1000       # characters that share the last remaining probability
SHORT = 50           # characters of average text added to each document's cross-entropy
USUAL = 0.98         # share of a language's own texts that sets the limit for others
SLOTS = 18           # 2 ** SLOTS n-grams are remembered between lookups

_letters: np.ndarray | None = None
_memory: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def _letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    global _letters
    if _letters is None:
        table = np.zeros(0x110000, dtype=np.uint32)
        for point in range(0x110000):
            char = chr(point)
            if char.isalpha():
                table[point] = ord(char.lower()[0])
        _letters = table
    return _letters


def _grams(pieces: list[str], inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of the joined pieces, and which positions begin an n-gram that counts: one that
    does not end in two boundary symbols."""
    letters = _letter_table()[ngrams.codes(pieces)]
    use = inside.copy()
    gap = (letters[:-1] == 0) & (letters[1:] == 0)
    use[:len(letters) - ORDER + 1] &= ~gap[ORDER - 2:]
    return letters, use


def _padded(text: str) -> str:
    """Text with boundaries around it, so that its first letters count too."""
    return " " * (ORDER - 1) + text + " "


def fit(texts: list[str]) -> dict[str, np.ndarray]:
    """Arrays of one language's model. For each order n: ``gram<n>`` and ``part<n>``, the
    n-grams' hashes and discounted shares; ``context<n>`` and ``rest<n>``, the hashes of their
    first n - 1 characters and the share left to order n - 1. All hashes are sorted. Orders
    below the longest count the different characters before an n-gram, not its occurrences."""
    rows = []
    for _, pieces in ngrams.segments(texts, ORDER - 1):
        letters, use = _grams(pieces, ngrams.starts(pieces, ORDER)[1])
        at = np.flatnonzero(use)
        rows.append(np.stack([letters[at + k] for k in range(ORDER)], axis=1))
    grams = np.concatenate(rows) if rows else np.zeros((0, ORDER), dtype=np.uint32)
    model = {}
    for n in range(ORDER, 0, -1):
        hashes, first, counts = np.unique(_hash(grams), return_index=True, return_counts=True)
        grams = grams[first]
        contexts, where = np.unique(_hash(grams[:, :-1]), return_inverse=True)
        totals = np.bincount(where, weights=counts, minlength=len(contexts))
        kinds = np.bincount(where, minlength=len(contexts))
        model |= {f"gram{n}": hashes, f"part{n}": (counts - DISCOUNT) / totals[where],
                  f"context{n}": contexts, f"rest{n}": DISCOUNT * kinds / totals}
        grams = grams[:, 1:]
    return model


def _hash(grams: np.ndarray) -> np.ndarray:
    """Hash of each row; rows of no columns all get the same."""
    if grams.shape[1] == 0:
        return np.zeros(len(grams), dtype=np.uint64)
    return ngrams.hashes(grams.reshape(-1), grams.shape[1])[::grams.shape[1]]


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), default)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def bits(model: dict[str, np.ndarray], grams: np.ndarray) -> np.ndarray:
    """Bits that the last character of each n-gram costs after the others."""
    chance = np.full(len(grams), 1 / SYMBOLS)
    for n in range(1, ORDER + 1):
        tail = grams[:, ORDER - n:]
        chance = (_find(model[f"gram{n}"], model[f"part{n}"], _hash(tail), 0.0)
                  + _find(model[f"context{n}"], model[f"rest{n}"], _hash(tail[:, :-1]), 1.0) * chance)
    return -np.log2(chance)


def entropies(models: list[dict[str, np.ndarray]], texts: list[str | None], key: str) -> tuple[np.ndarray, np.ndarray]:
    """Total bits of each text under each model, and the number of n-grams that count.

    Most n-grams recur, so their bits are kept in a table of fixed size under ``key``, the
    name of this set of models."""
    known, costs = _memory.get(key) or (np.zeros(1 << SLOTS, dtype=np.uint64),
                                        np.ones((1 << SLOTS, len(models) + 1), dtype=np.float32))
    _memory.clear()
    _memory[key] = known, costs

    def score(pieces: list[str], inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        letters, use = _grams(pieces, inside)
        at = np.flatnonzero(use)
        hashes = ngrams.hashes(letters, ORDER)[at]
        slots = (hashes >> np.uint64(64 - SLOTS)).astype(np.int64)
        found = costs[slots]
        new = np.flatnonzero(known[slots] != hashes)
        if len(new):
            unique, first, where = np.unique(hashes[new], return_index=True, return_inverse=True)
            grams = np.stack([letters[at[new[first]] + k] for k in range(ORDER)], axis=1)
            fresh = np.stack([*(bits(m, grams) for m in models), np.ones(len(grams))], axis=1)
            found[new] = fresh[where]
            slots = (unique >> np.uint64(64 - SLOTS)).astype(np.int64)
            slots, last = np.unique(slots, return_index=True)
            known[slots], costs[slots] = unique[last], fresh[last]
        return at, found

    total = ngrams.sums_by_row(len(texts), texts, ORDER, score)
    return total[:, :-1], total[:, -1]


class Models:
    """Models of several languages, each with the mean and the highest usual cross-entropy
    of texts in it that the model has not seen."""

    def __init__(self, parts: dict[str, bytes]) -> None:
        self.languages = sorted(parts)
        self.models = [dict(np.load(io.BytesIO(parts[x]))) for x in self.languages]
        self.mean = np.array([m.pop("mean") for m in self.models])
        self.limit = np.array([m.pop("limit") for m in self.models])
        self.key = uuid.uuid4().hex

    def identify(self, texts: list[str | None]) -> pd.DataFrame:
        """Language, score and whether the text is accepted, for each text."""
        lettered = np.array([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)
        if not self.models:
            return pd.DataFrame({"lang": "und", "score": 0.0, "accepted": False}, index=range(len(texts)))
        padded = [_padded(t) if t else t for t in texts]
        total, n = entropies(self.models, padded, self.key)
        mean = (total + SHORT * self.mean) / (n + SHORT)[:, None]
        plain = total / np.maximum(n, 1)[:, None]
        best = plain.argmin(axis=1)
        lead = (plain - plain.min(axis=1, keepdims=True)) * np.minimum(n, SHORT)[:, None]
        score = 1 / np.exp2(-lead).sum(axis=1)
        usual = mean[np.arange(len(texts)), best] <= self.limit[best]
        return pd.DataFrame({"lang": np.where(lettered, np.array(self.languages, dtype=object)[best], "und"),
                             "score": np.where(lettered, score, 0.0), "accepted": lettered & usual})


def _fit_language(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place")
    texts = [_padded(t) for t in rows["text"]]
    checks = texts[::4] if len(texts) >= 8 else []
    trial = fit([t for i, t in enumerate(texts) if i % 4 or not checks])
    total, n = entropies([trial], checks or texts, uuid.uuid4().hex)
    mean = total.sum() / max(n.sum(), 1)
    smooth = (total[:, 0] + SHORT * mean) / (n + SHORT)
    # a few texts under a wrong label must not widen the limit
    usual = np.quantile(smooth, USUAL) - mean
    model = fit(texts) | {"mean": np.array(mean), "limit": np.array(mean + max(1.0, 1.5 * usual))}
    held = io.BytesIO()
    np.savez(held, **model)
    return pd.DataFrame({"language": [key[0]], "model": [held.getvalue()]})


def train(docs: DataFrame, *, per_language: int = 500, most_languages: int = 1000) -> Models:
    """Fit one model for each non-null ``lang`` in docs (``doc_id``, ``text``, ``lang``).

    Each model sees the whole texts of at most ``per_language`` documents, those with the
    smallest hash of their id. More than ``most_languages`` languages are an error."""
    named = docs.filter("lang is not null and text is not null").select("doc_id", F.col("lang").alias("language"))
    sizes = named.groupBy("language").count().limit(most_languages + 1).collect()
    if len(sizes) > most_languages:
        raise ValueError(f"more than {most_languages} languages in column lang")
    # of a large language, only the lowest hashes are ranked: about twice as many as needed
    steps = 1 << 40
    cuts = docs.sparkSession.createDataFrame(
        [(r.language, min(steps, (2 * per_language + 50) * steps // r["count"])) for r in sizes], "language string, cut long")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(steps))
    ranked = (named.join(F.broadcast(cuts), "language").filter(place < F.col("cut")).select("doc_id", "language").distinct()
              .withColumn("hash", place).withColumn("place", F.expr("row_number() over (partition by language order by hash, doc_id)"))
              .filter(F.col("place") <= per_language).drop("hash"))
    rows = (docs.filter("text is not null").select("doc_id", "text", F.col("lang").alias("language"))
            .join(F.broadcast(ranked), ["doc_id", "language"]))
    found = rows.groupBy("language").applyInPandas(_fit_language, "language string, model binary").collect()
    return Models({r.language: bytes(r.model) for r in found})


def identified(models: Models, docs: DataFrame, text: Column) -> Column:
    """Struct of ``lang``, ``score`` and ``accepted`` for a text column.

    ``lang`` is ``und`` for NULL and for texts without letters. ``score`` compares the best
    language with the others. ``accepted`` is false for ``und`` and for texts whose
    cross-entropy is above what text in that language shows."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return shared.value.identify(texts.tolist())

    return identify(text)
