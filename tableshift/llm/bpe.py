"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are split into pieces by a pattern; pieces seen before are looked up, new ones are
encoded together. New pieces of similar length form the rows of a padded matrix of token
ids. In each round, every row merges its leftmost pair of lowest rank, until no row has a
pair that the vocabulary knows; finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterable

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits text for the vocabularies that byte-level tokenizers publish as rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONGEST_ROW = 256           # bytes of the longest piece that is encoded in a matrix
REMEMBERED = 400_000        # pieces that a worker remembers
TEXT_AT_ONCE = 1 << 21      # characters split before their new pieces are encoded

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint32(0xFFFFFFFF)


class Vocabulary:
    """Tokens by rank, and which pairs of tokens merge into which."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.pattern = regex.compile(PATTERN)
        self.size = max(ranks.values()) + 1
        self.bytes = [b""] * self.size
        for token, rank in ranks.items():
            self.bytes[rank] = token
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.uint32)
        pairs = {(ranks[t[:k]], ranks[t[k:]]): r for t, r in ranks.items() for k in range(1, len(t))
                 if t[:k] in ranks and t[k:] in ranks}
        keys = np.array([a * self.size + b for a, b in pairs], dtype=np.uint64)
        self._build(keys, np.array(list(pairs.values()), dtype=np.uint32))
        self.known: dict[str, bytes] = {}

    def _build(self, keys: np.ndarray, merged: np.ndarray) -> None:
        """Hash table of pairs: a pair stands at its slot or at one of the next few."""
        self.shift = np.uint64(64 - max(10, int(4 * len(keys)).bit_length()))
        slots = int(1 << (64 - int(self.shift)))
        self.keys = np.full(slots + 64, np.iinfo(np.uint64).max, dtype=np.uint64)
        self.merged = np.full(slots + 64, _NONE, dtype=np.uint32)
        left, self.steps = np.arange(len(keys)), 0
        home = ((keys * _MULTIPLIER) >> self.shift).astype(np.int64)
        while len(left):
            at = home[left] + self.steps
            free = self.keys[at] == np.iinfo(np.uint64).max
            at, first = np.unique(at[free], return_index=True)
            placed = left[free][first]
            self.keys[at], self.merged[at] = keys[placed], merged[placed]
            left = np.setdiff1d(left, placed)
            self.steps += 1
            if self.steps > 64:
                raise ValueError("too many pairs of tokens share a slot")

    def pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Token that each pair merges into; the largest number if it doesn't merge."""
        keys = a.astype(np.uint64) * np.uint64(self.size) + b
        home = ((keys * _MULTIPLIER) >> self.shift).astype(np.int64)
        out = np.where(self.keys[home] == keys, self.merged[home], _NONE)
        for step in range(1, self.steps):
            open_ = np.flatnonzero((out == _NONE) & (self.keys[home + step - 1] != np.iinfo(np.uint64).max))
            if not len(open_):
                break
            hit = open_[self.keys[home[open_] + step] == keys[open_]]
            out[hit] = self.merged[home[hit] + step]
        return out

    def _encode_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of pieces of similar length, as little-endian 32-bit integers."""
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        ids = self.single[np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8)].reshape(-1, width)
        rank = np.full((len(pieces), width), _NONE, dtype=np.uint32)
        if width > 1:
            rank[:, :-1] = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), -1)
        rank[np.arange(width) >= lengths[:, None] - 1] = _NONE
        out: list[bytes] = [b""] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            at = rank.argmin(axis=1)
            lowest = rank[np.arange(len(rows)), at]
            for k in np.flatnonzero(lowest == _NONE):
                out[rows[k]] = ids[k, :lengths[k]].astype("<u4").tobytes()
            go = lowest != _NONE
            rows, at, lowest, lengths = rows[go], at[go], lowest[go], lengths[go] - 1
            if not len(rows):
                break
            # close the gap that each merge leaves, and drop columns that no row needs
            columns = np.arange(int(lengths.max()))
            take = columns + (columns > at[:, None])
            ids, rank = (np.take_along_axis(x[go], take, axis=1) for x in (ids, rank))
            every = np.arange(len(rows))
            ids[every, at] = lowest
            for begin, real in ((at - 1, at > 0), (at, at < lengths - 1)):
                some = every[real]
                rank[some, begin[real]] = self.pair_ranks(ids[some, begin[real]], ids[some, begin[real] + 1])
            last = at == lengths - 1
            rank[every[last], at[last]] = _NONE
        return out

    def _encode_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, found through a heap of its pairs."""
        ids = self.single[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        get, tokens = self.ranks.get, self.bytes
        ranks = self.pair_ranks(np.array(ids[:-1], dtype=np.uint32), np.array(ids[1:], dtype=np.uint32)).tolist()
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(ranks) if r != int(_NONE)]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(ids):
                    found = get(tokens[ids[left]] + tokens[ids[right]])
                    if found is not None:
                        heapq.heappush(heap, (found, left, ids[left], ids[right]))
        return np.array([x for x in ids if x >= 0], dtype="<u4").tobytes()

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Token ids of each piece, as little-endian 32-bit integers."""
        found: dict[str, bytes] = {}
        sized: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "surrogatepass")
            whole = self.ranks.get(raw)
            if whole is not None:
                found[piece] = whole.to_bytes(4, "little")
            elif len(raw) > LONGEST_ROW:
                found[piece] = self._encode_long(raw)
            else:
                sized.setdefault((len(raw) - 1).bit_length() * 2 + (len(raw) * 4 > 3 << (len(raw) - 1).bit_length()), []).append((piece, raw))
        for bucket in sized.values():
            for k in range(0, len(bucket), 1 << 14):
                part = bucket[k:k + (1 << 14)]
                found.update(zip([p for p, _ in part], self._encode_rows([r for _, r in part]), strict=True))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit integers."""
        out: list[bytes] = []
        held: list[list[str]] = []
        size = 0
        for k, text in enumerate(texts):
            held.append(self.pattern.findall(text))
            size += len(text)
            if size >= TEXT_AT_ONCE or k == len(texts) - 1:
                new = set().union(*held).difference(self.known)
                if len(self.known) + len(new) > REMEMBERED:
                    self.known, new = {}, set().union(*held)
                self.known.update(self.encode_pieces(new))
                out.extend(b"".join(map(self.known.__getitem__, pieces)) for pieces in held)
                held, size = [], 0
        return out

    def decode(self, ids: bytes) -> bytes:
        """Bytes of the tokens with the given ids."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a rank file: on each line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


_vocabularies: dict[str, Vocabulary] = {}


def _vocabulary(name: str, ranks: dict[bytes, int]) -> Vocabulary:
    """The vocabulary with this name, built once in each worker."""
    if name not in _vocabularies:
        _vocabularies.clear()
        _vocabularies[name] = Vocabulary(ranks)
    return _vocabularies[name]


def encoded(docs: DataFrame, ranks: dict[bytes, int], *, check: bool = False) -> DataFrame:
    """Encode and decode the whole text of every row of docs (``doc_id``, ``text``).

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``, the
    bytes that the ids stand for. Special tokens are ordinary text. NULL counts as empty. With
    ``check``, a text whose ids do not decode to it is an error."""
    name = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("ids binary, decoded binary")
    def code(texts: pd.Series) -> pd.DataFrame:
        vocabulary = _vocabulary(name, shared.value)
        plain = [t or "" for t in texts]
        ids = vocabulary.encode(plain)
        decoded = [vocabulary.decode(x) for x in ids]
        if check and any(t.encode("utf-8", "surrogatepass") != d for t, d in zip(plain, decoded, strict=True)):
            raise ValueError("a text does not survive encoding")
        return pd.DataFrame({"ids": ids, "decoded": decoded})

    return docs.select("doc_id", code("text").alias("coded")).select("doc_id", "coded.ids", "coded.decoded")
