"""Character n-grams of many texts at once, as numpy arrays of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

CHUNK = 1 << 20  # characters handled at once; longer texts are cut into overlapping pieces

_MIX = np.uint64(0x9E3779B97F4A7C15)


def segments(texts: Sequence[str | None], overlap: int, size: int = CHUNK) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Cut texts into groups of at most about ``size`` characters.

    Yields the row of each piece and the pieces. A text longer than ``size`` gives several
    pieces, each repeating the last ``overlap`` characters of the one before, so that every
    run of ``overlap + 1`` characters lies in exactly one piece. NULL counts as empty."""
    rows, found, held = [], [], 0
    for row, text in enumerate(texts):
        text = text or ""
        for start in range(0, max(len(text) - overlap, 1), size):
            piece = text[start:start + size + overlap]
            if held and held + len(piece) > size:
                yield np.array(rows), found
                rows, found, held = [], [], 0
            rows.append(row)
            found.append(piece)
            held += len(piece)
    if rows:
        yield np.array(rows), found


def codes(pieces: list[str]) -> np.ndarray:
    """Code points of the joined pieces."""
    return np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def starts(pieces: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each piece in the joined text, and which positions begin an n-gram that
    stays inside its piece."""
    ends = np.cumsum([len(p) for p in pieces])
    bounds = np.concatenate(([0], ends))
    inside = np.ones(int(bounds[-1]), dtype=bool)
    for back in range(1, n):
        at = ends - back
        inside[at[at >= bounds[:-1]]] = False
    return bounds, inside


def hashes(values: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of the n values from each position on; the last n - 1 positions, which
    have too few, hold no meaningful hash."""
    out = np.zeros(len(values), dtype=np.uint64)
    wide = values.astype(np.uint64) + np.uint64(1)
    for k in range(n):
        out[:len(values) - k] = (out[:len(values) - k] + wide[k:]) * _MIX
        out ^= out >> np.uint64(29)
    return out


def sums_by_row(n_rows: int, texts: Sequence[str | None], n: int,
                score: Callable[[list[str], np.ndarray], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Sum scores over the n-grams of each text.

    ``score(pieces, inside)`` gives the positions of the n-grams that count, in rising order,
    and a row of values for each."""
    total = None
    for rows, pieces in segments(texts, n - 1):
        bounds, inside = starts(pieces, n)
        at, values = score(pieces, inside)
        if total is None:
            total = np.zeros((n_rows, values.shape[1]))
        edges = np.searchsorted(at, bounds)
        filled = np.flatnonzero(edges[1:] > edges[:-1])
        if len(filled):
            np.add.at(total, rows[filled], np.add.reduceat(values, edges[filled], axis=0, dtype=np.float64))
    return total if total is not None else np.zeros((n_rows, 1))
