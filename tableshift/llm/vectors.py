"""Exact nearest vectors by inner product, and near-duplicate vectors by cosine."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableshift import session
from tableshift.llm.groups import components, smallest_ids, whole_groups

QUERIES_AT_ONCE = 1 << 11    # queries that meet one block of candidates
BLOCK = 1 << 13              # candidates in a block
FIRST_DEPTH = 16             # entries read first from each sorted list

TABLES = 13                  # groups of projections whose cells bring candidates together
PER_TABLE = 10               # projections that two vectors of a cell share
COUNTED = 64                 # projections whose windows are counted for each pair
CELL = 2.0                   # width of a cell; projections of unit vectors have deviation 1
WINDOW = 2.0                 # half width of a collision window, in deviations of the farthest links
LARGEST_CELL = 1 << 12       # vectors compared in one group
ROWS_AT_ONCE = 1 << 8


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))), F.lit(False))


# ---- exact top k ----

def top_k(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query, positions of the k vectors with the highest inner product, ties to the
    smaller id, found by the threshold algorithm.

    Each component has a list of all vectors sorted by it. A query reads all its lists from the
    end that adds most, to the same depth, and scores what it meets. No vector further down can
    score more than the values at this depth would together; once that is less than the k-th
    best score, the search ends. All arrays hold whole numbers."""
    by_component = np.argsort(vectors, axis=0, kind="stable").T
    exact = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * max(vectors.shape[1], 1) < 2 ** 53
    scored = vectors.astype(np.float64) if exact else vectors
    for row, query in enumerate(queries):
        rising, falling = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        met = np.zeros(len(vectors), dtype=bool)
        best, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        depth = FIRST_DEPTH
        while True:
            before = met.copy()
            if depth >= len(vectors) or not len(rising) + len(falling):
                met[:] = True
                bound = None
            else:
                met[by_component[rising, -depth:]] = True
                met[by_component[falling, :depth]] = True
                bound = int(query[rising] @ vectors[by_component[rising, -depth], rising]
                            + query[falling] @ vectors[by_component[falling, depth - 1], falling])
            new = np.flatnonzero(met & ~before & (ids != own[row]))
            best = np.concatenate((best, new))
            scores = np.concatenate((scores, (scored[new] @ query.astype(scored.dtype)).astype(np.int64)))
            if len(best) > k:
                cut = np.partition(scores, -k)[-k]
                near = scores >= cut
                best, scores = best[near], scores[near]
                order = np.lexsort((ids[best], -scores))[:k]
                best, scores = best[order], scores[order]
            if bound is None or met.all() or (len(best) == k and bound < scores.min()):
                break
            depth *= 4
        yield row, np.stack([ids[best], scores])


def nearest(candidates: DataFrame, queries: DataFrame, *, k: int = 5, scale: int = 256) -> DataFrame:
    """The k vectors with the highest inner product for each query, over all candidates.

    Both have ``vec_id`` and ``embedding``; components count as floor(scale * x). Unusable
    vectors take no part, a query never finds its own vec_id, and only vectors of equal length
    are compared. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores go to the smaller vec_id. Blocks of queries meet blocks of candidates, each pair in
    a task of its own; only k rows per query leave it."""
    def blocks(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = rows.filter(usable(F.col("embedding"))).select("vec_id", "embedding", F.size("embedding").alias("length"))
        return rows, max(1, ceil(rows.count() / size))

    (left, n_left), (right, n_right) = blocks(queries.dropDuplicates(["vec_id"]), QUERIES_AT_ONCE), blocks(candidates, BLOCK)

    def dealt(rows: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))))

    def search(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((3, 0), dtype=np.int64)]
        if len(some) and len(block):
            whole = [np.floor(np.stack(x["embedding"].to_list()).astype(np.float64) * scale).astype(np.int64) for x in (block, some)]
            own = some["vec_id"].to_numpy()
            for row, pairs in top_k(whole[0], block["vec_id"].to_numpy(), whole[1], own, k):
                found.append(np.vstack([np.full(pairs.shape[1], own[row]), pairs]))
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["query_id", "vec_id", "score"])

    keys = ["length", "query_block", "block"]
    pairs = (dealt(left, "query_block", n_left, "block", n_right).groupBy(keys)
             .cogroup(dealt(right, "block", n_right, "query_block", n_left).groupBy(keys))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    ranked = pairs.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)"))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


# ---- near duplicates ----

def _directions(length: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(length)
    return random.standard_normal((length, TABLES * PER_TABLE)), random.random(TABLES * PER_TABLE) * CELL


def _unit(vectors: list[np.ndarray]) -> np.ndarray:
    whole = np.stack(vectors).astype(np.float64)
    return whole / np.linalg.norm(whole, axis=1, keepdims=True)


def _cells(projected: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """For each vector and table, a number for the cell that its projections fall into."""
    steps = np.floor((projected + shift) / CELL).astype(np.int64).reshape(len(projected), TABLES, PER_TABLE)
    return (steps + 16 << np.arange(PER_TABLE) * 5).sum(axis=2)


def fewest_collisions(n: int, misses: float = 1e-4) -> int:
    """Windows out of n in which all but a share ``misses`` of the farthest links collide."""
    from statistics import NormalDist

    chance = 2 * NormalDist().cdf(WINDOW) - 1
    return int(n * chance + NormalDist().inv_cdf(misses) * sqrt(n * chance * (1 - chance)))


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Point the groups of each pair at the smaller root."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root = root[root]


def linked(units: np.ndarray, projected: np.ndarray, cells: np.ndarray, table: int, weight: np.ndarray, side: np.ndarray | None,
           cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Weight of the links of each vector of a cell, and the first vector of its group.

    A pair is verified only if its projections collide in enough windows. A pair that shares
    the cell of an earlier table is left to that one. ``side`` tells two parts of a large cell
    apart; then only pairs across them count."""
    window, least = WINDOW * sqrt(2 - 2 * cosine), fewest_collisions(projected.shape[1])
    links, root = np.zeros(len(units), dtype=np.int64), np.arange(len(units))
    for begin in range(0, len(units), ROWS_AT_ONCE):
        some = slice(begin, begin + ROWS_AT_ONCE)
        hits = np.zeros((len(units[some]), len(units) - begin), dtype=np.uint8)
        for line in projected.T:
            hits += np.abs(line[some, None] - line[None, begin:]) <= window
        a, b = np.nonzero(hits >= least)
        a, b = a[a < b] + begin, b[a < b] + begin
        if side is not None:
            a, b = a[side[a] != side[b]], b[side[a] != side[b]]
        new = ~(cells[a, :table] == cells[b, :table]).any(axis=1)
        a, b = a[new], b[new]
        near = np.einsum("ij,ij->i", units[a], units[b]) >= cosine
        a, b = a[near], b[near]
        np.add.at(links, a, weight[b])
        np.add.at(links, b, weight[a])
        root = _unite(root, a, b)
    return links, root


def near_duplicates(vectors: DataFrame, *, cosine: float = 0.98) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``cosine``.

    vectors has ``vec_id``, ``embedding`` and ``label``. Returns for each row ``vec_id``,
    ``n_links`` (others linked directly) and ``component_id`` (smallest vec_id that links
    reach). Rows without a label, and unusable or zero vectors, link with nothing. Rows without a
    vec_id count as others, but lend their group no id; vectors that share one do not join their groups.

    Equal vectors are compared once. Vectors meet in the cells of several tables, each made of
    a few one-dimensional projections; pairs that collide in enough windows of all projections
    are verified. A pair at the limit is missed by all tables with a chance of about 0.0006, nearer
    pairs more rarely. Cells that hold many vectors are compared in parts."""
    taking_part = F.col("label").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    # written once with the table, the ids of the classes stay as they are
    classes = session.stored(vectors.filter(taking_part).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("n")).withColumn("id", F.monotonically_increasing_id()), "vectors")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["embedding"].map(len)):
                directions, shift = _directions(length)
                cells = _cells(_unit(part["embedding"].to_list()) @ directions, shift)
                yield pd.DataFrame({"label": part["label"].repeat(TABLES), "length": length, "id": part["id"].repeat(TABLES),
                                    "place": np.tile(np.arange(TABLES), len(part)), "cell": cells.ravel()})

    places = session.stored(classes.select("label", "embedding", "id").mapInPandas(
        place, classes.select("label", F.lit(0).alias("length"), "id", F.lit(0).alias("place"), F.lit(0).cast("long").alias("cell")).schema), "cells")
    key = ["label", "length", "place", "cell"]
    sizes = places.groupBy(key).count().filter("count > 1").withColumn("parts", F.ceil(F.col("count") / LARGEST_CELL)).drop("count")
    part, other = F.pmod(F.xxhash64("id"), F.col("parts")), F.col("other")
    rows = (places.join(sizes, key).withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select(*key, "id", "part", F.least("part", other).alias("low"), F.greatest("part", other).alias("high"))
            .join(classes.select("id", "n", "embedding"), "id"))
    group = [*key, "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, group):
            keys = frame[group].to_numpy()
            begins = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
            ids, weight, sides = frame["id"].to_numpy(), frame["n"].to_numpy(), frame["part"].to_numpy()
            out = []
            for a, b in zip(begins, [*begins[1:], len(frame)], strict=True):
                _, length, table, _, low, high = keys[a]
                directions, shift = _directions(int(length))
                units = _unit(frame["embedding"].iloc[a:b].to_list())
                projected = units @ directions
                links, root = linked(units, projected[:, :COUNTED], _cells(projected, shift), int(table), weight[a:b],
                                     None if low == high else sides[a:b], cosine)
                hit = np.flatnonzero(links)
                out.append(np.stack([ids[a:b][hit], ids[a:b][root[hit]], links[hit]]))
            yield pd.DataFrame(np.concatenate(out, axis=1).T, columns=["id", "root", "links"])

    found = session.stored(rows.repartition(*group).sortWithinPartitions(*group, "id")
                           .mapInPandas(compare, "id long, root long, links long"), "links")
    named = smallest_ids(components(found.select("id", "root")), classes.select(F.col("id").alias("node"), F.col("vec_id").alias("id")))
    linked_classes = (classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                      .join(named, F.col("id") == F.col("node"), "left")
                      .select(F.col("label").alias("of_label"), F.col("embedding").alias("of_vector"),
                              (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("smallest", "vec_id").alias("component")))
    rows = vectors.select("vec_id", "label", "embedding").join(
        linked_classes, (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_vector")), "left")
    return rows.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
