"""Connected components of a graph, and whole groups of sorted rows for array code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift import session


def whole_groups(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup batches of rows sorted by ``key`` so that no group is cut in two."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        first, last = batch[key].iloc[0], batch[key].iloc[-1]
        if held and not (held[-1][key].iloc[-1] == last).all():
            # the last group of this batch is new: everything before it is complete
            begins = int(np.flatnonzero((batch[key] != last).any(axis=1))[-1]) + 1 if (first != last).any() else 0
            yield pd.concat([*held, batch.iloc[:begins]], ignore_index=True)
            held = [batch.iloc[begins:]]
        else:
            held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def components(links: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph, named by its smallest node.

    links has two columns of node ids. Returns ``node`` and ``component`` for each node
    that has a link to another. Each round points all neighbours of a node at the smallest
    of them, first the larger neighbours, then the smaller ones; a component of any shape
    becomes a star in about log(size) rounds. Rounds write a table each, so a lost executor
    repeats one round at most."""
    a, b = links.columns
    edges = session.stored(links.filter(F.col(a) != F.col(b))
                           .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        edges = session.stored(small.select("e.*").filter("u != v").distinct(), "links")


def smallest_ids(found: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and the ``smallest`` id in its component, for every node of ``found``, the result of
    ``components``. nodes has the columns ``node`` and ``id``; ids may repeat or be NULL, and a component
    without any gets NULL."""
    smallest = found.join(nodes, "node").groupBy("component").agg(F.min("id").alias("smallest"))
    return found.join(smallest, "component").select("node", "smallest")
