"""Everything below some nodes of a hierarchy, in few rounds however deep it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift import session
from tableshift.operators.skew import join_keys


def _below(parents: DataFrame, roots: DataFrame) -> DataFrame:
    """Nodes with a root among their ancestors, where each ``node`` has one ``parent``.

    Each node looks ahead along its ancestors and knows whether a root is among those it has passed. In
    a round it takes over what the node at the end of its view sees, which doubles the view, so a
    chain of n nodes takes about log2(n) rounds. Below a root there is a node at every distance. So once a
    round finds nothing new, nothing is left to find, in circles too."""
    hit = roots.select(F.col("node").alias("ahead")).distinct().withColumn("below", F.lit(True))
    state = join_keys(parents.select("node", F.col("parent").alias("ahead")), hit, ["ahead"], "left").select(
        "node", "ahead", F.coalesce("below", F.lit(False)).alias("below"))
    found = -1
    while True:
        state = session.stored(state, "ancestors")
        before, found = found, state.filter("below").count()
        if found == before or not found:
            return state.filter("below").select("node")
        done = F.col("below") | F.col("ahead").isNull()
        views = state.select(F.col("node").alias("ahead"), F.col("ahead").alias("next"), F.col("below").alias("passed"))
        further = join_keys(state.filter(~done).select("node", "ahead"), views, ["ahead"], "left").select(
            "node", F.col("next").alias("ahead"), F.coalesce("passed", F.lit(False)).alias("below"))
        state = state.filter(done).unionByName(further)


def descendants(links: DataFrame, roots: DataFrame) -> DataFrame:
    """``roots`` (``node``) and all nodes below them by ``links`` (``node``, ``parent``), once each.

    A node may have several parents, and is below a root if one of them is. Such nodes are few in a
    hierarchy; they are looked up after the others, which repeats only where one is found."""
    links = session.stored(links.dropna().filter("node != parent").distinct(), "links")
    counted = session.stored(links.groupBy("node").agg(F.min("parent").alias("parent"), F.count("*").alias("n")), "parents")
    single = counted.filter("n = 1").drop("n")
    several = session.stored(join_keys(links, counted.filter("n > 1").select("node"), ["node"], "left_semi"), "several-parents")
    new = session.stored(roots.select("node").dropna().distinct(), "below")
    out = new
    while not new.isEmpty():
        below = session.stored(new.union(_below(single, new)).distinct(), "below")
        out = session.stored(out.union(below).distinct(), "below")
        new = session.stored(several.join(below.select(F.col("node").alias("parent")), "parent", "left_semi")
                             .select("node").distinct().join(out, "node", "left_anti"), "below")
    return out
