"""Mix document sources to target shares by repeating or leaving out whole documents.

Every document of a source gets the same expected number of copies. Pivotal rounding turns
the fractions into whole numbers: two documents trade chances, weighed by their sizes, until
one of them is settled, so the words taken from a source stay put while its documents are
decided one after another. Groups of documents are rounded side by side; the one open
document that each leaves is rounded again with those of other groups, up a tree. The last open
document of a source is decided by its chance, and shorter documents make up for the words that
this adds or drops.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableshift import session

WORD = r"[^\x20\x09-\x0D]+"
GROUP = 1 << 12      # documents rounded together, about
FAN_IN = 1 << 12     # groups whose open documents are rounded together


def targets(sizes: dict[str | None, int], weights: list[float], share: float, most: float) -> dict[str | None, float]:
    """Words to take from each source: ``share`` times all words, parted by the weights, which
    repeat over the sources in code point order, NULL last. No source gives over ``most`` times
    its size; what is over goes to the others by weight."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    found: dict[str | None, float] = {}
    left = min(share, most) * sum(sizes.values())
    while len(found) < len(names):
        level = left / sum(weight[s] for s in names if s not in found)
        full = [s for s in names if s not in found and weight[s] * level >= most * sizes[s]]
        if not full:
            return found | {s: weight[s] * level for s in names if s not in found}
        found |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
    return found


def settle(chance: np.ndarray, size: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Round chances to 0 or 1, leaving at most one open. Each keeps its expected value, and
    the sum of chance times size does not change."""
    chance = np.where(size > 0, chance, 0.0)
    while len(open_ := np.flatnonzero((chance > 0) & (chance < 1))) > 1:
        a, b = open_[:-1:2], open_[1::2]
        ratio = size[b] / size[a]
        up_full, up_empty = 1 - chance[a], chance[b] * ratio
        down_empty, down_full = chance[a], (1 - chance[b]) * ratio
        up, down = np.minimum(up_full, up_empty), np.minimum(down_empty, down_full)
        rise = random.random(len(a)) * (up + down) < down
        move = np.where(rise, up, -down)
        first, second = chance[a] + move, chance[b] - move / ratio
        # the value that reached its end is set exactly
        first = np.where(rise & (up_full <= up_empty), 1.0, np.where(~rise & (down_empty <= down_full), 0.0, first))
        second = np.where(rise & (up_full >= up_empty), 0.0, np.where(~rise & (down_empty >= down_full), 1.0, second))
        chance[a], chance[b] = np.clip(first, 0, 1), np.clip(second, 0, 1)
    return chance


def make_up(chance: np.ndarray, size: np.ndarray, missing: float) -> np.ndarray:
    """Add ``missing`` words to what is taken, or drop them if negative: the largest documents
    that fit into the difference change sides."""
    side, away = (0.0, 1.0) if missing > 0 else (1.0, 0.0)
    missing, chance = abs(missing), chance.copy()
    for k in np.argsort(-size, kind="stable"):
        if chance[k] == side and 0 < size[k] <= missing:
            chance[k] = away
            missing -= size[k]
    return chance


def _round(rows: DataFrame, seed: int, level: int) -> DataFrame:
    def settle_group(key: tuple[int, int], group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["place", "doc_id", "size"])
        random = np.random.default_rng([seed, level, key[0], key[1]])
        return group.assign(chance=settle(group["chance"].to_numpy(), group["size"].to_numpy(dtype=float), random))

    return rows.groupBy("source_no", "leaf").applyInPandas(settle_group, rows.schema)


def _made_up(settled: DataFrame, last: DataFrame) -> DataFrame:
    """The settled documents of all first groups, changed to make up for the words that each
    source misses (``source_no``, ``missing``; negative if it has too many).

    The group with the most words in documents that fit goes first. Only if these are too few
    does the next one take part, so few groups are read again."""
    fits = (F.col("size") > 0) & (F.col("size") <= F.abs("missing")) & (F.col("chance") == F.when(F.col("missing") > 0, 0.0).otherwise(1.0))
    room = settled.join(F.broadcast(last), "source_no").filter(fits).groupBy("source_no", "leaf", "missing").agg(F.sum("size").alias("room"))
    before = F.coalesce(F.sum("room").over(Window.partitionBy("source_no").orderBy(F.desc("room"), "leaf")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = session.stored(room.withColumn("left", F.abs("missing") - before).filter("left > 0").select(
        "source_no", "leaf", (F.signum("missing") * F.least("left", "room")).alias("missing")), "missing")

    def change(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["place", "doc_id", "size"])
        chance = make_up(group["chance"].to_numpy(), group["size"].to_numpy(dtype=float), group["missing"].iloc[0])
        return group.assign(chance=chance).drop(columns="missing")

    key = ["source_no", "leaf"]
    changed = settled.join(F.broadcast(parts), key).select(*settled.columns, "missing").groupBy(key).applyInPandas(change, settled.schema)
    return settled.join(F.broadcast(parts), key, "left_anti").select(settled.columns).union(changed)


def mix(docs: DataFrame, *, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 11,
        most_sources: int = 1_000_000) -> DataFrame:
    """How many copies of each row of docs (``doc_id``, ``text``, ``source``) the mix takes.

    Returns ``doc_id``, ``size`` (words of the text; 0 for NULL), ``source_size``, ``target``
    (words to take from the row's source), ``copies`` and ``taken`` (size times copies). What is
    taken from a source comes within a few words of its target if the source has short documents,
    and within its largest document in any case. A document
    gets at most ``most`` copies, rounded up. Reruns on the same rows agree. One row per source
    is gathered on the driver; more than ``most_sources`` are an error."""
    spark = docs.sparkSession
    sized = session.stored(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).limit(most_sources + 1).collect()
    if len(sources) > most_sources:
        raise ValueError(f"more than {most_sources} sources")
    wanted = targets({r.source: r["size"] for r in sources}, weights, share, most)
    plan = spark.createDataFrame(
        [(i, r.source, r["size"], float(wanted[r.source]), -(-r.n // GROUP))
         for i, r in enumerate(sorted(sources, key=lambda r: (r.source is None, r.source or "")))],
        "source_no int, name string, source_size long, target double, leaves long")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")))
            .select("source_no", "doc_id", "size", "source_size", "target", expected.alias("expected"),
                    F.xxhash64("doc_id", F.lit(seed)).alias("place"), "leaves")
            .select("source_no", "doc_id", "size", "source_size", "target", "place",
                    F.floor("expected").cast("int").alias("copies"), (F.col("expected") - F.floor("expected")).alias("chance"),
                    F.expr("pmod(place, leaves)").alias("leaf")))
    still_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    rounded = session.stored(_round(rows, seed, 0), "rounded")
    settled, rows, parts = rounded.filter(~still_open), rounded.filter(still_open), []
    groups, level = max([-(-r.n // GROUP) for r in sources], default=0), 0
    while groups > 1:
        groups, level = -(-groups // FAN_IN), level + 1
        rounded = session.stored(_round(rows.withColumn("leaf", F.floor(F.col("leaf") / FAN_IN)), seed, level), "rounded")
        parts.append(rounded.filter(~still_open))
        rows = rounded.filter(still_open)
    # one open document a source is left
    draw = F.pmod(F.xxhash64("source_no", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    last = session.stored(rows.withColumn("up", F.when(draw < F.col("chance"), 1.0).otherwise(0.0))
                          .withColumn("missing", (F.col("chance") - F.col("up")) * F.col("size")), "last")
    parts.append(last.withColumn("chance", F.col("up")).select(settled.columns))
    copies = (F.col("copies") + F.col("chance")).cast("int")
    out = _made_up(settled, last.select("source_no", "missing"))
    for part in parts:
        out = out.union(part)
    return out.select("doc_id", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def repeat_rows(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """docs with each row as often as ``decided`` (``doc_id``, ``copies``) says; rows that share
    a doc_id all get the largest number among them."""
    ids, n = (free_name(docs, x) for x in ("decided_id", "decided_copies"))
    counts = decided.groupBy(F.col("doc_id").alias(ids)).agg(F.max("copies").alias(n)).filter(F.col(n) > 0)
    rows = docs.join(counts, docs["doc_id"].eqNullSafe(F.col(ids)))
    return rows.select(*(docs[c] for c in docs.columns), F.explode(F.array_repeat(F.lit(0), F.col(n))).alias(n)).drop(n)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until df has no such column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
