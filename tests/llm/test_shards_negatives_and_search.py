"""Sharding, hard negatives and lexical search against plain Python, on rows made up for the tests."""

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableshift.llm import jobs, lexical, negatives, shards
from tests.compare import data_folder


# ---- shards ----

def test_a_new_shard_only_takes_rows_and_weights_are_kept(spark):
    rows = spark.range(30_000).withColumn("shard", F.lit("old"))
    found = shards.assigned(rows, ["id"], [1.0, 1.0, 2.0], grown="grown", new_weight=4.0).collect()
    again = {r.id: r.shard for r in shards.assigned(rows, ["id"], [1.0, 1.0, 2.0, 4.0]).collect()}
    assert all(r.grown in (r.shard, 3) and again[r.id] == r.grown for r in found)
    sizes, grown = Counter(r.shard for r in found), Counter(r.grown for r in found)
    assert [round(sizes[i] / 30_000, 1) for i in range(3)] == [0.2, 0.2, 0.5] or abs(sizes[2] / 30_000 - 0.5) < 0.02
    assert abs(sizes[0] / 30_000 - 0.25) < 0.02 and abs(grown[3] / 30_000 - 0.5) < 0.02


def test_shards_need_weights_above_zero(spark):
    for weights in ([], [1.0, 0.0]):
        with pytest.raises(ValueError):
            shards.assigned(spark.range(1), ["id"], weights)


def test_records_come_back_from_their_shards_with_gapless_slots(spark, tmp_path):
    rows = [(i % 50 if i % 7 else None, f"é {i}" * (i % 5), i) for i in range(400)] + [(1, "same", 0)] * 200 + [(2, None, 1), (3, "", 2)]
    given = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(5)
    placed = shards.assigned(given, ["doc_id"], [1.0] * 6)
    shards.write(placed, f"file://{tmp_path}/shards")
    found = shards.read(spark, f"file://{tmp_path}/shards", placed.schema).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((i, t) for i, t, _ in rows)
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in found if r.doc_id is None}) == 1


def test_no_records_give_no_shards(spark, tmp_path):
    placed = shards.assigned(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"], [1.0] * 2)
    shards.write(placed, f"file://{tmp_path}/none")
    assert shards.read(spark, f"file://{tmp_path}/none", placed.schema).count() == 0


def test_documents_are_sharded_by_id(spark):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_folder('sf0.001')}/documents.parquet").collect()}
    found = jobs.shard_documents(spark, data_folder("sf0.001")).collect()
    assert {r.doc_id: r.size for r in found} == {i: len(t.encode()) + 8 for i, t in docs.items()}
    assert all(r.grown_shard in (r.shard, 24) and 0 <= r.shard < 24 and r.law == "key" for r in found)


# ---- hard negatives ----

@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 90), (70, 65, 129), (128, 64, 256)])
def test_matrix_product_is_exact(shape):
    m, n, p = shape
    random = np.random.default_rng(m)
    a, b = random.integers(-2 ** 28, 2 ** 28, (m, n)), random.integers(-2 ** 28, 2 ** 28, (n, p))
    want = (a.astype(object) @ b.astype(object)).astype(np.int64)
    assert (negatives.product(a, b) == want).all()


def mined(rows, anchors, k=5):
    """Hard negatives by comparing all pairs. ``rows`` maps ids to labels and whole-number vectors."""
    out = set()
    for a in anchors:
        label, vector = rows[a]
        scores = sorted((-int(v @ vector), i) for i, (_, v) in rows.items() if i != a and len(v) == len(vector))
        for ps, p in [x for x in scores if rows[x[1]][0] == label][:k]:
            inside = [x for x in scores if rows[x[1]][0] != label and 80 * -ps <= 100 * -x[0] <= 100 * -ps][:k]
            out |= {(a, p, rank + 1, n, -ps, -ns) for rank, (ns, n) in enumerate(inside)}
    return out


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    for name, size in (("ANCHORS", 7), ("AT_ONCE", 3), ("BLOCK", 50), ("LEAF", 4)):
        monkeypatch.setattr(negatives, name, size)
    random = np.random.default_rng(5)
    base = random.standard_normal((300, 16)).astype(np.float32)
    base[50:90] = base[20]                       # ties
    base[100:160] = base[40] + random.standard_normal((60, 16)) * 0.1
    rows = [(i, [float(x) for x in v], i % 3) for i, v in enumerate(base)]
    odd = [(400, None, 1), (410, [1.0, None], 1), (420, [float("nan")] * 16, 0), (430, [float("inf")] * 16, 0),
           (440, [1.0] * 16, None), (None, [1.0] * 16, 1), (450, [1.0, 2.0], 0), (460, [1.0, 2.0], 1), (470, [], 1), (480, [1.0, 2.0], 0)]
    given = spark.createDataFrame(rows + rows[:30] * 3 + odd, "vec_id long, embedding array<float>, label int").withColumn("rank", F.lit("x"))
    whole = {i: (label, np.floor(np.array(v, dtype=float) * 256).astype(int)) for i, v, label in rows + [odd[6], odd[7], odd[8], odd[9]]}
    found = negatives.mine(given, given.filter("vec_id % 10 = 0")).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == mined(whole, [i for i in whole if i % 10 == 0])
    assert negatives.mine(given.limit(0), given).count() == negatives.mine(given, given.limit(0)).count() == 0


# ---- lexical search ----

def ranked(documents, items, k=10):
    """Best documents by scoring all of them."""
    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counts = [(i, Counter(terms(t))) for i, t in documents]
    sizes = [sum(c.values()) for _, c in counts]
    filled, length = sum(n > 0 for n in sizes), sum(sizes)
    out = set()
    for item, text in items:
        scores = []
        for (i, c), n in zip(counts, sizes, strict=True):
            score = 0
            for t in set(terms(text)) & set(c):
                w = floor(1000 * log((2 * filled + 2) / (2 * sum(t in x for _, x in counts) + 1)))
                score += w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * (10 + 90 * n * filled // length)))
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("at_once", [4, 1024])
def test_search_matches_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical, "RANGES_AT_ONCE", at_once)
    monkeypatch.setattr(lexical, "DOCUMENTS", 60)
    random = np.random.default_rng(2)
    words = [f"w{i}É" for i in range(80)] + ["A", "b_c", "12", "x-y"]
    documents = [(i, " ".join(random.choice(words, random.integers(1, 60)) if i % 9 else ["a", "A", "É", "é"] * 3)) for i in range(300)]
    documents += [(1000, None), (1001, ""), (1002, "?! --"), (1003, "W1É " * 30_000)]
    items = [(i, " ".join(random.choice(words, 9))) for i in range(12)] + [(50, None), (51, "unknown"), (52, "a a É"), (53, "w1É w2É")]
    docs = spark.createDataFrame(documents, "doc_id long, text string").withColumn("n", F.lit("x")).repartition(3)
    found = lexical.search(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == ranked(documents, items)


def test_search_in_several_passes_and_over_nothing(spark, monkeypatch):
    monkeypatch.setattr(lexical, "WORDS_AT_ONCE", 2)
    documents, items = [(i, f"a{i % 3} b{i % 5}") for i in range(40)], [(i, f"a{i} b{i}") for i in range(5)]
    docs, asked = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in lexical.search(docs, asked).collect()} == ranked(documents, items)
    assert lexical.search(docs.limit(0), asked).count() == lexical.search(docs, asked.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "a"), (None, "a"), (2 ** 60 + 1, "a"), (5, "b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a"), (1, "c"), (None, "b")], "item_id long, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in lexical.search(odd, asked).orderBy("item_id", "rank").collect()] == [
        (None, 1, 5), (1, 1, None), (1, 2, None), (1, 3, 2 ** 60 + 1)]
