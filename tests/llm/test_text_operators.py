"""Operators on document text, on small rows made up for the tests."""

import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tableshift.llm import bpe, groups, language, mixing, quality, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

#: Made up: plain sentences of two languages, and shouted junk.
ENGLISH = ["the old house stands near the river and the bridge", "she reads the letter while they wait for the train",
           "all of the children were playing in the garden that morning", "this is what the teacher said about the weather"]
GERMAN = ["das alte haus steht nahe am fluss und der kirche", "sie liest den brief und wartet auf den naechsten zug",
          "alle kinder spielten an diesem morgen in dem garten", "der lehrer sagte etwas ueber das schoene wetter"]


def corpus(spark, n=60):
    rows = []
    for i in range(n):
        words = (ENGLISH if i % 3 else GERMAN)[i % 4] + f" nummer {i} " + (ENGLISH if i % 3 else GERMAN)[(i + 1) % 4]
        junk = i % 10 == 9
        rows.append((i, " ".join(w.upper() + "!!" for w in words.split()) if junk else words, "en" if i % 3 else "de", f"s{i % 4}", 1))
    rows += [(1000, None, "en", None, None), (1001, "", None, "s0", 0), (1002, "  \n ", "en", "s1", 4), (1003, "12 34 !?", "de", "s1", 8),
             (1004, rows[0][1], "de", "s2", 1), (None, rows[1][1], "en", "s2", 1), (1005, "é🙂\x00 " * 30_000, None, "s3", 1)]
    return spark.createDataFrame(rows, DOCS)


def clashing(docs):
    """The documents with further columns that have names the operators use themselves."""
    extra = {name: docs["doc_id"].cast("string") for name in ("score", "key", "weight", "copies", "role", "fp", "decided_id")}
    return docs.withColumns(extra)


def test_resampling_keeps_good_text_and_all_columns(spark):
    docs = clashing(corpus(spark, 300))
    labels = spark.createDataFrame([(i, int(i % 10 != 9)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    kept = quality.resample(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert not {i for i in range(300) if i % 10 == 9} & ids
    assert len({i for i in range(300) if i % 10 != 9} - ids) <= 3
    assert ids == {r.doc_id for r in quality.resample(docs.repartition(7), labels).select("doc_id").collect()}


def test_resampling_without_labels_or_rows(spark):
    docs = corpus(spark)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.resample(docs, labels).count() == docs.count()
    assert quality.resample(docs.limit(0), labels).count() == 0


def test_kth_largest_counts_ties(spark):
    values = [0.5, 2.0, 2.0, -1.0, 7.25, 0.5000001, 1e-9, -1e9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [quality.kth_largest(df, "x", k) for k in range(1, 9)] == sorted(values, reverse=True)


def test_languages_of_text_not_seen(spark):
    docs = corpus(spark, 200)
    models = language.train(docs.filter("doc_id % 2 = 0 and doc_id < 1000"))
    assert models.languages == ["de", "en"]
    marked = docs.select("doc_id", docs["lang"].alias("truth"), language.identified(models, docs, docs["text"]).alias("f"))
    found = marked.select("doc_id", "truth", "f.*").collect()
    unseen = [r for r in found if r.doc_id is not None and r.doc_id < 1000 and r.doc_id % 2]
    assert sum(r.lang == r.truth for r in unseen) / len(unseen) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.lang == "und"} == {1000, 1001, 1002, 1003}
    assert not any(r.accepted for r in found if r.lang == "und")


@pytest.mark.parametrize("unknown", ["de", "en", "es", "fr"])
def test_text_in_an_unknown_language_is_rejected(spark, unknown):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")).filter("lang is not null")
    models = language.train(docs.filter(f"lang != '{unknown}' and doc_id % 2 = 0"))
    found = docs.filter("doc_id % 2 = 1").select("lang", language.identified(models, docs, docs["text"]).alias("f")).filter("f.lang != 'und'")
    accepted = found.groupBy((F.col("lang") == unknown).alias("unknown")).agg(F.avg(F.col("f.accepted").cast("int")).alias("share"))
    share = {r.unknown: r.share for r in accepted.collect()}
    assert share[True] <= 0.1 and share[False] >= 0.99


def test_no_language_known(spark):
    docs = corpus(spark)
    models = language.train(docs.limit(0))
    assert {r.f.lang for r in docs.select(language.identified(models, docs, docs["text"]).alias("f")).collect()} == {"und"}


def test_language_model_is_a_distribution():
    model = language.fit([language._padded(t) for t in ENGLISH])
    letters = np.array([0, *range(ord("a"), ord("z") + 1)], dtype=np.uint32)
    grams = np.stack([np.full(len(letters), ord(c), dtype=np.uint32) for c in "the"] + [letters], axis=1)
    total = (2.0 ** -language.bits(model, grams)).sum()
    assert 0.95 < total <= 1.0 + 1e-9


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, near):
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            root[a] = min([root[a], *(root[b] for b in ids if near(a, b))])
    return root


def test_simhash_groups_match_brute_force(spark):
    docs = corpus(spark).filter("doc_id is not null")
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    want = smallest_reachable(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = simhash.near_duplicates(clashing(docs)).collect()
    assert {r.doc_id: (r.fp & (2 ** 64 - 1), r.component_id) for r in found} == {i: (prints[i], want[i]) for i in texts}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_simhash_groups_with_missing_and_repeated_ids(spark, monkeypatch):
    """Fingerprints are given here. 0, 1 and 3 are a chain; so are ``far`` and ``far + 1``, which share id 9 with it."""
    monkeypatch.setattr(simhash, "fingerprint", lambda text, words: text.cast("long"))
    far = 0xFF << 40
    rows = [(5, 1), (None, 0), (9, 3), (9, far), (7, far + 1), (7, 255), (None, -1), (None, -2)]
    docs = spark.createDataFrame([(i, str(fp)) for i, fp in rows], "doc_id long, text string")
    found = {(r.fp, r.component_id) for r in simhash.near_duplicates(docs, distance=1).collect()}
    assert found == {(1, 5), (0, 5), (3, 5), (far, 7), (far + 1, 7), (255, 7), (-1, None), (-2, None)}


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c, d = (" ".join(ENGLISH[k:] + GERMAN[:k]) for k in range(4))
    rows = [(1, a), (1, a), (2, a), (2, b), (None, a), (None, c), (None, c), (3, d), (4, d)]
    docs = clashing(spark.createDataFrame([(i, text, "en", "s", 1) for i, text in rows], DOCS))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, a), (2, b), (None, c), (3, d)], key=str)
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


@pytest.mark.parametrize("distance", [1, 2])
def test_fingerprint_links_are_complete(spark, distance):
    random = np.random.default_rng(distance)
    base = [int(x) for x in random.integers(-2 ** 63, 2 ** 63 - 1, 4)]
    fps = {b ^ int(np.uint64(sum(1 << int(k) for k in set(random.integers(0, 64, n)))).astype(np.int64)) for b in base for n in range(5) for _ in range(25)}
    rows = list(enumerate(sorted(fps)))
    want = {(a, b) for a, x in rows for b, y in rows if a < b and ((x ^ y) & (2 ** 64 - 1)).bit_count() <= distance}
    found = [tuple(sorted(r)) for r in simhash.links(spark.createDataFrame(rows, "id long, fp long"), distance).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(3, 3), (250, 7), (141, 1)] + [(5, 6)] * 3
    found = {r.node: r.component for r in groups.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 230), 250]} | {141: 1, 1: 1, 5: 5, 6: 5}


def test_tokens_match_tiktoken_and_decode(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    other = tiktoken.Encoding("other", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = clashing(corpus(spark)).unionByName(clashing(spark.createDataFrame(
        [(2000, "x" * 5000 + "ab" * 4000 + " \n\n  it's   <|endoftext|> ½٣ 漢字", None, None, 0)], DOCS)))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in bpe.encoded(docs, ranks, check=True).collect():
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == other.encode_ordinary(texts[row.doc_id])
        assert hashlib.sha256(row.decoded).digest() == hashlib.sha256(texts[row.doc_id].encode()).digest()


def test_targets_stop_at_the_limit():
    found = mixing.targets({"b": 100, "a": 10, None: 1000, "c": 0}, [5.0, 2.0, 1.0], 1.5, 2.0)
    assert found["a"] == 20 and found["b"] == 200 and found["c"] == 0
    assert sum(found.values()) == pytest.approx(1.5 * 1110)


def test_mix_reaches_targets_and_agrees_when_rerun(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 16)   # several groups and levels even for few rows
    monkeypatch.setattr(mixing, "FAN_IN", 2)
    docs = corpus(spark, 600)
    found = mixing.mix(docs, weights=[5.0, 2.0, 1.0])
    rows = found.collect()
    assert len(rows) == docs.count()
    taken = {}
    for r in rows:
        taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
        assert r.taken == r["size"] * r.copies <= 2 * r["size"]
    largest = max(r["size"] for r in rows if r.doc_id is None or r.doc_id != 1005)
    assert all(abs(n - target) <= largest for (size, target), n in taken.items() if size < 30_000)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(5), weights=[5.0, 2.0, 1.0]).collect()))


@pytest.mark.parametrize("group", [64, 4096])
def test_short_documents_make_up_for_a_long_one(spark, monkeypatch, group):
    """Whether a source fills one group or many, and whatever the size of the other sources."""
    monkeypatch.setattr(mixing, "GROUP", group)
    sizes = {f"s{k}": [1500 + k] + [1 + i % 7 for i in range(900)] for k in range(6)} | {"large": [3] * 5000}
    rows = [(1000 * k + i, "w " * n, source) for k, (source, found) in enumerate(sizes.items()) for i, n in enumerate(found)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs, weights=[5.0, 2.0, 1.0], share=0.5).groupBy("source_size", "target").agg({"taken": "sum"}).collect()
    assert len(found) == 7
    assert all(abs(r["sum(taken)"] - r.target) <= 7 for r in found)


def test_rounding_keeps_the_sum_and_the_odds():
    size = np.array([5.0, 1.0, 9.0, 2.0, 0.0, 7.0, 3.0])
    sums = np.zeros(len(size))
    for seed in range(3000):
        settled = mixing.settle(np.full(len(size), 0.4), size, np.random.default_rng(seed))
        assert ((settled > 0) & (settled < 1)).sum() <= 1
        assert settled @ size == pytest.approx(0.4 * size.sum())
        sums += settled
    assert np.abs(sums[size > 0] / 3000 - 0.4).max() < 0.04


def test_repeated_rows_of_the_mix(spark):
    docs = clashing(corpus(spark))
    found = mixing.repeat_rows(docs, mixing.mix(docs, weights=[1.0]))
    assert found.columns == docs.columns
    assert {r["count"] for r in found.groupBy("doc_id").count().collect()} <= {1, 2}
    empty = docs.limit(0)
    assert mixing.repeat_rows(empty, mixing.mix(empty, weights=[1.0])).count() == 0
