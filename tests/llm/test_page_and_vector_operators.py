"""Operators on web pages and vectors, on small rows made up for the tests."""

import gzip
import hashlib
from statistics import NormalDist
from time import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableshift.llm import pages, urls, vectors, warc
from tests.compare import data_folder

RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def test_urls_are_cut_ruled_and_judged(spark):
    given = {
        1: (None, "", "", None), 2: ("no scheme", "", "", None), 3: ("HTTP://A.Example.NET?x=/en/", "a.example.net", "", None),
        4: ("a://b.example.net/en/x#y", "b.example.net", "/en/x", "example.net/en/"), 5: ("a://net/", "net", "/", "net/"),
        6: ("a://xnet/", "xnet", "/", None), 7: ("a://É.org/fr/a://b", "É.org", "/fr/a://b", "org/fr/"), 8: ("", "", "", None),
    }
    rows = spark.createDataFrame([(i, url, "x") for i, (url, *_) in given.items()], "page_id long, url string, rule string")
    model = urls.train(urls.seed_urls(spark))
    found = {r.page_id: r for r in urls.judge(rows, model, RULES).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in found.items()} == {i: tuple(x[1:]) for i, x in given.items()}
    assert found[4].verdict == found[7].verdict == "allow" and found[5].verdict == "block"
    assert urls.judge(rows.limit(0), model, RULES).count() == 0


def test_urls_of_any_length_are_cut_into_n_grams(spark):
    texts = ["", "ab", "abc", "é😀bcd/é", "x/y" * 40_000]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(urls._grams(F.col("t")).alias("grams")).collect()
    assert [r.grams for r in rows] == [[t[i:i + n] for n in urls.LENGTHS for i in range(len(t) - n + 1)] for t in texts]
    long = spark.createDataFrame([(1, "http://a.example/" + "path-" * 20_000)], "page_id long, url string")
    start = time()
    assert len(urls.judge(long, urls.train(urls.seed_urls(spark)), {}).collect()) == 1 and time() - start < 60


def test_url_model_judges_hosts_it_has_not_seen(spark):
    bad = ["http://casino-spins-bonus.example.com/en/3", "https://cheap-viagra-pills.example.org/buy/4"]
    good = ["http://gardening.example.com/en/3", "https://blog.school.example.org/de/44.html", "https://www.bookshop.example.com/es/4"]
    rows = spark.createDataFrame(list(enumerate(bad + good)), "page_id long, url string")
    found = urls.judge(rows, urls.train(urls.seed_urls(spark)), {}).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block"] * 2 + ["allow"] * 3


@pytest.mark.parametrize("size", [50, 1000, 1 << 25])
def test_archives_give_back_every_record(spark, tmp_path, size):
    same, short = "<p>same payload</p>" * 9, "<p>short</p>"
    html = {i: (same if i % 3 == 0 else short if i % 3 == 1 else f"<p>é {i}</p>" * i) for i in range(5, 60)} | {99: None, 100: "", 101: "x" * 400_000}
    rows = spark.createDataFrame([(i, f"http://a.example/{i} b\n" if i % 2 else None, h, 1) for i, h in html.items()],
                                 "page_id long, url string, html string, digest int").repartition(3)
    archives = warc.write(rows, f"file://{tmp_path}/archives")
    found = warc.read(archives, size=size).collect()
    assert sorted(r.page_id for r in found) == sorted(html)
    for r in found:
        payload = (html[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        again = html[r.page_id] == same and r.page_id != 6
        assert (r.record_type, r.refers_to) == (("revisit", 6) if again else ("response", None))
        assert r.payload == (None if again else payload)
    records = b"".join(gzip.open(a.file.removeprefix("file://")).read() for a in archives.collect())
    assert records.count(b"WARC/1.1\r\n") == len(html)


def test_bytes_that_look_like_a_record_are_passed_over(tmp_path):
    """Gzip magic inside a stored block, and members that hold no record, are not records."""
    record = warc.record("1", "u", b"\x1f\x8b\x08 payload", "d", 11, None)
    file = tmp_path / "a.warc.gz"
    file.write_bytes(b"\x1f\x8b\x08junk" + gzip.compress(b"not a record") + record + record)
    with open(file, "rb") as data:
        assert [warc.parse(x)["payload"] for x in warc.members(data, 0, file.stat().st_size)] == [b"\x1f\x8b\x08 payload"] * 2


def test_no_pages(spark, tmp_path):
    rows = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read(warc.write(rows, f"file://{tmp_path}/none")).count() == 0
    assert pages.extracted(rows).count() == 0


def some_vectors(spark, n=300, length=16):
    """Random vectors, groups of near and exact copies, and unusable rows."""
    random = np.random.default_rng(3)
    base = random.standard_normal((n, length))
    base[100:160] = base[100] + random.standard_normal((60, length)) * 0.08
    base[160:220] = base[5]
    rows = [(i, [float(x) for x in v], i % 2 if i < 290 else None) for i, v in enumerate(base.astype(np.float32))]
    rows += [(1000, None, 1), (1050, [1.0, None], 1), (1100, [float("nan")] * length, 0), (1150, [float("inf")] * length, 0),
             (1200, [0.0] * length, 0), (1250, [1.0, 2.0], 0), (1300, [], 1)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 64)
    monkeypatch.setattr(vectors, "QUERIES_AT_ONCE", 5)
    rows = some_vectors(spark)
    whole = {r.vec_id: np.floor(np.array(r.embedding, dtype=float) * 256).astype(int) for r in rows.collect()
             if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in vectors.nearest(rows, rows.filter("vec_id % 50 = 0")).collect()} == want


@pytest.mark.parametrize("largest", [8, 4096])
def test_vector_groups_match_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(vectors, "LARGEST_CELL", largest)
    rows = some_vectors(spark)
    units = {r.vec_id: (r.label, np.array(r.embedding, dtype=float) / np.linalg.norm(r.embedding)) for r in rows.collect()
             if r.label is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    near = {a: [b for b, (m, v) in units.items() if b != a and m == n and len(u) == len(v) and u @ v >= 0.98] for a, (n, u) in units.items()}
    root = {r.vec_id: r.vec_id for r in rows.collect()}
    for _ in range(20):
        root |= {a: min(root[a], *(root[b] for b in found)) for a, found in near.items() if found}
    found = vectors.near_duplicates(rows).collect()
    assert sum(map(len, near.values())) > 1000
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (len(near.get(i, [])), root[i]) for i in root}


def test_vector_groups_with_missing_and_repeated_ids(spark):
    """Labels 0 and 1 share vec_id 4; one vector of label 1 has a near one without an id."""
    east, north = [1.0, 0.0, 0.0, 0.0], [0.0, 1.0, 0.0, 0.0]
    rows = [(4, east, 0), (6, [1.0, 0.01, 0.0, 0.0], 0), (4, north, 1), (2, [0.01, 1.0, 0.0, 0.0], 1), (8, east, 1), (None, [1.0, 0.0, 0.01, 0.0], 1), (None, north, 2)]
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    want = [(4, 1, 4), (6, 1, 4), (4, 1, 2), (2, 1, 2), (8, 1, 8), (None, 1, 8), (None, 0, None)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_links_at_the_limit_are_seldom_missed():
    """Chance that two unit vectors of cosine 0.98 share a cell of no table."""
    width = vectors.CELL / np.sqrt(2 - 2 * 0.98)    # in deviations of the difference of their projections
    apart = 2 * (1 - NormalDist().cdf(width)) + 2 / (np.sqrt(2 * np.pi) * width) * (1 - np.exp(-width ** 2 / 2))
    assert (1 - (1 - apart) ** vectors.PER_TABLE) ** vectors.TABLES < 0.0007


def test_main_text_of_a_marked_article():
    page = """<!DOCTYPE html><title>T</title><script>var a = "<article>";</script><header><h1>Site</h1></header>
        <div id="cookie-notice">We use cookies</div><article class="post"><header><h1>Head &amp; line</h1></header>
        <p>One <b>two</b><br>three&nbsp;x &lt;3<p class="ad">Buy</p><p>All rights reserved.</p><!-- <p>no</p> -->
        <ul><li>a<li>b</ul><form><p>Name</p></form><section class="comments"><article>me too</article></section></article>
        <aside>side</aside><footer>&copy;</footer><p cl"""
    assert pages.main_text(page, None, set()) == "Head & line\nOne two three x <3\nAll rights reserved.\na\nb"
    assert pages.main_text(None, None, set()) == pages.main_text("", None, set()) == pages.main_text("<nav>x</nav>", None, set()) == ""
    assert pages.main_text("just text &am", None, set()) == "just text &am"


def test_template_is_deduced_where_no_article_is_marked(spark):
    rows = [(i, f"http://a.example/{i}", f"<body><div>Our site</div><div class=x>{f'story {i} ' * 9}<p>same end</p></div><div>All rights</div></body>")
            for i in range(6)] + [(50, "http://b.example/", "<div>Alone</div>"), (51, None, None)]
    found = {r.page_id: r.text for r in pages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i].split("\n")[0] == f"story {i} " * 8 + f"story {i}" and "Our site" not in found[i] and "All rights" not in found[i] for i in range(6))
    assert found[50] == "Alone" and found[51] == ""


def test_notices_that_a_host_repeats_in_its_articles_are_dropped(spark):
    """Made-up pages: a notice without a telling class name in every article, and a line that could
    be part of it."""
    def page(i, story):
        return (f"<body class=page-{i}><article id=post-{i}><h1>Title {i}</h1><div class=zq{i}><p>Read this in our app</p></div>"
                f"<p>{story}</p><p>Tell your friends</p></article></body>")

    rows = [(i, f"http://a.example/{i}", page(i, f"story {i} goes on")) for i in range(6)]
    rows += [(10 + i, f"http://copies.example/{i}", page(1, "one story")) for i in range(6)]     # one page under six addresses
    found = {r.page_id: r.text for r in pages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\nstory {i} goes on\nTell your friends" for i in range(6)} | {
        10 + i: "Title 1\nRead this in our app\none story\nTell your friends" for i in range(6)}


def page_texts(spark, html):
    rows = [(i, f"http://a.example/{i}", h) for i, h in enumerate(html)]
    found = pages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    return [r.text for r in found]


def test_articles_keep_what_they_share(spark):
    """Made-up recipes with equal headings, updates of one story, and names that only look like furniture."""
    recipes = [f"<nav>Home</nav><article><h1>Dish {i}</h1><section><h2>Ingredients</h2><ul><li>{i} eggs<li>salt</ul></section>"
               f"<section><h2>Method</h2><p>Cook {i} minutes.</section></article>" for i in range(6)]
    assert page_texts(spark, recipes) == [f"Dish {i}\nIngredients\n{i} eggs\nsalt\nMethod\nCook {i} minutes." for i in range(6)]
    for wrapped in ("<p>The bridge is closed.</p><p>No one was hurt.</p>", "<div><p>The bridge is closed.</p><p>No one was hurt.</p></div>"):
        updates = [f"<article><h1>Storm</h1><p>Update {i}</p>{wrapped}</article>" for i in range(3)]
        assert page_texts(spark, updates) == [f"Storm\nUpdate {i}\nThe bridge is closed.\nNo one was hurt." for i in range(3)]
    named = [f"<article><section id=search><h2 id=related-work>Related {i}</h2><p class=share-price>Up {i}</p></section></article>" for i in range(4)]
    assert page_texts(spark, named) == [f"Related {i}\nUp {i}" for i in range(4)]
    assert page_texts(spark, [f"<div><section id=search><h1>Search {i}</h1>text</section></div>" for i in range(4)]) == [f"Search {i}\ntext" for i in range(4)]


def test_the_template_finds_articles_without_any_marks(spark):
    """The given pages with every article made a plain div, and no class or id left."""
    given = spark.read.parquet(f"{data_folder('sf0.01')}/pages.parquet")
    plain = given.withColumn("html", F.regexp_replace(F.regexp_replace("html", "<(/?)(article|main)>", "<$1div>"), r' (class|id)="[^"]*"', ""))
    with_marks, without = ({r.page_id: r.text for r in pages.extracted(x).collect()} for x in (given, plain))
    assert sum(with_marks[i] == text for i, text in without.items()) >= 0.95 * len(without)


def test_deeply_nested_pages_take_little_time_and_room():
    page = "<div>" * 20_000 + "deep" + "<p>text" * 3
    assert pages.main_text(page, None, set()) == "deep\ntext\ntext\ntext"


def test_main_text_is_where_the_template_leaves_most_open(spark):
    """Made-up pages whose only articles are short teasers beside the story."""
    rows = [(i, f"http://a.example/{i}", f"<div class=x><p>{f'story {i} ' * 9}</p></div><div class=y><article>More on {i}</article></div>")
            for i in range(4)]
    found = {r.page_id: r.text for r in pages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: (f"story {i} " * 9).strip() for i in range(4)}
