"""Block or allow URLs by rules and by a model of their characters.

The model is a logistic regression on hashed character n-grams of host and path, trained
from a small table of labelled URLs. Scoring is one narrow stage without a shuffle.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTHS = (3, 4, 5)      # characters in an n-gram
BUCKETS = 1 << 15

#: Labelled URLs that come with the package; their hosts are invented.
SEED_FILE = Path(__file__).with_name("seed_urls.csv")


def host(url: Column) -> Column:
    """Host with A-Z in lower case: what follows the first ``://``, up to ``/``, ``?``, ``#`` or
    the end. Empty for NULL and for URLs without ``://``."""
    found = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """Path: what follows the host, up to ``?``, ``#`` or the end; empty where the host is unknown."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(text: Column) -> Column:
    """All n-grams of a text. It is cut into characters once for each place in an n-gram, and neighbours
    are joined, so the time grows with the text's length only."""
    characters = F.split(text, "")

    def cut(n: int) -> Column:
        shifted = F.arrays_zip(*[F.slice(characters, i + 1, F.size(characters)).alias(f"c{i}") for i in range(n)])
        return F.array_compact(F.transform(shifted, lambda x: F.concat(*[x[f"c{i}"] for i in range(n)])))    # the last ones lack characters

    return F.concat(*(cut(n) for n in LENGTHS))


def _featured(urls: DataFrame) -> DataFrame:
    """Adds ``grams``: n-grams of the host, and those of the path marked as such. A host's ends
    are marked too. Digits are alike, as their values say nothing about a page."""
    plain = F.regexp_replace("path", "[0-9]+", "0")
    return urls.withColumn("grams", F.concat(
        _grams(F.concat(F.lit("^"), "host", F.lit("$"))), F.transform(_grams(plain), lambda g: F.concat(F.lit("/"), g))))


def seed_urls(spark: SparkSession) -> DataFrame:
    """The labelled URLs that come with the package: ``url`` and ``blocked`` (0 or 1)."""
    lines = SEED_FILE.read_text(encoding="utf-8").splitlines()[1:]
    return spark.createDataFrame([(url, float(blocked)) for blocked, url in (x.split(",", 1) for x in lines)],
                                 "url string, blocked double")


def train(labelled: DataFrame, *, most: int = 10_000) -> PipelineModel:
    """Fit the model on at most ``most`` rows of labelled URLs (``url``, ``blocked``)."""
    rows = (labelled.filter("url is not null and blocked is not null").limit(most).coalesce(1)
            .select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), F.col("blocked").cast("double").alias("blocked")))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True),
        LogisticRegression(featuresCol="features", labelCol="blocked", regParam=0.02, maxIter=60),
    ]).fit(_featured(rows))


def _rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule that fits, or NULL; of equally long ones that with the longer host."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r.index("/"))):
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge(pages: DataFrame, model: PipelineModel, rules: dict[str, str]) -> DataFrame:
    """Judge the URL of every row of pages (``page_id``, ``url``).

    rules maps ``host/path`` to ``allow`` or ``block``. A rule fits its host and all subdomains
    where the URL's path starts with the rule's; the longest that fits decides, else the model.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (NULL if none fits), ``verdict`` and
    ``blocked``, the model's probability. NULL and URLs without ``://`` have an empty host and
    path and are judged like others."""
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    scored = model.transform(_featured(parts)).withColumn("blocked", vector_to_array("probability")[1])
    ruled = scored.withColumn("rule", _rule(rules, F.col("host"), F.col("path")))
    verdict = F.when(F.col("blocked") > 0.5, "block").otherwise("allow")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    return ruled.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "blocked")
