"""From raw documents to training tokens, in five stages.

Each stage is a function of (spark, docs, folder) that returns a DataFrame. Its result is
written as Parquet and read again as the next stage's docs. All stages but the last return
the columns of the table documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift import session
from tableshift.llm import bpe, jobs, language, mixing, quality, simhash


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents unlike those labelled good."""
    return quality.resample(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those unlike text in any known language. Without
    one document that names its language, no language is known and all are kept."""
    models = language.train(docs)
    if not models.languages:
        return docs
    return docs.filter(language.identified(models, docs, F.col("text"))["accepted"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id, and among several
    with this id the one with the smallest hash. Rows without an id come last."""
    return simhash.one_of_each(docs, words=3, distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the words."""
    return mixing.repeat_rows(docs, mixing.mix(docs, weights=jobs.SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers, and their number.
    A text that its tokens would not give back stops the job."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))
    return bpe.encoded(docs, ranks, check=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_quality),
    ("language ID", keep_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = session.stored(stage(spark, docs, folder), name.split()[0].lower())
    return docs
