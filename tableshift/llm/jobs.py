"""The operators of this package applied to the tables of an extract folder.

Each job takes (spark, folder), reads whole tables and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift import session
from tableshift.llm import bpe, language, lexical, mixing, pages, quality, shards, simhash, urls, vectors, warc

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``
    and ``blocked``."""
    return urls.judge(_table(spark, folder, "pages"), urls.train(urls.seed_urls(spark)), URL_RULES)


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that the quality filter keeps: ``doc_id``."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality.resample(docs, _table(spark, folder, "labels")).select("doc_id")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id of the group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def code_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode documents into tokens and back: ``doc_id``, ``n_tokens``, ``ids_sha256`` and
    ``decoded_sha256``. ``vocabulary`` is a rank file, by default the multilingual one in the
    folder TOKENIZER_DIR."""
    ranks = bpe.read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    coded = bpe.encoded(_table(spark, folder, "documents"), ranks)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and
    ``accepted``. A third of the documents, chosen by their id, is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    models = language.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identified(models, docs, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document: ``doc_id``, ``size``, ``source_size``,
    ``target``, ``taken`` and ``copies``."""
    found = mixing.mix(_table(spark, folder, "documents"), weights=SOURCE_WEIGHTS)
    return found.select("doc_id", "size", "source_size", "target", "taken", "copies")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages into WARC archives and read them back: ``page_id``, ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``."""
    archives = warc.write(_table(spark, folder, "pages"), warc.archive_folder(spark))
    return warc.read(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors: ``query_id``, ``rank``,
    ``vec_id`` and ``score``."""
    rows = _table(spark, folder, "embeddings")
    return vectors.nearest(rows, rows.filter("vec_id % 50 = 0"))


def group_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of vectors: ``vec_id``, ``n_links``, ``component_id`` and ``kept``,
    true for the vector that stands for its group."""
    found = vectors.near_duplicates(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``."""
    found = pages.extracted(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def shard_documents(spark: SparkSession, folder: str, shard_count: int = 24) -> DataFrame:
    """Write all documents into shards and read them back: ``doc_id``, ``size`` (UTF-8 bytes and 8
    for the id), ``text_crc32``, ``law`` (what decides the shard), ``shard``, ``slot`` in it, and
    ``grown_shard``, the document's shard if there were one more."""
    rows = shards.assigned(_table(spark, folder, "documents").select("doc_id", "text"), ["doc_id"],
                           [1.0] * shard_count, grown="grown_shard")
    out = session.scratch_dir(spark, "shards")
    shards.write(rows, out)
    text = F.coalesce("text", F.lit(""))
    return shards.read(spark, out, rows.schema).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best: ``item_id``, ``rank``, ``doc_id`` and
    ``score``."""
    return lexical.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
