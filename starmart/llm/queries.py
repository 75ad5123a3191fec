"""Jobs over a folder of corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (decontamination, embedding_dedup, lexical_search, license_scan, line_dedup, mixing, sharding,
                          simhash, substring_dedup, token_alignment, toxicity, url_filter)
from starmart.llm.storage import stored

SHARDS = 40
SHINGLE_WORDS, MAX_BITS = 4, 4
REPEATED_WORDS = 13
BEST = 20  # documents found for each benchmark item
TEMPER = 0.7  # target weights: bytes of each source to this power
TOXIC_FROM = 0.7
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shards_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 40 shards of near-equal bytes, with its size and checksum."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", sharding.document_bytes().alias("size"), F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
        sharding.text_order().alias("order"))
    placed = sharding.shard_documents(docs, SHARDS, key=F.col("order"), size=F.col("size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines cut that an earlier place holds, alone or in runs."""
    docs = line_dedup.dedup_lines(_table(spark, folder, "documents"), short_runs=True)
    return docs.select("doc_id", "n_lines", "n_deleted", "text")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents, with their place and how much of the notice is there."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of near duplicates, their group, and whether it is the one kept."""
    return embedding_dedup.near_vectors(_table(spark, folder, "embeddings"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mix that favours small sources over their share of the corpus."""
    docs = _table(spark, folder, "documents")
    mix = mixing.mix_sources(docs, mixing.tempered_weights(docs, TEMPER))
    return mix.select("doc_id", "source", sharding.document_bytes().alias("size"), "mix_slot", "mix_offset")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the rule that fits its url, and whether it is allowed or blocked."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a third of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").filter(~held_out))
    return model.score(docs, ["doc_id"]).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, also with other names, numbers or units."""
    return decontamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its near-duplicate group."""
    return simhash.simhash_groups(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, those removed because an earlier one holds the passage, and a digest of the rest."""
    return substring_dedup.dedup_substrings(_table(spark, folder, "documents"), REPEATED_WORDS).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens by a byte-level and a piece vocabulary, with how they group and how usual their links are.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``
    on every machine; the environment variable TOKENIZER_DIR names it by default.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_tokens(_table(spark, folder, "documents"), f"{tokenizers}/byte_bpe_50k.json",
                                           f"{tokenizers}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") != "", F.sha2(F.encode("groups", "UTF-8"), 256)).otherwise(F.col("groups"))
    return token_alignment.score_links(stored(aligned.withColumn("groups", digest), "aligned-tokens")).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item, best first."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), BEST)
