"""Prepare a corpus for training: drop toxic, near-duplicate and contaminated documents, then mix and shard the rest.

``run(spark, folder)`` applies STAGES in turn to ``documents`` of the folder.
Each stage's output is written as a Parquet table and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, mixing, sharding, simhash, toxicity
from starmart.llm.queries import MAX_BITS, SHARDS, SHINGLE_WORDS, TOXIC_FROM
from starmart.llm.storage import stored

TOXICITY = "__toxicity"


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold, by a model fitted on the labelled ones among them."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels)
    return model.score(docs, docs.columns, TOXICITY).filter(F.col(TOXICITY) < TOXIC_FROM).drop(TOXICITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, that of the smallest id."""
    return simhash.keep_one_per_group(docs, SHINGLE_WORDS, MAX_BITS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, laid down in an order that holds every source by its share of the bytes throughout."""
    mix = mixing.mix_sources(docs, mixing.tempered_weights(docs, 1.0), block_bytes=1 << 16)
    return (mix.repartitionByRange("mix_slot", "mix_offset").sortWithinPartitions("mix_slot", "mix_offset")
            .select(*docs.columns))


def shard_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard and slot; shards follow the order of the files, so each holds the whole mix."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    order = F.shiftleft(part, 40) + F.col("_metadata.row_index")
    return sharding.shard_documents(docs, SHARDS, key=order)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", shard_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared corpus: the columns of ``documents``, ``shard`` and ``slot``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
