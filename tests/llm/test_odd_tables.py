"""Pipeline stages on empty tables and on tables whose extra columns have the names that operators use inside."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import queries, simhash
from starmart.llm.components import connected_components

INSIDE = ["features", "score", "prediction", "probability", "raw", "f", "label", "draw", "kept", "node", "component", "fingerprint",
          "first_id", "hash", "w", "at", "item_id", "hits", "key", "size", "stretch"]


@pytest.fixture(scope="module")
def odd_docs(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    return docs.select("*", *[F.lit("made up").alias(name) for name in INSIDE])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_extra_columns_and_takes_an_empty_table(spark, data_root, odd_docs, name, stage):
    folder = f"{data_root}/sf0.001"
    found = stage(spark, corpus_pipeline.stored(odd_docs, "odd"), folder)
    assert found.columns[:len(odd_docs.columns)] == odd_docs.columns
    rows = found.collect()
    assert rows and {r[name] for r in rows for name in INSIDE} == {"made up"}
    assert stage(spark, corpus_pipeline.stored(odd_docs.limit(0), "odd"), folder).collect() == []


def test_fingerprint_groups_of_nothing_and_of_one(spark):
    docs = spark.createDataFrame([(7, None)], "doc_id long, text string")
    assert [r["component_id"] for r in simhash.simhash_groups(docs, queries.SHINGLE_WORDS, queries.MAX_BITS).collect()] == [7]
    assert simhash.simhash_groups(docs.limit(0), queries.SHINGLE_WORDS, queries.MAX_BITS).collect() == []


def test_components_with_a_hub_and_a_path(spark):
    links = [(500, k) for k in range(501, 900)] + [(k, k + 1) for k in range(1_000, 1_300)] + [(1_300, 880), (5, 5), (None, 3), (20, 21)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 500 for k in [*range(501, 900), *range(1_000, 1_301)]} | {21: 20}
