"""The audit of vector searches in a graph through which some partners cannot be reached."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import embedding_dedup, hnsw


@pytest.mark.parametrize("crowd", [0, 5])
def test_partners_are_found_beside_a_large_group_and_when_few(crowd):
    rng = np.random.default_rng(4)
    near = lambda v: v + rng.normal(size=v.shape) * 0.02
    group = near(np.repeat(rng.normal(size=(1, 32)), 400, axis=0))
    first = rng.normal(size=(400, 32))
    vectors = embedding_dedup.unit_vectors(np.concatenate([group, first, near(first)])).astype(np.float32)
    layers = hnsw.build(vectors)
    layers[-1][layers[-1] >= 800] = -1  # no link leads to the last third
    alone = embedding_dedup.unit_vectors(rng.normal(size=(300, 32))).astype(np.float32)
    queries = np.concatenate([vectors[:crowd], alone, vectors[405:425]])
    query, node = embedding_dedup.partners(vectors, layers, queries, 0.95)
    assert set(zip(query, node)) == set(zip(*np.nonzero(queries @ vectors.T >= 0.95)))


def test_graphs_find_the_links_of_thousands_of_vectors(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(4_000, 24))
    vectors = np.concatenate([base, base[:900] + rng.normal(size=(900, 24)) * rng.uniform(0, 0.4, size=(900, 1))])
    unit = embedding_dedup.unit_vectors(vectors)
    expected = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert expected.sum() > 1_000
    found = np.zeros(len(vectors), dtype=int)
    layers = hnsw.build(unit[:2_400].astype(np.float32))
    assert len(layers) > 1
    entry = hnsw.descend(unit[:2_400].astype(np.float32), layers[:-1], unit.astype(np.float32))
    _, sims = hnsw.search_layer(unit[:2_400].astype(np.float32), layers[-1], unit.astype(np.float32), entry, embedding_dedup.BEAM)
    assert (sims >= 0.95).sum() >= 0.95 * (unit @ unit[:2_400].T >= 0.95).sum()  # without any comparison of all
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    for r in embedding_dedup.near_vectors(table).filter(F.col("n_links") > 0).collect():
        found[r["vec_id"]] = r["n_links"]
    assert (found <= expected).all() and found.sum() >= 0.99 * expected.sum()


def test_a_wide_beam_takes_no_more_memory_than_the_vectors_compared_at_once():
    rng = np.random.default_rng(2)
    vectors = embedding_dedup.unit_vectors(rng.normal(size=(6_000, 128))).astype(np.float32)
    layers = hnsw.build(vectors)
    tracemalloc.start()
    hnsw.search_layer(vectors, layers[-1], vectors[:512], np.zeros(512, dtype=np.int64), 1_024)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300e6
