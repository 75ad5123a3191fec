"""Keys under which windows of words meet when repeated passages are searched."""

from __future__ import annotations

import random

import numpy as np

from starmart.llm import substring_dedup


def test_no_frequent_word_gathers_windows():
    rng = random.Random(2)
    words = [w for _ in range(9_000) for w in (b"the", *(b"w%d" % rng.randrange(10**9) for _ in range(rng.randrange(1, 7))))]
    names = substring_dedup.name_words(words)
    rows = list(substring_dedup.occurrences([1], [names], 13))
    keys = np.concatenate([r.column("key").to_numpy() for r in rows]).view(np.uint64)
    windows = np.concatenate([substring_dedup.unpacked(r.column("place").to_numpy())[1] for r in rows])
    assert not set(keys.tolist()) & set(names.tolist())
    assert np.bincount(np.unique(keys, return_inverse=True)[1], weights=windows).max() < 100


def test_windows_travel_only_under_symbols_that_documents_share(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage = prose(60)
    rows = [(k, prose(300)) for k in range(200)] + [(300, prose(50) + " " + passage), (301, passage + " " + prose(2_000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    compared = substring_dedup.compared_windows(docs, 13).collect()
    assert {r["doc_id"] for r in compared} == {300, 301}
    assert 48 <= sum(substring_dedup.unpacked(r["place"])[1] for r in compared if r["doc_id"] == 301) < 80


def test_places_that_no_other_document_shares_are_gone_before_texts_move(spark):
    docs = spark.createDataFrame([(k, " ".join(f"w{k * j}" for j in range(40))) for k in (1, 2)], "doc_id long, text string")
    plan = substring_dedup.compared_windows(docs, 13)._jdf.queryExecution().executedPlan().toString()
    assert "shared-passages" in plan and "Window" not in plan
