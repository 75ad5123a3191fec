"""Ranked search against scores worked out for every document, on made-up texts with odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from starmart.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def ranking(docs: list[tuple], query: str | None, best: int) -> list[tuple[int, int, int]]:
    """Rank, id and score of the best documents, by the definition."""
    terms = {doc_id: Counter(words(text)) for doc_id, text in docs}
    count = sum(bool(t) for t in terms.values())
    total = sum(sum(t.values()) for t in terms.values())
    scores = []
    for doc_id, held in terms.items():
        if held:
            m = 100 - 25 + 25 * sum(held.values()) * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * sum(w in t for t in terms.values()) + 1)))
                        * (1000000000 * held[w] // (1000 * held[w] + 12 * m)) for w in words(query) if w in held)
            scores.append((-score, doc_id))
    return [(k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:best]) if score]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    rng = random.Random(4)
    vocabulary = [f"{w}{k}" for k in range(60) for w in ("word", "Über", "naïve", "日本")]
    rows = [" ".join(rng.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=rng.randrange(1, 200))) for _ in range(300)]
    rows += [rows[7]] * 40 + [None, "", "...!", "word0 " * 900, " ".join(vocabulary) * 3, "WORD0-word1_word2\x7fword3"]
    return list(enumerate(rows))


@pytest.mark.parametrize("lot_words", [5, 10_000])
def test_ranking_matches_its_definition(spark, texts, monkeypatch, lot_words):
    monkeypatch.setattr(lexical_search, "LOT_WORDS", lot_words)
    rng = random.Random(8)
    queries = [(k, texts[rng.randrange(300)][1][:120]) for k in range(5)]
    queries += [(6, None), (7, "?"), (8, "nowhere to be found"), (9, texts[7][1]), (9, texts[7][1]), (None, "word0 word0 naïve3")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'made up' AS query").repartition(4)
    found: dict = {}
    for r in lexical_search.search(docs, spark.createDataFrame(queries, "item_id long, text string"), 20).collect():
        found.setdefault(r["item_id"], []).append((r["rank"], r["doc_id"], r["score"]))
    expected = {k: ranking(texts, q, 20) for k, q in queries}
    assert {k: sorted(v) for k, v in found.items()} == {k: v for k, v in expected.items() if v}


def test_no_score_exceeds_its_bound_and_few_bounds_reach_the_best(texts):
    batch = pa.record_batch({"doc_id": [k for k, _ in texts], "text": [t for _, t in texts]})
    blocks = list(lexical_search._index(iter([batch])))
    held = {k: Counter(lexical_search.words_of(t)) for k, t in texts if words(t)}
    asked = [Counter(lexical_search.words_of(q)) for q in ("naïve59 Über58 word0", "日本40 " * 3)]
    weights = {w: 1 + 1000 // sum(w in t for t in held.values()) for q in asked for w in q}
    lot = lexical_search.Lot([0, 1], asked, weights, len(held), sum(sum(t.values()) for t in held.values()), 20)
    seen = []
    for ids, _, bounds in lexical_search._blocks(lot, iter(blocks)):
        for place, doc_id in enumerate(ids.tolist()):
            exact = [lot.score(held[doc_id], sum(held[doc_id].values()), q) for q in (0, 1)]
            assert exact[0] <= bounds[0, place] and exact[1] <= bounds[1, place]
            seen.append((doc_id, exact[1], bounds[1, place]))
    assert sorted(doc_id for doc_id, *_ in seen) == sorted(held)
    bar = sorted(exact for _, exact, _ in seen)[-5]
    assert bar > 0 and sum(bound >= bar for *_, bound in seen) < len(seen) / 4


def test_nothing_comes_of_empty_tables(spark, texts):
    some = spark.createDataFrame(texts[:5], "doc_id long, text string")
    none, queries = some.limit(0), some.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(none, queries).collect() == []
    assert lexical_search.search(some, queries.limit(0)).collect() == []
