"""Benchmark items that are short, full of numbers, or begin their sentences with names. All texts are made up for the test."""

from __future__ import annotations

import pytest

from starmart.llm.decontamination import benchmark_leaks, drop_contaminated

APPLES = "{0} has {1} apples. {2} has {3} apples. {0} gives {2} {4} apples. How many apples does {0} have now?"
ITEMS = {
    1: "What is the capital city of France?",
    2: APPLES.format("Anna", 12, "Ben", 7, 3),
    3: "Solve 12 + 7 - 3 * 4 for 9 and 15, then 8 and 21.",
    4: "Which river flows through the old town before it reaches the northern sea?",
    5: None, 6: "", 7: " ?! ",
}
TEXTS = {
    10: ("He asked: what is the capital city of France? Nobody knew.", {1}),
    11: ("WHAT IS THE CAPITAL CITY OF FRANCE", {1}),
    12: ("What is the capital city of trade in the north?", set()),
    20: (ITEMS[2], {2}),
    21: ("Quiz. " + APPLES.format("Carla", 40, "Dora", 5, 9), {2}),
    22: (ITEMS[2].lower(), {2}),
    23: ("Anna Ben Carla Dora 12 7 3 Anna has Ben gives Carla 4 apples", set()),
    30: ("Homework: " + ITEMS[3], {3}),
    31: ("Solve 13 + 8 - 4 * 5 for 10 and 16, then 9 and 22.", set()),
    40: ("We wondered which river flows through the old town before it reaches the northern sea.", {4}),
    50: (None, set()), 51: ("", set()), 52: ("The weather was fine and nothing else happened on that day in the hills.", set()),
}


@pytest.fixture(scope="module")
def tables(spark):
    docs = [(k, text, "made up") for k, (text, _) in TEXTS.items()] + [(None, ITEMS[1], None), (20, ITEMS[2], None)]
    return (spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
            spark.createDataFrame(list(ITEMS.items()), "item_id long, text string"))


def test_every_item_is_found_and_nothing_else(tables):
    found = {k: set() for k in TEXTS}
    for r in benchmark_leaks(*tables).collect():
        found[r["doc_id"]].add(r["item_id"])
    assert found == {k: items for k, (_, items) in TEXTS.items()}


def test_empty_tables_and_documents_kept(tables):
    docs, items = tables
    assert benchmark_leaks(docs.limit(0), items).count() == 0
    assert benchmark_leaks(docs, items.limit(0)).count() == 0
    kept = drop_contaminated(docs, items)
    assert kept.columns == ["doc_id", "text", "item_id"]
    assert {r["doc_id"] for r in kept.collect()} == {k for k, (_, items) in TEXTS.items() if not items} | {None}
