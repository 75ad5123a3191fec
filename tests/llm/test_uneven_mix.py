"""Mixes by weights that no short frame of slots can hold exactly."""

from __future__ import annotations

from starmart.llm import mixing


def test_uneven_weights_are_kept_over_thousands_of_blocks(spark):
    weights = {"a": 0.61837, "b": 0.3812451, "c": 0.0003849}
    rows = spark.range(30_000).selectExpr(
        "id AS doc_id", "repeat('x', 84) AS text",
        "CASE WHEN id % 1000 = 0 THEN 'c' WHEN id % 5 < 3 THEN 'a' ELSE 'b' END AS source")
    mix = mixing.mix_sources(rows, weights | {mixing.REST: 1e-9}, block_bytes=100)  # a document fills a block
    order = [r["source"] for r in mix.orderBy("mix_slot", "mix_offset").collect()]
    assert len(order) == 30_000
    seen = dict.fromkeys(weights, 0)
    for n, source in enumerate(order[:28_000], 1):  # as long as a and b last
        seen[source] += 1
        assert all(abs(seen[s] - n * w / sum(weights.values())) < 1.01 for s, w in weights.items())
