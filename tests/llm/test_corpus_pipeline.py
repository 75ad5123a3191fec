"""The corpus pipeline over a whole folder of tables."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_keeps_whole_clean_documents_in_gapless_shards(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder)
    assert rows.columns == [*docs.columns, "shard", "slot"]
    kept = rows.collect()
    assert 0.5 * docs.count() < len(kept) == len({r["doc_id"] for r in kept})
    for shard in {r["shard"] for r in kept}:
        slots = sorted(r["slot"] for r in kept if r["shard"] == shard)
        assert slots == list(range(len(slots)))
