"""Repeats of fewer lines than a window of the line deduplication holds."""

from __future__ import annotations

from starmart.llm import queries


def test_single_lines_and_copies_of_short_documents_are_deleted(spark, tmp_path):
    rows = [(1, "one\n\ntwo\nmore"), (2, "new\n two\n\nlast"), (3, "short"), (4, "short"), (5, "a\nb"), (6, "a\nb"),
            (7, "x\ny\nx"), (8, "p\n\nq"), (9, "p\n\nq"), (10, None), (None, "short")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: (r["n_deleted"], r["text"])
           for r in queries.documents_without_repeated_lines(spark, str(tmp_path)).collect()}
    assert got == {1: (0, rows[0][1]), 2: (1, "new\n\nlast"), 3: (0, "short"), 4: (1, ""), 5: (0, "a\nb"), 6: (2, ""),
                   7: (1, "x\ny"), 8: (0, "p\n\nq"), 9: (3, ""), 10: (0, None), None: (0, "short")}
