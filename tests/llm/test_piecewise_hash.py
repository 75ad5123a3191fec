"""Piecewise hashes: the edit distance against a plain table, and likeness of edited and unrelated made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starmart.llm import piecewise_hash as ph


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeéfghilmnorstu", k=rng.randrange(2, 9))) for _ in range(words))


def test_likeness_of_signatures_is_their_edit_distance():
    rng = random.Random(1)
    some = lambda: ["".join(rng.choices("abc", k=rng.randrange(1, ph.PIECES + 1))) for _ in range(600)]
    left, right = some(), some()
    for a, b, got in zip(left, right, ph.signature_likeness(left, right)):
        k = min(ph.RUN, len(a), len(b))
        shared = any(a[i:i + k] in b for i in range(len(a) - k + 1))
        assert abs(got - (1 - edit_distance(a, b) / max(len(a), len(b)) if shared else 0)) < 1e-9


def test_edited_texts_stay_alike_and_others_do_not():
    rng = random.Random(2)
    for size in (20, 150, 3_000, 60_000):
        text, other = prose(rng, size), prose(rng, size)
        edits = [text[:len(text) // 2] + "an insertion" + text[len(text) // 2:], other[:len(text) // 4] + text, text[len(text) // 4:]]
        prints = [ph.fingerprint(t) for t in [text, *edits, other]]
        near = ph.likeness([prints[0]] * 5, prints)
        assert near[0] == 1 and min(near[1:4]) > 0.5 and near[4] < 0.2


def test_columns_cover_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "a"), (4, "a"), (5, "same " * 5_000), (6, "word"), (None, "word")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", ph.fingerprint_of("text").alias("fingerprint"))
    pairs = docs.select("*", ph.likeness_of("fingerprint", F.lit(ph.fingerprint("a"))).alias("near"),
                        ph.likeness_of("fingerprint", F.lit(None).cast("string")).alias("unknown")).collect()
    prints = [r["fingerprint"] for r in pairs]
    assert None not in prints and prints[0] == prints[1] and prints[2] == prints[3] and prints[5] == prints[6]
    assert [r["near"] for r in pairs] == [0, 0, 1, 1, 0, 0, 0]
    assert {r["unknown"] for r in pairs} == {None}
    assert docs.limit(0).collect() == []
