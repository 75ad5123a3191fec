"""Corpus operators against brute force on small made-up rows, with nulls, ties and repeats among them."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starmart.llm import (decontamination, embedding_dedup, license_scan, line_dedup, mixing, queries, sharding,
                          simhash, substring_dedup, toxicity, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Random texts; some share a passage, some are copies, one has thousands of words, some are odd."""
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choice("Alpha beta gamma delta épsilon zeta eta theta iota kappa".split()) + str(rng.randrange(40))
                               for _ in range(n))
    passage = words(30)
    rows = [words(rng.randrange(1, 120)) for _ in range(60)]
    rows += [words(10) + " " + passage + "\n" + words(15) for _ in range(6)] + [rows[3]] * 4
    rows += [None, "", " \t\n", "same " * 40, "same " * 25, words(6_000), "a b c"]
    return [(k, t, "big" if k % 3 else "small") for k, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(5)


def components(ids: list[int], linked) -> dict[int, int]:
    """Smallest id that each reaches, by following links one by one."""
    found = {}
    for start in sorted(ids):
        todo = [start] if start not in found else []
        while todo:
            at = todo.pop()
            if at not in found:
                found[at] = start
                todo += [other for other in ids if other not in found and linked(at, other)]
    return found


def test_repeated_passages_are_removed_word_by_word(docs, texts):
    first, expected = {}, {}
    for doc_id, text, _ in texts:
        words = WORD.findall(text or "")
        covered = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), doc_id) < doc_id:
                covered |= set(range(k, k + 13))
        expected[doc_id] = (len(words), len(covered), " ".join(w for k, w in enumerate(words) if k not in covered))
    got = {r["doc_id"]: tuple(r)[1:] for r in substring_dedup.dedup_substrings(docs).collect()}
    assert got == expected
    assert sum(n for _, n, _ in got.values()) > 150


def test_fingerprints_and_groups_match_their_definition(docs, texts):
    prints = {}
    for doc_id, text, _ in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.simhash_groups(docs, 4, 4).collect()}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    kept = {r["doc_id"] for r in simhash.keep_one_per_group(docs, 4, 4).collect()}
    assert kept == set(group.values())


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 8))
    rows = [v.tolist() for v in np.concatenate([base, base[:20] + rng.normal(size=(20, 8)) * 0.15, base[:5], base[:3] * 4])]
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] + [1.0] * 7]
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = components(list(range(len(rows))), lambda a, b: near[a, b])
    expected = {k: (int(near[k].sum()) - 1, group[k], group[k] == k) for k in range(len(rows))}
    expected |= {k: (0, k, True) for k in range(len(rows), len(rows) + len(odd))}
    assert {r["vec_id"]: tuple(r)[1:] for r in embedding_dedup.near_vectors(table).collect()} == expected


def test_shards_are_gapless_and_of_near_equal_bytes(docs, texts):
    rows = sharding.shard_documents(docs, 4).collect()
    assert sorted(r["doc_id"] for r in rows) == [k for k, _, _ in texts]
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    sizes = [16 + len((t or "").encode()) for _, t, _ in texts]
    held = [sum(sizes[r["doc_id"]] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(held) - min(held) <= 2 * max(sizes)
    assert sharding.shard_documents(docs.limit(0), 4).count() == 0


def test_later_runs_of_lines_are_deleted(spark):
    run = "one\ntwo\nthree"
    rows = [(1, f"start\n{run}\nend"), (2, f"other\n{run}\nlast"), (3, "one\ntwo"), (4, None), (5, ""), (None, run),
            (6, f"{run}\nx\n{run}")]
    got = {r["doc_id"]: (r["n_lines"], r["n_deleted"], r["text"])
           for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (5, 0, rows[0][1]), 2: (5, 3, "other\nlast"), 3: (2, 0, "one\ntwo"), 4: (0, 0, None),
                   5: (1, 0, ""), None: (3, 0, run), 6: (7, 6, "x")}


def test_a_mix_holds_each_source_near_its_weight(spark):
    rows = [(k, "x" * 84, "a" if k % 10 else "b") for k in range(4_000)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, DOCS), {"a": 3.0, "b": 1.0}, block_bytes=1_000)
    order = [r["source"] for r in mix.orderBy("mix_slot", "mix_offset").collect()]
    assert len(order) == 4_000
    for n in range(100, 1_500, 50):  # as long as both last; ten documents fill a block
        assert abs(order[:n].count("b") - n / 4) <= 11


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'.format
    rows = [(1, "https://Shop.Example.com/en/a?x=1", ""), (2, "http://www.example.com/en/a", ""), (3, "http://a.net/de/1", ""),
            (4, "http://b.org/copy", link("http://a.net/es/1")), (5, "http://a.net/es/1", ""), (6, None, None), (7, "a.com/", ""),
            (8, "http://example.community/en/", "")]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), queries.URL_RULES)
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got.collect()} == {
        1: ("shop.example.com", "/en/a", "example.com/en/", "block"), 2: ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        3: ("a.net", "/de/1", None, "allow"), 4: ("b.org", "/copy", None, "block"), 5: ("a.net", "/es/1", "net/es/", "block"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("example.community", "/en/", None, "allow")}


def test_benchmark_items_are_found_with_other_numbers_and_names(spark):
    ask = "Each morning {} walks {} miles to the old mill and then {} comes home by the river road again".format
    bench = spark.createDataFrame([(7, ask("Anna", 12, "Anna")), (8, None), (9, "too short")], "item_id long, text string")
    rows = [(1, "before it " + ask("Anna", 12, "Anna")), (2, "see here " + ask("Peter", 40, "Peter")),
            (3, "see here " + ask("Peter", 40, "Maria")), (4, "nothing of the kind stands in this text at all my friend"),
            (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    leaks = {r["doc_id"]: r["verbatim"] for r in decontamination.benchmark_leaks(docs, bench, size=18).collect()}
    assert leaks == {1: True, 2: False}


def test_license_notices_are_found_although_words_changed(spark):
    mit = license_scan.NOTICES["MIT"][1]
    rows = [(1, "code\n" + mit), (2, mit.replace("hereby ", "").replace("person", "one")), (3, "no license"), (4, None)]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(1, "MIT"), (2, "MIT")]


def test_toxicity_of_unseen_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic IS NOT NULL")
    rows = queries.toxicity_scores(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    right = sum(r["predicted"] == r["toxic"] for r in rows)
    caught = [r["predicted"] for r in rows if r["toxic"] == 1]
    assert right >= 0.95 * len(rows) and sum(caught) >= 0.7 * len(caught)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_toxicity_without_labels_gives_the_same_score_to_all(spark, docs):
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r["score"] for r in model.score(docs, ["doc_id"]).collect()} == {0.0}


@pytest.mark.parametrize("job", [
    queries.shards_by_size, queries.documents_without_repeated_lines, queries.license_notices, queries.near_duplicate_vectors,
    queries.mixed_sources, queries.page_verdicts, queries.toxicity_scores, queries.benchmark_leaks,
    queries.near_duplicate_documents, queries.documents_without_repeated_passages])
def test_jobs_bear_nulls_and_repeated_rows(spark, data_root, job):
    assert job(spark, f"{data_root}/odd").count() > 0


def test_digests_are_those_of_the_kept_words(spark, data_root):
    row = queries.documents_without_repeated_passages(spark, f"{data_root}/sf0.001").filter("n_removed = 0 AND n_words > 0").first()
    text = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").filter(F.col("doc_id") == row["doc_id"]).first()["text"]
    assert row["kept_sha256"] == hashlib.sha256(" ".join(WORD.findall(text)).encode()).hexdigest()
