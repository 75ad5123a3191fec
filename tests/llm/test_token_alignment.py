"""Token alignment against a plain merge of the tokens' byte offsets, on made-up texts with odd ones among them."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import token_alignment
from starmart.llm.storage import stored


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def texts() -> list[str | None]:
    rng = random.Random(2)
    parts = ["the", "it's", "Straße", "naïve", "日本語", "😀", "12345", "  ", "\n\n", "<|endoftext|>", "</s>", "<0x41>", "\t", "...",
             "unbelievably", "\r\n", "é", "a\x00b"]
    rows = [" ".join(rng.choice(parts) for _ in range(rng.randrange(1, 60))) for _ in range(80)]
    return rows + [None, "", " ", "holds ▁ itself", "x" * 3_000, "word " * 4_000, rows[0], rows[0]]


def expected(rows, files):
    """Groups and links of each text, found token by token."""
    plain = Tokenizer.from_file(files[0])
    plain.encode_special_tokens = True
    a, b = (token_alignment.load_tokens(f) for f in files)
    found = []
    for text in rows:
        ours = plain.encode(" " + text, add_special_tokens=False).ids if text else []
        theirs = b.encode(text).tolist() if text else []
        if any(b"".join(t.pieces[k] for k in ids) != (" " + (text or "")).encode() for t, ids in ((a, ours), (b, theirs))):
            ours, theirs = [], []
        ends_a = [sum(len(a.pieces[k]) for k in ours[:i + 1]) for i in range(len(ours))] if len(ours) < 500 else None
        if ends_a is None:
            total, ends_a = 0, []
            for k in ours:
                total += len(a.pieces[k])
                ends_a.append(total)
        at, total, groups, links, i, inside = {e: k for k, e in enumerate(ends_a)}, 0, [], [], 0, []
        for k in theirs:
            total += len(b.pieces[k])
            inside.append(str(k))
            if total in at:
                groups.append(",".join(map(str, ours[i:at[total] + 1])) + "|" + ",".join(inside))
                links.append((ours[at[total]], k))
                i, inside = at[total] + 1, []
        found.append((len(ours), len(theirs), ";".join(groups), links))
    return found


@pytest.mark.parametrize("lot_bytes", [500, 4 << 20])
def test_groups_and_counts_match_a_plain_merge(spark, files, monkeypatch, lot_bytes):
    monkeypatch.setattr(token_alignment, "LOT_BYTES", lot_bytes)
    rows = texts()
    docs = spark.createDataFrame([(k, t, "made up") for k, t in enumerate(rows)], "doc_id long, text string, links string")
    got = {r["doc_id"]: r for r in token_alignment.score_links(
        stored(token_alignment.align_tokens(docs.repartition(3), *files), "aligned")).collect()}
    truth = expected(rows, files)
    count = Counter(link for *_, links in truth for link in links)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    assert len(got) == len(rows)
    for k, (n_a, n_b, groups, links) in enumerate(truth):
        assert (got[k]["n_a"], got[k]["n_b"], got[k]["groups"], got[k]["n_links"]) == (n_a, n_b, groups, len(links))
        assert got[k]["count_sum"] == sum(count[link] for link in links)
        assert got[k]["n_best"] == sum(count[link] == highest[link[1]] for link in links)
    assert truth[rows.index("holds ▁ itself")][0] == 0 < truth[rows.index(" ")][0]


def test_nothing_comes_of_an_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = stored(token_alignment.align_tokens(docs, *files), "aligned")
    assert token_alignment.score_links(aligned).filter(F.lit(True)).collect() == []
