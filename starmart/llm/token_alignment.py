"""Align the tokens of two tokenizers over the same texts, and count which tokens stand for each other.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
the two are linked and the text can be cut into groups that both can express. A
merge finds these places for many documents in lockstep: one state vector holds
a pointer into the tokens of either side for each of them, every step advances
all pointers at once, and documents that are done leave the vector. Long texts
are merged by several pointers, each from a byte of its own on.
"""

from __future__ import annotations

import functools
import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

LOT_BYTES = 4 << 20  # text aligned at once; its links are counted before they leave the task
LANE_BYTES = 1 << 10  # text merged by one pair of pointers
# How byte-level vocabularies split a text before merging; contractions, words, numbers, other signs, white space.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SCHEMA = ("lot string, doc_id long, n_a long, n_b long, groups string, links array<int>, "
          "pair int, a int, b int, n long")
ALIGNED = pa.schema([("lot", pa.string()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                     ("groups", pa.string()), ("links", pa.list_(pa.int32())), ("pair", pa.int32()), ("a", pa.int32()),
                     ("b", pa.int32()), ("n", pa.int64())])


@dataclass(frozen=True)
class Tokens:
    """A loaded tokenizer: how it encodes a text, and the bytes of each token."""

    encode: Callable[[str], np.ndarray]
    pieces: list[bytes]


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@functools.lru_cache(maxsize=4)
def load_tokens(path: str) -> Tokens:
    """Load a byte-level vocabulary (``.json``) or a piece model (``.model``), both without special tokens.

    A byte-level text is encoded with a space put before it, as the piece model does by itself.
    """
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [bytes([int(model.id_to_piece(k)[3:-1], 16)]) if model.is_byte(k)
                  else model.id_to_piece(k).replace("▁", " ").encode() for k in range(len(model))]
        return Tokens(lambda text: np.array(model.encode(text), dtype=np.int64), pieces)
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters, special = _byte_letters(), {t["content"] for t in content["added_tokens"]}
    vocabulary = content["model"]["vocab"]
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for token, k in vocabulary.items():
        pieces[k] = token.encode() if token in special else bytes(letters[c] for c in token)
    # Ids follow the order of the merges, so they serve as their ranks.
    ranks = {pieces[k]: k for token, k in vocabulary.items() if token not in special}
    model = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Tokens(lambda text: np.array(model.encode_ordinary(" " + text), dtype=np.int64), pieces)


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two ascending arrays where they hold the same value, in order.

    ``starts`` are the values from which each pair of pointers sets out, the first below all others.
    """
    a, b = np.searchsorted(a_ends, starts, "right"), np.searchsorted(b_ends, starts, "right")
    state = np.stack([a, b, np.append(a[1:], len(a_ends)), np.append(b[1:], len(b_ends))])
    links = [state[:2, :0]]
    while True:
        state = state[:, (state[0] < state[2]) & (state[1] < state[3])]
        if not state.shape[1]:
            break
        ours, theirs = a_ends[state[0]], b_ends[state[1]]
        links.append(state[:2, ours == theirs])
        state[0] += ours <= theirs
        state[1] += theirs <= ours
    a, b = np.concatenate(links, axis=1)
    order = np.argsort(a)
    return a[order], b[order]


def _separated(size: int, last: str) -> list[str]:
    return [f"{k}," for k in range(size)] + [f"{k}{last}" for k in range(size)]


@functools.lru_cache(maxsize=4)
def _token_texts(a_size: int, b_size: int) -> list[str]:
    """Each token id as text with what follows it: inside a group, then at the end of its side."""
    return _separated(a_size, "|") + _separated(b_size, ";")


def align_lot(texts: list[str | None], a: Tokens, b: Tokens) -> tuple[dict[str, list], tuple[np.ndarray, ...]]:
    """Token counts, groups and links of each text, and the distinct linked pairs (ids of a and b, count).

    Links are given as places in the list of pairs.
    """
    a_ids, b_ids, sizes = [], [], []
    none = np.zeros(0, dtype=np.int64)
    for text in texts:
        ours, theirs, data = none, none, b""
        if text:
            ours, theirs, data = a.encode(text), b.encode(text), b" " + text.encode()
            if any(b"".join(map(t.pieces.__getitem__, ids.tolist())) != data for t, ids in ((a, ours), (b, theirs))):
                ours, theirs, data = none, none, b""
        a_ids.append(ours)
        b_ids.append(theirs)
        sizes.append(len(data))
    a_last, b_last = (np.cumsum([len(ids) for ids in side]) for side in (a_ids, b_ids))
    ours, theirs = np.concatenate(a_ids), np.concatenate(b_ids)
    ends = np.cumsum(sizes)
    starts = np.union1d(ends - sizes, np.arange(0, ends[-1], LANE_BYTES))
    a_ends, b_ends = (np.cumsum(np.array([len(p) for p in t.pieces])[ids]) for t, ids in ((a, ours), (b, theirs)))
    at, bt = common_ends(a_ends, b_ends, starts)
    pairs, links, counts = np.unique(ours[at] * len(b.pieces) + theirs[bt], return_inverse=True, return_counts=True)

    # Lay the tokens of both sides out in the order of the groups.
    k, m = np.arange(len(ours)), np.arange(len(theirs))
    closes_a, closes_b = np.zeros(len(ours), dtype=np.int64), np.zeros(len(theirs), dtype=np.int64)
    closes_a[at], closes_b[bt] = 1, 1
    codes = np.empty(len(ours) + len(theirs), dtype=np.int64)
    codes[k + np.concatenate([[0], bt + 1])[np.cumsum(closes_a) - closes_a]] = ours + closes_a * len(a.pieces)
    codes[m + (at + 1)[np.cumsum(closes_b) - closes_b]] = 2 * len(a.pieces) + theirs + closes_b * len(b.pieces)
    shown = _token_texts(len(a.pieces), len(b.pieces))
    edges = [0, *(a_last + b_last).tolist()]
    groups = ["".join(map(shown.__getitem__, codes[i:j].tolist()))[:-1] for i, j in zip(edges, edges[1:])]
    last_link = np.searchsorted(at, a_last)
    rows = {"n_a": np.diff(a_last, prepend=0), "n_b": np.diff(b_last, prepend=0), "groups": groups,
            "links": np.split(links.astype(np.int32), last_link[:-1])}
    return rows, (pairs // len(b.pieces), pairs % len(b.pieces), counts)


def _batch(rows: int, **columns) -> pa.RecordBatch:
    """A batch of ALIGNED columns, null where none is given."""
    return pa.RecordBatch.from_arrays(
        [pa.nulls(rows, field.type) if columns.get(field.name) is None else pa.array(columns[field.name], field.type)
         for field in ALIGNED], schema=ALIGNED)


def _align(a_path: str, b_path: str):
    def lot_rows(lot: list[tuple[int | None, str | None]]) -> Iterator[pa.RecordBatch]:
        rows, (a, b, n) = align_lot([text for _, text in lot], load_tokens(a_path), load_tokens(b_path))
        name = uuid.uuid4().hex
        yield _batch(len(lot), lot=[name] * len(lot), doc_id=[doc_id for doc_id, _ in lot], **rows)
        yield _batch(len(a), lot=[name] * len(a), pair=np.arange(len(a)), a=a, b=b, n=n)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lot, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                lot.append((doc_id, text.as_py()))
                size += len(lot[-1][1] or "") + 64
                if size >= LOT_BYTES:
                    yield from lot_rows(lot)
                    lot, size = [], 0
        if lot:
            yield from lot_rows(lot)

    return align


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Tokens of every ``text`` by two tokenizer files, aligned: rows of two kinds, told apart by ``pair``.

    A row of a document (``pair`` null) has ``doc_id``, ``n_a``, ``n_b``, ``links``
    (the pair of each link) and ``groups``: token ids such as ``a1,a2|b1;a3|b2,b3``.
    A row of a pair has its token ids ``a`` and ``b`` and how often a lot of
    documents links them; ``lot`` joins both kinds. A null or empty text has no
    tokens, nor has one whose tokens of either side don't spell a space and the text.
    Store the result before using it twice.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_align(a_path, b_path), SCHEMA)


def _scores(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Per document of a lot, its links that are the best of their b token, and the sum of all links' counts."""
    place = pairs["pair"].to_numpy()
    count, best = np.zeros(len(place), dtype=np.int64), np.zeros(len(place), dtype=np.int64)
    count[place], best[place] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
    links = docs["links"].combine_chunks()
    edges = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
    links = links.flatten().to_numpy()
    total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[links])])[edges])
    return docs.drop_columns(["lot", "links"]).append_column("n_links", pa.array(np.diff(edges), pa.int64())).append_column(
        "n_best", pa.array(total(best), pa.int64())).append_column("count_sum", pa.array(total(count), pa.int64()))


def score_links(aligned: DataFrame) -> DataFrame:
    """One row per document of a stored ``align_tokens`` table, its links judged by the whole corpus.

    A pair's count is how often all documents link it. Returns ``doc_id``,
    ``n_a``, ``n_b``, ``groups``, ``n_links`` (as many as there are groups),
    ``n_best`` (links whose count is the highest of their b token) and ``count_sum``.
    """
    pairs = aligned.filter("pair IS NOT NULL")
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = F.max("count").over(W.partitionBy("b"))  # at most as many rows as a has tokens
    judged = pairs.select(F.col("lot").alias("pair_lot"), "pair", "a", "b").join(
        counts.select("a", "b", "count", (F.col("count") == highest).cast("long").alias("best")), ["a", "b"])
    docs = aligned.filter("pair IS NULL").select("lot", "doc_id", "n_a", "n_b", "groups", "links")
    return docs.groupBy("lot").cogroup(judged.select("pair_lot", "pair", "count", "best").groupBy("pair_lot")).applyInArrow(
        _scores, "doc_id long, n_a long, n_b long, groups string, n_links long, n_best long, count_sum long")
