"""Remove passages that an earlier document already holds, found by recompression.

Recompression replaces runs of one word and then, round by round, neighbouring
pairs by single symbols. A symbol's name is a hash of what it replaces and the
rule that pairs symbols looks at their names alone, so equal passages get
equal symbols in their interior wherever they stand, without a dictionary that
tasks would have to share. Each symbol carries the stretch of words on which it
depends. A window of words is entrusted to a symbol of the highest round whose
stretch lies inside the window; equal windows then always choose equal symbols.
The symbols travel first. Only where two documents share one are the windows
entrusted to it compared, by hashes that have nothing to do with the symbol's
name, to tell which of them an earlier document holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starmart.llm.storage import stored

ROUNDS = 3
LEAST_ROUND = 2  # lower symbols are too common: their windows meet by their own hash
WORDS_AT_ONCE = 400_000
GAP = np.uint64(0)  # stands between two documents
ONE = np.uint64(1)  # lowest bit of a name: set for symbols of several words, not for a word or gap
ODD, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
COMPARED = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()), ("hashes", pa.binary())])

Symbols = tuple[np.ndarray, np.ndarray, np.ndarray]  # names; the stretches of words they depend on: start, end


def _name(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a * ODD) ^ (b + MIX)
    x ^= x >> np.uint64(29)
    x *= MIX
    return (x ^ (x >> np.uint64(32))) | ONE


def name_words(words: list[bytes]) -> np.ndarray:
    """Names of single words: even, and never that of the gap."""
    return np.maximum(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) & ~ONE, np.uint64(2))


def name_runs(names: np.ndarray, start: np.ndarray, end: np.ndarray) -> Symbols:
    """Replace each run of one symbol; whether a run ends depends on its neighbours."""
    first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    after = np.append(first[1:], len(names))
    new, length = names[first], (after - first).astype(np.uint64)
    runs = (length > 1) & (new != GAP)
    new[runs] = _name(new[runs], length[runs])
    return new, start[np.maximum(first - 1, 0)], end[np.minimum(after, len(names) - 1)]


def name_pairs(names: np.ndarray, start: np.ndarray, end: np.ndarray, turn: int) -> Symbols:
    """Replace each left symbol followed by a right one; a bit of the name decides which a symbol is."""
    left = ((names * (ODD + np.uint64(2 * turn))) >> np.uint64(63) == 1) & (names != GAP)
    joins = np.zeros(len(names), dtype=bool)
    joins[:-1] = left[:-1] & ~left[1:] & (names[1:] != GAP)
    joined = np.concatenate([[False], joins[:-1]])
    new, since, until = names.copy(), start.copy(), end.copy()
    at = np.flatnonzero(joins)
    new[at], until[at] = _name(names[at], names[at + 1]), end[at + 1]
    alone = np.flatnonzero(left & ~joins)
    until[alone] = end[np.minimum(alone + 1, len(names) - 1)]
    alone = np.flatnonzero(~left & ~joined)
    since[alone] = start[np.maximum(alone - 1, 0)]
    return new[~joined], since[~joined], until[~joined]


def choose_symbols(words: np.ndarray, window: int) -> np.ndarray:
    """For the window at each word, the name of the symbol it is entrusted to; 0 where none is high enough.

    A word that no round has joined to another is no such symbol, however high
    the round: a frequent one would gather the windows of the whole corpus.
    """
    words = np.concatenate([[GAP], words, [GAP]])  # what precedes and follows must not count as known
    place = np.arange(len(words))
    level = name_runs(words, place, place + 1)
    levels = []
    for turn in range(ROUNDS):
        level = name_pairs(*level, turn)
        levels.append(level)
    chosen, left = np.zeros(len(words), dtype=np.uint64), place
    for names, start, end in reversed(levels[LEAST_ROUND - 1:]):
        first = np.searchsorted(start, left)
        best, live, step = np.zeros(len(left), dtype=np.uint64), np.arange(len(left)), 0
        while len(live):  # the smallest name among the symbols inside the window
            at = first[live] + step
            inside = at < len(names)
            live, at = live[inside], at[inside]
            inside = end[at] <= left[live] + window
            live, at = live[inside], at[inside]
            less = (names[at] & ONE == ONE) & ((best[live] == 0) | (names[at] < best[live]))
            best[live[less]] = names[at[less]]
            step += 1
        chosen[left] = best
        left = left[best == 0]
    return chosen[1:-1]


def window_hashes(words: np.ndarray, window: int, factor: np.uint64 = ODD) -> np.ndarray:
    """A hash of the ``window`` words from each word on (shorter at the very end); each odd ``factor`` gives another."""
    padded = np.concatenate([words, np.zeros(window - 1, dtype=np.uint64)])
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(window):
        total = (total ^ (total >> np.uint64(31))) * factor + padded[k:k + len(words)]
    return _name(total, total >> np.uint64(7))


def _places(keys: np.ndarray, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, done: bool) -> pa.RecordBatch:
    keys = keys >> np.uint64(24)  # symbols that share a short key meet for nothing, but move in less space
    return pa.record_batch({"key": keys.view(np.int64), "doc_id": ids, "place": packed(starts, counts) | int(done)})


def packed(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Stretches in one number each: the first window, how many there are, and a free last bit."""
    return starts.astype(np.int64) << 31 | counts.astype(np.int64) << 1


def unpacked(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and count of stretches."""
    return places >> 31, places >> 1 & (1 << 30) - 1


def _runs(*parts: np.ndarray) -> np.ndarray:
    """Where a new stretch begins: any of the parts changes (positions by more than one)."""
    new = np.ones(len(parts[0]), dtype=bool)
    if len(new):
        new[1:] = np.diff(parts[0]) != 1
        for part in parts[1:]:
            new[1:] |= part[1:] != part[:-1]
    return np.flatnonzero(new)


def occurrences(ids: list[int], tokens: list[np.ndarray], window: int) -> Iterator[pa.RecordBatch]:
    """Stretches of windows of a few documents, by ascending id: settled ones (``done``), and others by symbol.

    A window that an earlier document of these few holds is settled here, so a
    passage found everywhere sends one row of each such lot to the shuffle.
    """
    gap = np.array([GAP])
    words = np.concatenate([x for t in tokens for x in (t, gap)])
    length = np.array([len(t) + 1 for t in tokens])
    doc = np.repeat(np.arange(len(ids)), length)
    start = np.arange(len(words)) - np.repeat(np.cumsum(length) - length, length)
    place = np.flatnonzero(start + window < length[doc])  # the gap counts as a word
    if not len(place):
        return
    ids = np.array(ids, dtype=np.int64)
    hashes = window_hashes(words, window)[place]
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    settled = ids[doc[place[first]]][which] < ids[doc[place]]
    done = place[settled]
    at = _runs(done, doc[done])
    if len(at):
        yield _places(_name(done[at].astype(np.uint64), ids[doc[done[at]]].astype(np.uint64)), ids[doc[done[at]]],
                      start[done[at]], np.diff(np.append(at, len(done))), True)
    names = choose_symbols(words, window)
    names = names[place][~settled]
    open_, hashes = place[~settled], hashes[~settled]
    names = np.where(names == 0, hashes, names)
    at = _runs(open_, doc[open_], names)
    if len(at):
        yield _places(names[at], ids[doc[open_[at]]], start[open_[at]], np.diff(np.append(at, len(open_))), False)


def _find_occurrences(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            order, lot, size = np.argsort(ids, kind="stable"), [], 0
            for k in order:
                text = batch.column("text")[int(k)].as_py()
                words = text.encode().split()
                if len(words) >= window:
                    lot.append((int(ids[k]), name_words(words)))
                    size += len(words)
                if size >= WORDS_AT_ONCE:
                    yield from occurrences(*map(list, zip(*lot)), window)
                    lot, size = [], 0
            if lot:
                yield from occurrences(*map(list, zip(*lot)), window)

    return find


def _hash_windows(window: int):
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The hashes of the windows in each stretch that a document has to compare; none for those settled."""
        for batch in batches:
            rows = []
            for doc_id, text, hits in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("hits")):
                hits = hits.values
                hashes = window_hashes(name_words(text.as_py().encode().split()), window, MIX)
                key, place = (hits.field(name).to_numpy() for name in ("key", "place"))
                rows += [(k, doc_id, p, b"" if p & 1 else hashes[s:s + m].tobytes())
                         for k, p, s, m in zip(key.tolist(), place.tolist(), *(x.tolist() for x in unpacked(place)))]
            columns = list(zip(*rows)) or [()] * len(COMPARED)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, COMPARED)], schema=COMPARED)

    return hash_windows


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of windows that an earlier document holds, from rows sorted by symbol and document."""
    last, known, owner = None, np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    for batch in batches:
        key, ids = batch.column("key").to_numpy(), batch.column("doc_id").to_numpy()
        start, n = unpacked(batch.column("place").to_numpy())
        hashes = batch.column("hashes")
        size = np.diff(np.frombuffer(hashes.buffers()[1], np.int32)[hashes.offset:hashes.offset + len(batch) + 1])
        done = size == 0
        out = [(ids[done], start[done], n[done])]
        key, ids, start, n = key[~done], ids[~done], start[~done], n[~done]
        if len(key):
            full = np.frombuffer(b"".join(hashes.drop_null().to_pylist()), np.uint64)  # equal ones have equal keys
            row = np.repeat(np.arange(len(key)), n)
            at = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            if last != key[0]:
                known, owner = known[:0], owner[:0]
            every, who = np.concatenate([known, full]), np.concatenate([owner, ids[row]])
            _, first, which = np.unique(every, return_index=True, return_inverse=True)
            later = who[first][which][len(known):] < ids[row]
            last = key[-1]
            open_ = first[np.concatenate([np.full(len(known), key[0] == last), key[row] == last])[first]]
            known, owner = every[open_], who[open_]
            row, at = row[later], at[later]
            cut = _runs(at, row)
            out.append((ids[row[cut]], at[cut], np.diff(np.append(cut, len(at)))))
        ids, start, n = (np.concatenate(x) for x in zip(*out))
        yield pa.record_batch({"doc_id": ids, "start": start.astype(np.int32), "n": n.astype(np.int32)})


def compared_windows(docs: DataFrame, window: int) -> DataFrame:
    """Stretches of windows under a symbol that two documents share, with their hashes, and stretches already settled."""
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    places = texts.mapInArrow(_find_occurrences(window), "key long, doc_id long, place long")
    of_key = W.partitionBy("key")
    # Stored, so that the many places nobody shares leave the disk before texts and hashes need it.
    shared = stored(places.select("*", F.min("doc_id").over(of_key).alias("first"), F.max("doc_id").over(of_key).alias("last"))
                    .filter("place % 2 = 1 OR first < last").select("key", F.col("doc_id").alias("hit_id"), "place"),
                    "shared-passages")
    hits = shared.groupBy("hit_id").agg(F.collect_list(F.struct("key", "place")).alias("hits"))
    return (texts.join(hits, F.col("doc_id") == F.col("hit_id")).select("doc_id", "text", "hits")
            .mapInArrow(_hash_windows(window), "key long, doc_id long, place long, hashes binary"))


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``start``, ``n``: stretches of windows whose words an earlier document (smaller id) holds."""
    return (compared_windows(docs, window).repartition("key").sortWithinPartitions("key", "doc_id")
            .mapInArrow(_settle, "doc_id long, start int, n int"))


def covered_words(starts: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Where each longest run of words inside the given windows begins and ends, in turn."""
    order = np.argsort(starts, kind="stable")
    since, until = starts[order], np.maximum.accumulate((starts + counts + window - 1)[order])
    new = np.flatnonzero(since[1:] > until[:-1])
    return np.stack([since[np.append(0, new + 1)], until[np.append(new, len(until) - 1)]], axis=1).ravel()


def dedup_substrings(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word inside a window of words that a document of smaller id holds as well.

    Words are what ASCII white space parts. Windows are judged on the texts as
    given, not on what is left of them. Returns one row per document:
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words kept, joined
    by one space. A null text has no words. Rows without an id keep all their
    words, and rows that repeat an id must repeat its text too.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # Stored, so that its size is known: the texts needn't move to join a table that fits every executor.
    @F.pandas_udf("array<int>")
    def passages(starts: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([covered_words(s, n, window) for s, n in zip(starts, lengths)], dtype=object)

    cuts = stored(repeated_windows(docs, window).groupBy(F.col("doc_id").alias("cut_id"))
                  .agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("lengths"))
                  .select("cut_id", passages("starts", "lengths").alias("cuts")), "repeated-passages")

    @F.pandas_udf("n_words long, n_removed long, text string")
    def keep(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, edges in zip(texts, cuts):
            words = (text or "").encode().split()
            n = len(words)
            if edges is not None:
                edges = [0, *edges, n]
                words = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
            rows.append((n, n - len(words), b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    return (docs.join(cuts, F.col("doc_id") == F.col("cut_id"), "left")
            .select("doc_id", keep("text", "cuts").alias("kept")).select("doc_id", "kept.*"))
