"""Exact ranked search by words, through bit-sliced Bloom signatures.

The index packs the signatures of a block of documents as a matrix of bits: a
column for each document, a row (slice) for each hash value. The documents that
may hold a word are the intersection of its slices, which misses none and names
a few too many. Words that a document repeats enter again for each doubling of
their count, so the slices bound the count too. Weighted sums of slices then
give every document an upper bound of its score. The exact scores of the
documents with the highest bounds set the bar, and all documents whose bound
reaches it are scored exactly; the others can't be among the best.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starmart.llm.storage import stored

BLOCK_DOCS = 1_024
BLOCK_BITS = 1 << 26
SLICES = 3  # bits that a word sets
SPREAD = 8  # slices of a block for each word of its longest document
WORDS_KNOWN = 1_000_000  # different words that a task holds in memory
LOT_WORDS = 10_000  # words of the queries searched together
# Words are runs of digits, letters and whatever lies beyond ASCII; only A to Z are put in lower case.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
INDEX = pa.schema([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("copies", pa.list_(pa.int32())),
                   ("levels", pa.int32()), ("slices", pa.binary()), ("words", pa.list_(pa.string())),
                   ("holders", pa.list_(pa.int64()))])
INDEX_SCHEMA = ("doc_ids array<long>, lengths array<long>, copies array<int>, levels int, slices binary, "
                "words array<string>, holders array<long>")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, with repeats, as UTF-8."""
    return (text or "").encode().translate(PLAIN).split()


def slice_rows(hashes: np.ndarray, level: np.ndarray | int, size: int) -> np.ndarray:
    """The SLICES rows of words at a level, one array for each row."""
    x = hashes + np.asarray(level, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    rows = []
    for _ in range(SLICES):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        rows.append(((x >> np.uint64(16)) % np.uint64(size)).astype(np.int64))
    return np.stack(rows)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


class _Numbers(dict):
    """Numbers words from 0 in the order in which they are asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def index_block(docs: list[tuple[int, bytes, int, np.ndarray, np.ndarray]], known: list[bytes], size: int) -> pa.RecordBatch:
    """One row of the index from documents given as id, digest, length, and the numbers and counts of their words."""
    docs.sort(key=lambda d: d[0])
    seen: Counter[bytes] = Counter()
    copies = []
    for _, digest, *_ in docs:
        copies.append(seen[digest])
        seen[digest] += 1
    numbers, counts = (np.concatenate([d[k] for d in docs]) for k in (3, 4))
    doc = np.repeat(np.arange(len(docs)), [len(d[3]) for d in docs])
    used, place, holders = np.unique(numbers, return_inverse=True, return_counts=True)
    words = [known[k] for k in used.tolist()]
    hashes = _hashes(words)[place]
    bits = np.zeros((size, len(docs)), dtype=bool)
    level = 0
    while len(doc):
        bits[slice_rows(hashes, level, size), doc] = True
        level += 1
        more = counts >= 1 << level
        hashes, doc, counts = hashes[more], doc[more], counts[more]
    return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(
        ([d[0] for d in docs], [d[2] for d in docs], copies, level, np.packbits(bits, axis=1).tobytes(),
         [w.decode() for w in words], holders), INDEX)], schema=INDEX)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents of similar length."""
    numbers, waiting = _Numbers(), defaultdict(list)
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            words = words_of(text)
            if not words:
                continue
            counted = Counter(words)
            counts = np.fromiter(counted.values(), np.int64, len(counted))
            entries = int(np.frexp(counts)[1].sum())  # a word enters for each bit of its count
            size = SPREAD << entries.bit_length()
            block = waiting[size]
            block.append((doc_id, xxhash.xxh128_digest(text), len(words),
                          np.fromiter(map(numbers.__getitem__, counted), np.int64, len(counted)), counts))
            if len(block) >= min(BLOCK_DOCS, max(1, BLOCK_BITS // size)):
                yield index_block(waiting.pop(size), list(numbers), size)
            if len(numbers) > WORDS_KNOWN:
                yield from (index_block(block, list(numbers), size) for size, block in waiting.items())
                numbers, waiting = _Numbers(), defaultdict(list)
    yield from (index_block(block, list(numbers), size) for size, block in waiting.items())


def build_index(docs: DataFrame) -> DataFrame:
    """The stored signature index of all documents with an id and at least one word, one row for each block."""
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return stored(texts.mapInArrow(_index, INDEX_SCHEMA), "search-index")


@dataclass(frozen=True)
class Lot:
    """Queries searched together: their ids and counted words, and what the corpus says of them."""

    ids: list
    words: list[dict[bytes, int]]
    weights: dict[bytes, int]
    documents: int
    total_words: int
    best: int
    bars: tuple[int, ...] = ()

    def length_share(self, n):
        """How long a text of ``n`` words is, 100 being the average, pulled towards it by a quarter."""
        return 75 + (25 * n * self.documents) // self.total_words

    def score(self, words: dict[bytes, int], n: int, query: int) -> int:
        """Exact score of a document's counted words."""
        share = 12 * self.length_share(n)
        return sum(many * self.weights[w] * (1_000_000_000 * words[w] // (1_000 * words[w] + share))
                   for w, many in self.words[query].items() if w in words)


def upper_bounds(lot: Lot, lengths: np.ndarray, levels: int, slices: np.ndarray) -> np.ndarray:
    """For each query and document of a block, a score that the exact one doesn't exceed."""
    words = list(lot.weights)
    place, hashes = {w: k for k, w in enumerate(words)}, _hashes(words)
    share, bounds = 12 * lot.length_share(lengths), np.zeros((len(lot.ids), len(lengths)))
    for k in range(0, len(words), 1_000):
        part = hashes[k:k + 1_000]
        there, value = np.full((len(part), slices.shape[1]), 255, dtype=np.uint8), np.zeros((len(part), len(lengths)))
        for level in range(levels):
            there &= np.bitwise_and.reduce(slices[slice_rows(part, level, len(slices))], axis=0)
            most = (2 << level) - 1  # a word of this level alone comes so often at most
            held = np.unpackbits(there, axis=1, count=len(lengths)).astype(bool)
            value = np.where(held, 1_000_000_000 * most // (1_000 * most + share), value)
        weights = np.zeros((len(lot.ids), len(part)))
        for query, counted in enumerate(lot.words):
            for w, many in counted.items():
                if k <= place[w] < k + 1_000:
                    weights[query, place[w] - k] = many * lot.weights[w]
        bounds += weights @ value
    return bounds


def _blocks(lot: Lot, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, number among equal texts, and upper bounds of the documents of each block."""
    for batch in batches:
        for k in range(len(batch)):
            ids, lengths, copies = (batch.column(c)[k].values.to_numpy() for c in ("doc_ids", "lengths", "copies"))
            slices = np.frombuffer(batch.column("slices")[k].as_buffer(), np.uint8).reshape(-1, -(-len(ids) // 8))
            yield ids, copies, upper_bounds(lot, lengths, batch.column("levels")[k].as_py(), slices)


def _found(query: np.ndarray, ids: np.ndarray, bound: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"query": query.astype(np.int32), "doc_id": ids, "bound": bound})


def _highest(lot: Lot):
    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The documents of a task with the highest bounds for each query."""
        top, owner = np.zeros((len(lot.ids), 0)), np.zeros((len(lot.ids), 0), dtype=np.int64)
        for ids, _, bounds in _blocks(lot, batches):
            top, owner = np.hstack([top, bounds]), np.hstack([owner, np.tile(ids, (len(lot.ids), 1))])
            order = np.argsort(-top, axis=1, kind="stable")[:, :lot.best]
            top, owner = np.take_along_axis(top, order, 1), np.take_along_axis(owner, order, 1)
        query, place = np.nonzero(top)
        yield _found(query, owner[query, place], top[query, place])

    return highest


def _reaching(lot: Lot):
    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All documents whose bounds reach the bar, but for copies that enough equal texts of smaller ids precede."""
        bars = np.array(lot.bars)[:, None]
        for ids, copies, bounds in _blocks(lot, batches):
            query, place = np.nonzero((bounds >= bars) & (copies < lot.best))
            yield _found(query, ids[place], bounds[query, place])

    return reaching


def _scored(lot: Lot, docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """The best documents of each query among its candidates, by exact score: ``query``, ``doc_id``, ``score``, ``rank``."""
    @F.pandas_udf("array<struct<query int, score long>>")
    def scores(texts: pd.Series, queries: pd.Series) -> pd.Series:
        rows = []
        for text, wanted in zip(texts, queries):
            words = words_of(text)
            counted = Counter(words)
            rows.append([(int(q), lot.score(counted, len(words), q)) for q in wanted])
        return pd.Series(rows, dtype=object)

    # Stored, so that its size is known and the planner needn't move the texts to join a few.
    wanted = stored(candidates.groupBy(F.col("doc_id").alias("wanted_id")).agg(F.collect_set("query").alias("queries")),
                    "search-candidates")
    order = W.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (docs.select(F.col("doc_id").cast("long"), "text").join(wanted, F.col("doc_id") == F.col("wanted_id"))
            .select("doc_id", F.explode(scores("text", "queries")).alias("s")).select("s.query", "doc_id", "s.score")
            .filter("score > 0").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= lot.best))


def _search_lot(index: DataFrame, docs: DataFrame, lot: Lot) -> DataFrame:
    blocks = index.select("doc_ids", "lengths", "copies", "levels", "slices")
    order = W.partitionBy("query").orderBy(F.desc("bound"), "doc_id")
    first = (blocks.mapInArrow(_highest(lot), "query int, doc_id long, bound double")
             .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= lot.best))
    bars = {r["query"]: r["score"] for r in _scored(lot, docs, first).filter(F.col("rank") == lot.best).collect()}
    lot = replace(lot, bars=tuple(bars.get(k, 1) for k in range(len(lot.ids))))
    return _scored(lot, docs, blocks.mapInArrow(_reaching(lot), "query int, doc_id long, bound double"))


def _lots(queries: DataFrame, id_col: str) -> Iterator[tuple[list, list[Counter]]]:
    """Ids and counted words of the queries, in lots of about LOT_WORDS words."""
    ids, words, size = [], [], 0
    for query_id, text in queries.select(id_col, "text").filter("text IS NOT NULL").distinct().toLocalIterator():
        counted = Counter(words_of(text))
        if ids and size + len(counted) > LOT_WORDS:
            yield ids, words
            ids, words, size = [], [], 0
        ids.append(query_id)
        words.append(counted)
        size += len(counted)
    if ids:
        yield ids, words


def search(docs: DataFrame, queries: DataFrame, best: int = 20, id_col: str = "item_id") -> DataFrame:
    """The ``best`` documents for each query, by the words they share: the query's id, ``rank``, ``doc_id``, ``score``.

    A word counts by how few documents hold it, how often the document has it
    and how short the document is. Only scores above 0 are returned; equal
    scores rank by ascending id. Documents without an id or a word take no part.
    Repeated rows of ``queries`` are searched once; rows of one id and
    different texts each have a ranking of their own. The queries pass through
    Spark's driver in lots of bounded size.
    """
    spark = docs.sparkSession
    index = build_index(docs)
    sums = index.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    id_type = queries.schema[id_col].dataType.simpleString()
    result = spark.createDataFrame([], f"`{id_col}` {id_type}, rank int, doc_id long, score long")
    for ids, words in _lots(queries, id_col) if sums[0] else ():
        asked = spark.createDataFrame([(w.decode(),) for w in set().union(*words)], "word string")
        held = dict(index.select(F.explode(F.arrays_zip("words", "holders")).alias("w")).select("w.words", "w.holders")
                    .join(asked, F.col("words") == F.col("word")).groupBy("word").agg(F.sum("holders")).collect())
        weights = {w.encode(): math.floor(1_000 * math.log((2 * sums[0] + 2) / (2 * n + 1))) for w, n in held.items()}
        known = [{w: n for w, n in counted.items() if w in weights} for counted in words]
        found = _search_lot(index, docs, Lot(ids, known, weights, sums[0], sums[1], best))
        names = spark.createDataFrame(list(enumerate(ids)), f"query int, `{id_col}` {id_type}")
        result = result.unionByName(found.join(F.broadcast(names), "query").select(id_col, "rank", "doc_id", "score"))
    return result
