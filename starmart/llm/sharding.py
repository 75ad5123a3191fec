"""Cut a corpus into shards of near-equal bytes by histogram sort.

Splitters between shards are found by counting, not by sampling: each pass sums
the exact bytes between candidate keys over all partitions and lays the next
candidates only where a splitter still has too many bytes around it. Once every
splitter is settled, the documents move once, into key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starmart.llm.storage import stored

PROBE_BITS = 10  # each pass divides an unsettled stretch of keys by 1,024
ROW_BYTES = 16  # what a row takes beside its text
KEY, SIZE = "__shard_key", "__shard_size"


def text_order(text: str = "text", doc_id: str = "doc_id") -> Column:
    """Long key that keeps equal texts together, spreads them by id inside, and is random otherwise."""
    low = F.xxhash64(doc_id).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftleft(F.xxhash64(text), 32).bitwiseOR(low)


def document_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of the text (null: none) plus a fixed share for the row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def find_splitters(sizes: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """The ``shards - 1`` keys at which shards begin, from the columns of keys and sizes.

    A splitter is settled when the stretch of keys around it holds at most
    ``tolerance`` of a shard, or two neighbouring keys.
    """
    low, high, total = sizes.agg(F.min(KEY), F.max(KEY), F.sum(SIZE)).first()
    if total is None:
        return []
    goals = {k: total * k / shards for k in range(1, shards)}
    # Keys are searched by their distance from the lowest; halved, so that it fits a long whatever the keys are.
    low, offset = low >> 1, F.shiftright(KEY, 1) - (low >> 1)
    shift = ((high >> 1) - low).bit_length()
    splitters: dict[int, int] = {}
    stretches = {0: (0, list(goals))}  # first cell: bytes before it, splitters inside
    while stretches:
        finer = max(0, shift - PROBE_BITS)
        cells = (sizes.filter(F.shiftright(offset, shift).isin(list(stretches))).groupBy(F.shiftright(offset, finer).alias("cell"))
                 .agg(F.sum(SIZE).alias("bytes")).collect())  # at most shards x 1,024 rows
        found: dict[int, tuple[int, list[int]]] = {}
        for stretch, (before, wanted) in stretches.items():
            wanted = sorted(wanted)
            for cell, size in sorted(c for c in cells if c[0] >> (shift - finer) == stretch):
                while wanted and goals[wanted[0]] <= before + size:
                    k = wanted.pop(0)
                    if finer == 0 or size <= tolerance * total / shards:
                        nearer = cell + (goals[k] - before > size / 2)
                        splitters[k] = ((nearer << finer) + low) << 1
                    else:
                        found.setdefault(cell, (before, []))[1].append(k)
                before += size
        stretches, shift = found, finer
    return [splitters[k] for k in sorted(splitters)]


def shard_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below the key, by binary search."""
    def between(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < splitters[middle], between(low, middle)).otherwise(between(middle + 1, high))

    return between(0, len(splitters))


def shard_documents(docs: DataFrame, shards: int, key: Column | None = None, size: Column | None = None) -> DataFrame:
    """All columns of ``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (0 on, gapless in a shard, in key order).

    ``key`` is a long to order by (default: ``text_order``), ``size`` a row's
    bytes (default: ``document_bytes``). Shards differ by about the tolerance
    of ``find_splitters`` or one document. Rows of one key stay together; null
    keys come first. Columns named ``shard`` or ``slot`` are replaced. An empty
    table stays empty.
    """
    docs = docs.select("*", F.coalesce(text_order() if key is None else key, F.lit(-(1 << 62))).alias(KEY),
                       (document_bytes() if size is None else size).alias(SIZE)).drop("shard", "slot")
    splitters = find_splitters(stored(docs.select(KEY, SIZE), "shard-sizes"), shards)
    rows = stored(docs.withColumn("shard", shard_of(F.col(KEY), splitters)).drop(SIZE)
                  .repartitionByRange("shard", KEY).sortWithinPartitions("shard", KEY), "shards")
    at = rows.select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    # One row for each file and each border between shards.
    parts = at.groupBy("__file", "shard").agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n"),
                                              F.min(KEY).alias("__from"))
    before = F.sum("__n").over(W.partitionBy("shard").orderBy("__from", "__file").rowsBetween(W.unboundedPreceding, -1))
    starts = parts.select("__file", "shard", (F.coalesce(before, F.lit(0)) - F.col("__first")).alias("__shift"))
    return (at.join(F.broadcast(starts), ["__file", "shard"])
            .withColumn("slot", F.col("__row") + F.col("__shift")).select(*[c for c in docs.columns if c not in (KEY, SIZE)],
                                                                         "shard", "slot"))
