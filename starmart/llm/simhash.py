"""Near-duplicate documents by SimHash fingerprints, searched with unequal pigeonhole thresholds.

Two fingerprints within ``max_bits`` differing bits must, for any cut of the
64 bits into parts with thresholds t_i whose sum of (t_i + 1) is
``max_bits + 1``, agree within t_i bits in at least one part. Bits that rise
and fall together go into one part, because a part of correlated bits selects
little and is best given to one cheap threshold; the thresholds are then
chosen by dynamic programming on the candidate pairs expected of each part.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components, spanning_links
from starmart.llm.storage import stored

BITS = 64
CHUNK = 1 << 16  # shingles whose bits are counted at once
GROUP_ROWS = 100_000  # rows searched together in one call
BLOCK = 4_096  # a bucket with more rows is searched as pairs of blocks
ROW_COST = 30  # one row moved costs as much as so many comparisons


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts, ends = [0, *ends[:n - 1]], [e - 1 for e in ends[-n:]]
    ones = np.zeros(BITS, dtype=np.int64)
    for k in range(0, n, CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42)
                           for s, e in zip(starts[k:k + CHUNK], ends[k:k + CHUNK])], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed long) of every document."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: simhash(t, shingle_words)).astype("int64")

    return docs.select(F.col(id_col).alias("doc_id"), of(F.col(text_col)).alias("fingerprint"))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Count of the fingerprints, and how often each pair of bits is set together, over all of them."""
    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch["fingerprint"].to_numpy(dtype=">i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1).astype(np.float64)
            total += bits.T @ bits
        i, j = np.nonzero(total)
        yield pd.DataFrame({"i": i, "j": j, "n": total[i, j].astype("int64")})

    sums = (prints.select("fingerprint").mapInPandas(together, "i long, j long, n long")
            .groupBy("i", "j").agg(F.sum("n").alias("n")).collect())  # 4,096 rows at most
    counts = np.zeros((BITS, BITS))
    for i, j, n in sums:
        counts[i, j] = n
    return prints.count(), counts


def correlated_parts(n: int, counts: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into parts of near-equal width, each grown from its most correlated bits."""
    share = np.diag(counts) / max(n, 1)
    spread = np.sqrt(share * (1 - share)) + 1e-9
    related = np.abs(counts / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, found = set(range(BITS)), []
    for k in range(parts):
        width = BITS * (k + 1) // parts - BITS * k // parts
        rest = sorted(left)
        part = [max(rest, key=lambda b: related[b, rest].sum())]
        while len(part) < width:
            part.append(max((b for b in rest if b not in part), key=lambda b: related[b, part].sum()))
        found.append(sorted(part))
        left -= set(part)
    return found


def part_cost(n: int, share: np.ndarray, part: list[int], threshold: int) -> float:
    """Expected work of finding all pairs that differ in at most ``threshold`` bits of a part.

    A row is written for each way to leave out ``threshold`` bits; two rows
    meet when they agree on the others.
    """
    agree = share[part] ** 2 + (1 - share[part]) ** 2
    masks = math.comb(len(part), threshold)
    rest = np.prod(np.sort(agree)[threshold:]) if threshold < len(part) else 1.0
    return n * masks * ROW_COST + n * n / 2 * masks * rest


def allocate_thresholds(n: int, counts: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts with their thresholds (-1: not searched) of least expected work, over 1 to max_bits + 1 parts."""
    share, best = np.diag(counts) / max(n, 1), (math.inf, [])
    for parts in range(1, max_bits + 2):
        cut = correlated_parts(n, counts, parts)
        plans = {0: (0.0, [])}  # units of (threshold + 1) given out so far: least cost, thresholds
        for part in cut:
            longer: dict[int, tuple[float, list[int]]] = {}
            for given, (cost, chosen) in plans.items():
                for units in range(max_bits + 2 - given):
                    more = part_cost(n, share, part, units - 1) if units else 0.0
                    if (given + units) not in longer or cost + more < longer[given + units][0]:
                        longer[given + units] = (cost + more, [*chosen, units - 1])
            plans = longer
        cost, chosen = plans[max_bits + 1]
        best = min(best, (cost, list(zip(cut, chosen))), key=lambda x: x[0])
    return best[1]


def bucket_masks(plan: list[tuple[list[int], int]]) -> list[int]:
    """For each bucket family, the bits (as a signed mask) on which its fingerprints agree."""
    masks = []
    for part, threshold in plan:
        if threshold >= 0:
            for free in itertools.combinations(part, threshold):
                mask = sum(1 << (BITS - 1 - b) for b in part if b not in free)
                masks.append(mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask)
    return masks


def _links_in(max_bits: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        """Fewest links joining what lies within ``max_bits`` inside each bucket of the group."""
        rows = rows.sort_values("bucket", kind="stable")
        bucket, prints = rows["bucket"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
        first, left, right = rows["first_id"].to_numpy(), [], []
        at, step = np.arange(len(rows) - 1), 1
        while len(at):
            at = at[at + step < len(rows)]
            at = at[bucket[at] == bucket[at + step]]
            near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
            left.append(first[near])
            right.append(first[near + step])
            step += 1
            if sum(map(len, left)) > 1_000_000:
                a, b = spanning_links(np.concatenate(left), np.concatenate(right))
                left, right = [a], [b]
        a, b = spanning_links(np.concatenate([*left, first[:0]]), np.concatenate([*right, first[:0]]))
        return pd.DataFrame({"a": a, "b": b})

    return search


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of one another.

    ``distinct`` has one row per ``fingerprint`` with its ``first_id``. No
    bucket is skipped: one of more than BLOCK rows is dealt into blocks, and
    each pair of blocks is compared in a call of its own.
    """
    n, counts = bit_statistics(distinct)
    if n < 2:
        return distinct.sparkSession.createDataFrame([], "a long, b long")
    masks = bucket_masks(allocate_thresholds(n, counts, max_bits))
    families = F.array(*[F.struct(F.lit(k).alias("family"), F.lit(m).alias("mask")) for k, m in enumerate(masks)])
    rows = (distinct.withColumn("f", F.explode(families))
            .select("fingerprint", "first_id",
                    F.xxhash64("f.family", F.col("fingerprint").bitwiseAND(F.col("f.mask"))).alias("bucket")))
    large = (rows.groupBy("bucket").count().filter(F.col("count") > BLOCK)
             .select("bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = (rows.join(large, "bucket", "left")
             .withColumn("own", F.coalesce(own, F.lit(0)))
             .withColumn("other", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(-1)))
                                            .otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))))
             .filter("own != other")
             .withColumn("bucket", F.when(F.col("blocks").isNull(), F.col("bucket")).otherwise(
                 F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))))
    groups = max(1, n * len(masks) // GROUP_ROWS)
    return (dealt.select("bucket", "fingerprint", "first_id")
            .groupBy(F.pmod("bucket", F.lit(groups)).alias("g"))
            .applyInPandas(_links_in(max_bits), "a long, b long"))


def simhash_groups(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Fingerprints of at most ``max_bits`` differing bits are linked; the
    component is the smallest id that links reach. Null texts and texts
    without words have fingerprint zero and link like any other. Rows with a
    null id are returned with a null component and link with nothing;
    repeated rows are returned as often as they come. An empty table gives none.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(prints.filter("doc_id IS NOT NULL").groupBy("fingerprint")
                      .agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    component = connected_components(near_links(distinct, max_bits))
    labelled = (distinct.join(component, F.col("first_id") == F.col("node"), "left")
                .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return (prints.join(labelled, "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def keep_one_per_group(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The documents whose id is the smallest of their near-duplicate group; rows without an id stay."""
    others = (simhash_groups(docs, shingle_words, max_bits).filter("doc_id != component_id")
              .select("doc_id").distinct())
    return docs.join(others, "doc_id", "left_anti")
