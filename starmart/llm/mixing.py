"""Interleave sources so that every stretch of the corpus holds them by target weights.

Each source is cut into blocks of equal bytes. As in proportionate-fair (Pfair)
scheduling, block j of a source with weight w may be placed from slot j / w on
and must be placed before slot (j + 1) / w; placing the block with the earliest
deadline first keeps every source within one block of its target at all times.
The schedule is worked out from the exact weights over all blocks of the corpus,
so no rounding adds up; it has one entry for each block, not for each document.
"""

from __future__ import annotations

from fractions import Fraction
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starmart.llm.sharding import document_bytes
from starmart.llm.storage import stored

CELLS = 4_096  # pieces of a source that are summed side by side
REST = "(other)"  # stands for null sources and those without a weight of their own


def block_schedule(weights: list[float], blocks: list[int]) -> np.ndarray:
    """The source of each slot, earliest deadline first among the blocks released.

    When a source has no blocks left, the others start anew from there.
    """
    exact = [Fraction(w) for w in weights]
    unit = max(w.denominator for w in exact)  # a power of two, as of all floats
    shares, left = [int(w * unit) for w in exact], list(blocks)
    order = np.empty(sum(blocks), dtype=np.int32)
    slot = 0
    while slot < len(order):
        begin, live = slot, [s for s, n in enumerate(left) if n]
        total, placed = sum(shares[s] for s in live), [0] * len(left)
        waiting, ready = [(0, s) for s in live], []  # by release, by deadline
        while True:
            while waiting and waiting[0][0] <= slot - begin:
                s = heappop(waiting)[1]
                heappush(ready, (-(-(placed[s] + 1) * total // shares[s]), s))
            s = heappop(ready)[1]
            order[slot] = s
            slot, placed[s], left[s] = slot + 1, placed[s] + 1, left[s] - 1
            if not left[s]:
                break
            heappush(waiting, (placed[s] * total // shares[s], s))
    return order


def tempered_weights(docs: DataFrame, exponent: float) -> dict[str, float]:
    """Target weights from each source's bytes raised to ``exponent``: 1 keeps their shares, 0 makes all equal."""
    sizes = (docs.groupBy(F.coalesce("source", F.lit(REST)).alias("source"))
             .agg(F.sum(document_bytes()).alias("bytes")).collect())  # one row for each source of the recipe
    return {r["source"]: float(r["bytes"]) ** exponent for r in sizes}


def mix_sources(docs: DataFrame, weights: dict[str, float], block_bytes: int = 1 << 20) -> DataFrame:
    """All rows and columns of ``docs`` with their place in the mix: ``mix_slot`` and ``mix_offset``.

    Read in the order of slot and offset, the corpus holds each source within
    one block of its weight (and one document, since documents stay whole) as
    long as all sources last; then the others go on in the same proportions.
    Inside a source the order is random but repeatable. Null sources and those
    without a positive weight share the weight of ``(other)``, by default that
    of the lightest source. No row is dropped or repeated.
    """
    weights = {s: w for s, w in weights.items() if w > 0} or {REST: 1.0}
    weights.setdefault(REST, min(weights.values()))
    names = sorted(weights)
    number = F.create_map(*[x for k, s in enumerate(names) for x in (F.lit(s), F.lit(k))])
    rows = (docs.drop("mix_slot", "mix_offset")
            .withColumn("__source", F.coalesce(F.element_at(number, F.coalesce("source", F.lit(REST))),
                                               F.lit(names.index(REST))))
            .withColumn("__order", F.xxhash64("doc_id", "text")).withColumn("__bytes", document_bytes())
            .withColumn("__cell", F.pmod("__order", F.lit(CELLS)).cast("int")))
    cell = ["__source", "__cell"]
    earlier = W.partitionBy("__source").orderBy("__cell").rowsBetween(W.unboundedPreceding, -1)
    cells = stored(rows.groupBy(*cell).agg(F.sum("__bytes").alias("__sum"))  # sources x 4,096 rows at most
                   .select(*cell, "__sum", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before")), "mix-cells")
    blocks = [0] * len(names)
    for r in cells.groupBy("__source").agg(F.sum("__sum").alias("bytes")).collect():
        blocks[r["__source"]] = -(-r["bytes"] // block_bytes)
    order = block_schedule([weights[s] for s in names], blocks)
    slot = np.argsort(order, kind="stable")  # by source, then block
    source = order[slot]
    first = np.cumsum([0, *blocks[:-1]])
    slots = docs.sparkSession.createDataFrame(
        pd.DataFrame({"__source": source, "__block": np.arange(len(slot)) - first[source], "__slot": slot}),
        "__source int, __block long, __slot long")
    block = lambda at: F.floor(at / block_bytes)
    span = F.sequence(block(F.col("__before")), block(F.col("__before") + F.col("__sum") - 1))
    before = (cells.select(*cell, "__before", F.explode(span).alias("__block")).join(slots, ["__source", "__block"])
              .groupBy(*cell, "__before").agg(F.array_sort(F.collect_list("__slot")).alias("__slots")))
    inside = W.partitionBy(*cell).orderBy("__order").rowsBetween(W.unboundedPreceding, -1)
    return (rows.withColumn("__inside", F.coalesce(F.sum("__bytes").over(inside), F.lit(0))).join(before, cell)
            .withColumn("__at", F.col("__before") + F.col("__inside"))
            .withColumn("mix_slot", F.element_at("__slots", (block(F.col("__at")) - block(F.col("__before")) + 1).cast("int")))
            .withColumn("mix_offset", F.col("__at") % block_bytes)
            .select(*[c for c in docs.columns if c not in ("mix_slot", "mix_offset")], "mix_slot", "mix_offset"))
