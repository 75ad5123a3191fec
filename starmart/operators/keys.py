"""Gap-free surrogate keys in a total order, numbered in parallel.

A plain ``row_number() over (order by ...)`` runs in a single task. Here rows
are stored once, split into ordered buckets whose boundaries come from a
sample, each bucket is numbered on its own, and bucket offsets (one small row
per bucket) are added. The boundaries are fixed literals, so recomputing any
partition after an executor loss yields the same keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import scratch_root
from starmart.sources.versions import publish

_BUCKET = "__key_bucket"
_LOCAL = "__key_local"
_OFFSET = "__key_offset"


def _sortable(df: DataFrame, cols: Sequence[str]) -> Column:
    """Struct that orders like ``asc_nulls_last`` on every column."""
    return F.struct(*[
        F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(f"k{i}")
        for i, c in enumerate(cols)
    ])


def _literal(row, cols: Sequence[str], types: dict[str, str]) -> Column:
    parts = []
    for i, c in enumerate(cols):
        isnull, value = row[i]
        parts.append(F.struct(F.lit(isnull).alias("n"),
                              F.lit(value).cast(types[c]).alias("v")).alias(f"k{i}"))
    return F.struct(*parts)


def _bucket_of(key: Column, bounds: list[Column], lo: int, hi: int) -> Column:
    """Number of bounds[lo:hi] that are <= key, plus lo, by binary search."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key < bounds[mid], _bucket_of(key, bounds, lo, mid)).otherwise(
        _bucket_of(key, bounds, mid + 1, hi))


def assign_keys(df: DataFrame, order_by: Sequence[str], name: str,
                rows_per_bucket: int = 500_000, sample_per_bucket: int = 40, seed: int = 7) -> DataFrame:
    """Add ``name`` = 1..n following ``order_by`` ascending, NULLs last, as the first column.

    Rows equal on every ``order_by`` column get consecutive keys in an
    unspecified order, so ``order_by`` should list every column that tells
    rows apart.
    """
    cols = list(order_by)
    types = dict(df.dtypes)
    key = _sortable(df, cols)
    df = publish(df, f"{scratch_root(df.sparkSession)}/starmart/keyed-rows")  # counted, sampled and numbered, but made once
    total = df.count()
    buckets = max(1, math.ceil(total / rows_per_bucket))
    bounds: list[Column] = []
    if buckets > 1:
        fraction = min(1.0, buckets * sample_per_bucket / total)
        sample = [r[0] for r in df.select(key).sample(fraction=fraction, seed=seed).collect()]
        sample.sort(key=lambda s: tuple((p[0], p[1]) if p[1] is not None or p[0] else (p[0], 0)
                                        for p in s))
        picked, seen = [], set()
        for i in range(1, buckets):
            cand = sample[i * len(sample) // buckets]
            ident = tuple(tuple(p) for p in cand)
            if ident not in seen:
                seen.add(ident)
                picked.append(cand)
        bounds = [_literal(b, cols, types) for b in picked]
    bucketed = df.withColumn(_BUCKET, _bucket_of(key, bounds, 0, len(bounds)))
    counts = bucketed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    # One row per bucket: a bounded table, so a global window and a broadcast are safe.
    offsets = counts.select(
        _BUCKET,
        F.coalesce(F.sum("__n").over(Window.orderBy(_BUCKET).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias(_OFFSET))
    order = [F.col(c).asc_nulls_last() for c in cols]
    numbered = bucketed.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order)))
    out = (numbered.join(F.broadcast(offsets), _BUCKET)
           .withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL)).cast("long")))
    return out.select(name, *df.columns)


def number_by_date(df: DataFrame, day: str, start, name: str) -> DataFrame:
    """Key a one-row-per-day table by days since ``start``, plus one: no sort at all."""
    return df.select(
        (F.datediff(F.col(day), F.lit(start)) + 1).cast("long").alias(name), *df.columns)
