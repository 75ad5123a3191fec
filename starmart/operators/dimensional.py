"""Lookups and set operations for building dimensions and facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_series(spark: SparkSession, start, end, name: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias(name))


def lookup_keys(fact: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]],
                keep: Sequence[str], broadcast: bool = False) -> DataFrame:
    """Inner equi-join of ``fact`` to ``dim`` on (fact column, dim column) pairs.

    Adds the dimension columns ``keep`` (usually its surrogate key); rows without
    a match vanish and rows matching several dimension rows repeat. Set
    ``broadcast`` only for a dimension of bounded size (the calendar); other
    dimensions are left to the planner's size statistics and adaptive execution.
    """
    d = dim.select(*[F.col(dc).alias(f"__lk_{i}") for i, (_, dc) in enumerate(on)], *keep)
    if broadcast:
        d = F.broadcast(d)
    cond = None
    for i, (fc, _) in enumerate(on):
        term = fact[fc] == d[f"__lk_{i}"]
        cond = term if cond is None else cond & term
    joined = fact.join(d, cond, "inner")
    return joined.drop(*[f"__lk_{i}" for i in range(len(on))])


def distinct_members(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``."""
    return df.select(*cols).distinct()


def conform_members(*frames: DataFrame) -> DataFrame:
    """Union without duplicates of frames with the same column names."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def sum_to_grain(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Sum ``values`` per combination of ``keys`` (partial aggregation happens map-side)."""
    return df.groupBy(*keys).agg(*[F.sum(v).cast("long").alias(v) for v in values])
