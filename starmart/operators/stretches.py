"""Unbroken stretches of months or quarters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STEP, _STRETCH = "__step", "__stretch"


def months_of(day: str | Column) -> Column:
    """Number of a date's month, consecutive across years."""
    return F.year(day) * 12 + F.month(day)


def quarters_of(day: str | Column) -> Column:
    """Number of a date's quarter, consecutive across years."""
    return F.year(day) * 4 + F.quarter(day)


def stretches(rows: DataFrame, keys: Sequence[str], step: Column, values: Sequence[Column], gap: str) -> DataFrame:
    """One row per longest series of consecutive steps of the same keys, with ``values`` aggregated over it.

    ``rows`` has one row per combination of keys and step, an integer. ``gap``
    names a column that counts the steps missing since the series before; null
    for the first. A null key is a value of its own.
    """
    within = Window.partitionBy(*keys).orderBy(_STEP)
    numbered = rows.withColumn(_STEP, step).withColumn(_STRETCH, F.col(_STEP) - F.row_number().over(within))
    found = numbered.groupBy(*keys, _STRETCH).agg(*values, F.min(_STEP).alias(_STEP), F.max(_STEP).alias("__last"))
    return found.withColumn(gap, (F.col(_STEP) - F.lag("__last").over(within) - 1).cast("int")).drop(_STEP, _STRETCH, "__last")
