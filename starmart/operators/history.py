"""Histories of entries that change over time, and joins that look up the entry valid on a day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SLOT, _DAY = "__slot", "__day"
SLOT_DAYS = 366


def version_history(changes: DataFrame, key: str, attributes: Sequence[str], effective: str, published: str) -> DataFrame:
    """One row per version of an entry: ``key``, ``attributes``, ``valid_from`` and ``valid_to`` (null: still valid).

    Each change gives the whole entry from its ``effective`` day on. Of several
    for one day the last ``published`` holds, then the greatest attributes in
    turn, null lowest. A change that leaves all attributes as they were starts no
    version. Versions of a key leave no gap and never overlap. Changes without a
    key or an effective day count for nothing.
    """
    entry = F.struct(*attributes)
    held = (changes.where(F.col(key).isNotNull() & F.col(effective).isNotNull())
            .groupBy(key, F.col(effective).alias("valid_from"))
            .agg(F.max(F.struct(F.col(published).alias("published"), entry.alias("entry")))["entry"].alias("entry")))
    by_day = Window.partitionBy(key).orderBy("valid_from")
    starts = held.withColumn("before", F.lag("entry").over(by_day)).where(~F.col("entry").eqNullSafe(F.col("before")))
    return starts.select(key, "entry.*", "valid_from", F.date_sub(F.lead("valid_from").over(by_day), 1).alias("valid_to"))


def as_of_join(facts: DataFrame, history: DataFrame, key: str, day: str, columns: Sequence[str],
               slot_days: int = SLOT_DAYS) -> DataFrame:
    """Every row of ``facts`` with the ``columns`` of the version of its ``key`` that is valid on its ``day``.

    The columns are null where no version is valid. A version is listed once for
    each slot of days that it touches, up to the last day of the facts, so that
    an equality join on key and slot finds it: a key with a long history compares
    each fact with the few versions of its slot, and a key with many facts can be
    split over tasks. ``facts`` is read twice.
    """
    slot = lambda date: F.floor(F.datediff(date, F.lit("1970-01-01").cast("date")) / slot_days)
    last = facts.agg(F.max(day).alias(_DAY))  # one row
    until = F.least(F.coalesce("valid_to", _DAY), F.col(_DAY))
    listed = (history.crossJoin(F.broadcast(last)).where(F.col("valid_from") <= F.col(_DAY))
              .select(F.col(key).alias("__key"), F.col("valid_from").alias("__from"), F.col("valid_to").alias("__to"),
                      *[F.col(c).alias(f"__of_{c}") for c in columns],
                      F.explode(F.sequence(slot(F.col("valid_from")), slot(until))).alias(_SLOT)))
    valid = (F.col(day) >= F.col("__from")) & (F.col("__to").isNull() | (F.col(day) <= F.col("__to")))
    return (facts.join(listed, (F.col(key) == F.col("__key")) & (slot(F.col(day)) == F.col(_SLOT)) & valid, "left")
            .select(*[facts[c] for c in facts.columns], *[F.col(f"__of_{c}").alias(c) for c in columns]))
