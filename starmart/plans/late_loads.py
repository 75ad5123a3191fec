"""Lives that recent months will have once late loads are in, estimated from how earlier months grew.

Carriers go on delivering rows for a month long after it. What a month has
``k`` months later is therefore known for old months only; their growth from
each delay to the next is applied to the months that haven't reached it yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starmart.functions.columns import month_start
from starmart.operators.filters import keep_positive
from starmart.plans.staging import ENROLLMENT_COLUMNS


def _months(start: Column, end: Column) -> Column:
    """Calendar months from one date's month to another's."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def lives_by_delay(enrollment: DataFrame, seen_from: dt.date) -> DataFrame:
    """``period``, ``age``, ``delay``, ``lives``: what each month had after so many months, for every delay up to its last.

    ``age`` counts the months from the period to ``seen_from``; later periods
    are left out. Rows without a load date, or loaded before their month, have
    no delay.
    """
    names = ENROLLMENT_COLUMNS
    rows = keep_positive(enrollment.select(month_start(names["period"]).alias("period"), F.col(names["lives"]).cast("int").alias("lives"),
                                           F.col("dt_carga").cast("date").alias("loaded")), "lives")
    delay = F.greatest(F.coalesce(_months(F.col("period"), F.col("loaded")), F.lit(0)), F.lit(0))
    sums = (rows.withColumn("age", _months(F.col("period"), F.lit(seen_from))).filter("age >= 0")
            .groupBy("period", "age", delay.alias("delay")).agg(F.sum("lives").alias("lives")))
    # From here on there is one row for each month, with one entry for each delay.
    months = sums.groupBy("period", "age").agg(F.collect_list(F.struct("delay", "lives")).alias("loads"))
    last = F.greatest("age", F.array_max(F.transform("loads", lambda load: load["delay"])))
    until = lambda k: F.aggregate(F.filter("loads", lambda load: load["delay"] <= k), F.lit(0).cast("long"),
                                  lambda total, load: total + load["lives"])
    return (months.withColumn("known", F.transform(F.sequence(F.lit(0), last), lambda k: F.struct(k.alias("delay"), until(k).alias("lives"))))
            .select("period", "age", F.explode("known").alias("k")).select("period", "age", "k.delay", "k.lives"))


def expected_final_lives(known: DataFrame) -> DataFrame:
    """One row per month of ``lives_by_delay``: lives known by now, expected in the end, and over all rows of the table."""
    at = W.partitionBy("period").orderBy("delay")
    steps = known.withColumn("next", F.lead("lives").over(at)).filter("delay < age")
    growth = steps.groupBy("delay").agg(F.sum("next").alias("after"), F.sum("lives").alias("before")).select(
        "delay", F.when(F.col("before") > 0, F.col("after") / F.col("before")).otherwise(1.0).alias("growth"))
    to_come = growth.select(F.col("delay").alias("age"), F.product("growth").over(  # one row for each delay in months
        W.orderBy("delay").rowsBetween(W.currentRow, W.unboundedFollowing)).alias("factor"))
    months = known.groupBy("period", "age").agg(F.max(F.when(F.col("delay") == F.col("age"), F.col("lives"))).alias("known_lives"),
                                                F.max("lives").alias("final_lives"))
    return months.join(to_come, "age", "left").select(
        "period", "age", "known_lives", (F.col("known_lives") * F.coalesce("factor", F.lit(1.0))).alias("expected_lives"), "final_lives")
