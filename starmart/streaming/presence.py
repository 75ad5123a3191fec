"""Where carriers enter, leave and re-enter the market, kept current while enrollment files keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.stretches import months_of, stretches
from starmart.plans.staging import stage_enrollment
from starmart.sources.versions import read_newest
from starmart.streaming.tables import file_stream, finished, keep_table

PLACE = ["carrier_id", "city_code"]


def monthly_presence(staged: DataFrame) -> DataFrame:
    """Lives per carrier, municipality and month; a null municipality is one of its own."""
    return staged.where("period IS NOT NULL").groupBy(*PLACE, "period").agg(F.sum("lives").alias("lives"))


def presence_stretches(presence: DataFrame) -> DataFrame:
    """Unbroken stretches of months with members per carrier and municipality, from ``monthly_presence``.

    ``months_away`` counts the months since the stretch before; ``still_present``
    tells whether the stretch reaches the latest month of any carrier.
    """
    found = stretches(presence, PLACE, months_of("period"), [
        F.min("period").alias("first_month"), F.max("period").alias("last_month"), F.count(F.lit(1)).cast("int").alias("months"),
        F.min_by("lives", "period").alias("lives_first"), F.max_by("lives", "period").alias("lives_last")], "months_away")
    latest = presence.agg(F.max("period").alias("latest"))  # one row
    return (found.crossJoin(F.broadcast(latest)).withColumn("still_present", F.col("last_month") == F.col("latest"))
            .select(*PLACE, "first_month", "last_month", "months", "lives_first", "lives_last", "months_away", "still_present"))


def run_presence(spark: SparkSession, source_dir: str, file_glob: str, folder: str) -> DataFrame:
    """Read the files that arrived since the last run, and return the stretches as they are now.

    The state holds a row per carrier, municipality and month. Late rows count, and may join two stretches.
    """
    stream = monthly_presence(stage_enrollment(file_stream(spark, source_dir, file_glob)))
    finished(keep_table(stream, f"{folder}/presence", f"{folder}/checkpoint", lambda totals, _: presence_stretches(totals)))
    return read_newest(spark, f"{folder}/presence")
