"""The enrollment fact stored month by month, so that a delivery rewrites only the months that it touches.

Under one folder lie the dimensions, the fact with a partition for each month,
and the rows loaded so far, summed to their natural grain and kept apart by
delivery. A delivery adds its rows to those loaded before; the months for which
it has rows are then built again from all rows loaded for them, and replace
their partitions. Cities seen for the first time are appended to the location
dimension, whose keys never change, so the untouched months stay right.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import REGIONS, UNKNOWN_REGION, WarehouseConfig
from starmart.functions import map_values
from starmart.operators.keys import assign_keys
from starmart.plans.warehouse import (RawTables, dim_calendar, dim_carrier, dim_location, enrollment_grain,
                                      fact_enrollment, keyed_products)
from starmart.plans.staging import stage_carriers, stage_enrollment, stage_products
from starmart.sources.versions import publish

FIRST_LOAD = "first"
LOADED = "carrier_id string, plan_code string, state string, city string, lives bigint, delivery string, period date"
FACT = "carrier_sk bigint, product_sk bigint, location_sk bigint, lives bigint, date_sk bigint"


def _write_loaded(enrollment: DataFrame, root: str, delivery: str) -> None:
    """Store the staged rows of a delivery by month, in place of what was stored of it before."""
    (enrollment_grain(enrollment).where(F.col("period").isNotNull()).repartition("period")
     .write.mode("overwrite").partitionBy("period").parquet(f"{root}/loaded/delivery={delivery}"))


def loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows loaded so far, by delivery and month."""
    return spark.read.schema(LOADED).parquet(f"{root}/loaded")


def published_fact(spark: SparkSession, root: str) -> DataFrame:
    """The enrollment fact as published."""
    return spark.read.schema(FACT).parquet(f"{root}/fact_enrollment").select(
        "date_sk", "carrier_sk", "product_sk", "location_sk", "lives")


def _months_of(rows: DataFrame) -> set[dt.date]:
    return {r["period"] for r in rows.select("period").distinct().collect()}  # one row for each month


def _write_months(spark: SparkSession, root: str, months: set[dt.date], config: WarehouseConfig) -> None:
    """Build the fact of the given months from all rows loaded for them, and replace just these partitions."""
    tables = {name: spark.read.parquet(f"{root}/{name}") for name in ("dim_calendar", "dim_carrier", "product_keys", "dim_location")}
    rows = loaded_rows(spark, root).where(F.col("period").isin(sorted(months)))
    fact = fact_enrollment(enrollment_grain(rows), tables["dim_calendar"], tables["dim_carrier"], tables["product_keys"], tables["dim_location"],
                           config.product_key_with_carrier)
    path, fact = f"{root}/fact_enrollment", publish(fact, f"{root}/rebuilt")
    (fact.repartition("date_sk", F.pmod(F.xxhash64("carrier_sk", "product_sk", "location_sk"), F.lit(8)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date_sk").parquet(path))
    # A month left without rows writes no partition, so its old one is replaced by an empty table.
    days = {r["date_sk"] for r in tables["dim_calendar"].where(F.col("day").isin(sorted(months))).collect()}
    for day in days - {r["date_sk"] for r in fact.select("date_sk").distinct().collect()}:
        published_fact(spark, root).limit(0).drop("date_sk").write.mode("overwrite").parquet(f"{path}/date_sk={day}")


def publish_months(spark: SparkSession, raw: RawTables, root: str, config: WarehouseConfig = WarehouseConfig()) -> None:
    """Publish the enrollment fact of the raw tables and its dimensions under ``root``, which must be new."""
    carriers = stage_carriers(raw.carriers)
    _write_loaded(stage_enrollment(raw.enrollment, id_width=config.id_width), root, FIRST_LOAD)
    rows = loaded_rows(spark, root)
    dim_calendar(spark, config.calendar_start, config.calendar_end).write.parquet(f"{root}/dim_calendar")
    dim_carrier(carriers, config).write.parquet(f"{root}/dim_carrier")
    keyed_products(stage_products(raw.products)).write.parquet(f"{root}/product_keys")
    dim_location(rows, carriers, config.normalize_cities).write.parquet(f"{root}/dim_location")
    _write_months(spark, root, _months_of(rows), config)


def _add_locations(spark: SparkSession, root: str, months: set[dt.date]) -> None:
    """Append the places that the location dimension lacks, with keys after those in use."""
    known = spark.read.parquet(f"{root}/dim_location")
    seen = loaded_rows(spark, root).where(F.col("period").isin(sorted(months)) & F.col("state").isNotNull()).select("state", "city").distinct()
    same = seen["state"].eqNullSafe(known["state"]) & seen["city"].eqNullSafe(known["city"])
    last = known.agg(F.coalesce(F.max("location_sk"), F.lit(0))).first()[0]
    added = assign_keys(seen.join(known, same, "left_anti"), ["state", "city"], "location_sk")
    added.select((F.col("location_sk") + last).alias("location_sk"), "state", "city",
                 map_values("state", REGIONS, UNKNOWN_REGION).alias("region")).write.mode("append").parquet(f"{root}/dim_location")


def _lives_by_month(spark: SparkSession, root: str) -> dict[dt.date, int]:
    lives = published_fact(spark, root).groupBy("date_sk").agg(F.sum("lives").alias("lives"))
    return dict(lives.join(spark.read.parquet(f"{root}/dim_calendar"), "date_sk").select("day", "lives").collect())


def apply_delivery(spark: SparkSession, root: str, enrollment: DataFrame, delivery: str,
                   config: WarehouseConfig = WarehouseConfig()) -> DataFrame:
    """Add the raw enrollment rows of a delivery to the fact under ``root`` and report the lives of every month.

    ``delivery`` names the delivery, by its day for instance. Applied again under
    its name, it takes the place of its earlier rows, so a repeated or broken-off
    run does no harm, and a corrected delivery corrects its months. Returns
    ``month``, ``lives_before``, ``lives_after``, ``change`` and whether the month
    was ``rebuilt``. One delivery may be applied at a time.
    """
    before = _lives_by_month(spark, root)
    dropped = _months_of(loaded_rows(spark, root).where(F.col("delivery") == delivery))
    _write_loaded(stage_enrollment(enrollment, id_width=config.id_width), root, delivery)
    held = _months_of(loaded_rows(spark, root).where(F.col("delivery") == delivery))
    if held | dropped:
        _add_locations(spark, root, held)
        _write_months(spark, root, held | dropped, config)
    after = _lives_by_month(spark, root)
    rows = [(m, before.get(m), after.get(m), (after.get(m) or 0) - (before.get(m) or 0), m in held | dropped)
            for m in sorted(before.keys() | after.keys())]
    return spark.createDataFrame(rows, "month date, lives_before bigint, lives_after bigint, change bigint, rebuilt boolean")
