"""Carriers as they were registered at the time: a dimension with history, and lives that take their attributes from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.history import as_of_join, version_history
from starmart.operators.keys import assign_keys
from starmart.plans.warehouse import Star

# Raw column behind each attribute of a carrier's entry.
ENTRY_COLUMNS = {"legal_name": "razao_social", "modality": "modalidade", "hq_city": "cidade", "hq_state": "uf",
                 "status": "situacao"}


def carrier_versions(changes: DataFrame) -> DataFrame:
    """Versions of every carrier's entry with the days on which they were valid, without surrogate keys."""
    typed = changes.select(F.col("registro_operadora").alias("carrier_id"),
                           *[F.col(raw).alias(name) for name, raw in ENTRY_COLUMNS.items()],
                           F.col("dt_vigencia").cast("date").alias("effective"), F.col("dt_publicacao").cast("date").alias("published"))
    return version_history(typed, "carrier_id", list(ENTRY_COLUMNS), "effective", "published")


def dim_carrier_history(changes: DataFrame) -> DataFrame:
    """Carrier dimension with one keyed row per version."""
    return assign_keys(carrier_versions(changes), ["carrier_id", "valid_from"], "carrier_version_sk")


def enrollment_as_registered(star: Star, changes: DataFrame) -> DataFrame:
    """Lives per month and carrier with the carrier's entry as it was on the first of that month."""
    lives = star.rollup("fact_enrollment", ["day", "carrier_id"], ["lives"]).withColumnRenamed("day", "month")
    entry = [*ENTRY_COLUMNS, "valid_from"]
    return as_of_join(lives, carrier_versions(changes), "carrier_id", "month", entry).select(
        "month", "carrier_id", *entry, "lives")
