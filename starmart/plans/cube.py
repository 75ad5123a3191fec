"""Lives, carriers and plans for every combination of the market page's dimensions, ready to be looked up.

Cells of all dimensions are summed once. They hold a sketch of their plan codes
(HyperLogLog), so any grouping of them can be counted without the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.scoped import attach
from starmart.plans.warehouse import Star

DIMENSIONS = ["month", "region", "modality", "carrier_group", "contract_type"]
SKETCH_BITS = 12  # 4,096 registers: a standard error of 1.6 %


def market_cells(star: Star) -> DataFrame:
    """Lives and plan sketch per carrier and combination of all dimensions."""
    attributes = ["region", "modality", "carrier_group", "carrier_id"]
    fact = star.fact_enrollment.groupBy("date_sk", "carrier_sk", "product_sk", "location_sk").agg(F.sum("lives").alias("lives"))
    rows = star.attributes(fact, ["day", *attributes, "contract_type", "plan_code"], "fact_enrollment").withColumnRenamed("day", "month")
    return rows.groupBy(*DIMENSIONS, "carrier_id").agg(
        F.sum("lives").alias("lives"), F.hll_sketch_agg("plan_code", F.lit(SKETCH_BITS)).alias("plan_sketch"))


def market_cube(cells: DataFrame) -> DataFrame:
    """One row per combination of values in each of the 32 groupings of stored ``market_cells``.

    ``grouping`` names the dimensions grouped by; the others are null. ``plans``
    is an estimate, ``carriers`` is exact.

    Sketches are merged over carriers first: the cells left are as few as the
    dimensions have combinations, and only they are repeated for each grouping.
    """
    def name(k: int, dimension: str) -> Column:  # the first dimension is the highest bit, set where it is left out
        left_out = F.shiftright(F.grouping_id(), len(DIMENSIONS) - 1 - k).bitwiseAND(F.lit(1))
        return F.when(left_out == 0, F.lit(dimension))

    grouping = F.concat_ws(",", *[name(k, d) for k, d in enumerate(DIMENSIONS)]).alias("grouping")
    merged = cells.groupBy(*DIMENSIONS).agg(F.sum("lives").alias("lives"), F.hll_union_agg("plan_sketch").alias("plan_sketch"))
    found = merged.cube(*DIMENSIONS).agg(
        grouping, F.sum("lives").alias("lives"), F.hll_sketch_estimate(F.hll_union_agg("plan_sketch")).alias("plans"))
    carriers = cells.cube(*DIMENSIONS).agg(grouping, F.count_distinct("carrier_id").alias("carriers"))
    return attach(found, carriers, ["grouping", *DIMENSIONS]).select("grouping", *DIMENSIONS, "lives", "carriers", "plans")
