"""What a new publication of the star changed, row by row, whatever the surrogate keys are."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.warehouse import Star

# The columns that name a row of each table.
NATURAL_KEYS = {
    "dim_calendar": ["day"], "dim_carrier": ["carrier_id"], "dim_location": ["state", "city"], "dim_product": ["plan_code"],
    "dim_account": ["account_code"], "fact_ledger": ["day", "carrier_id", "account_code", "state", "city"],
    "fact_enrollment": ["day", "carrier_id", "plan_code", "state", "city"],
}


def natural_rows(star: Star, table: str) -> DataFrame:
    """A table of the star without surrogate keys; those of a fact are replaced by natural keys."""
    rows = star.tables()[table]
    if table.startswith("fact_"):
        rows = star.attributes(table, NATURAL_KEYS[table])
    return rows.drop(*[c for c in rows.columns if c.endswith("_sk")])


def row_differences(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows counted by ``kind``: same, changed, removed or added, with the ``row`` as JSON unless it is the same.

    Rows pair one to one, repeats included: first equal rows, then rows of equal
    ``keys``. A changed row is listed as it was (``side`` before) and as it is
    (after). Null equals null.
    """
    both = before.select("*", F.lit(1).alias("__b"), F.lit(0).alias("__a")).unionByName(
        after.select("*", F.lit(0).alias("__b"), F.lit(1).alias("__a")))
    counted = both.groupBy(*before.columns).agg(F.sum("__b").alias("__b"), F.sum("__a").alias("__a"))
    same = counted.select(F.lit("same").alias("kind"), F.lit(None).cast("string").alias("side"), F.lit(None).cast("string").alias("row"),
                          F.least("__b", "__a").alias("n")).where("n > 0").groupBy("kind", "side", "row").agg(F.sum("n").alias("n"))
    side = F.when(F.col("__b") > F.col("__a"), "before").otherwise("after")
    rest = counted.where("__b != __a").select(*keys, side.alias("side"), F.to_json(F.struct(*before.columns)).alias("row"),
                                              F.abs(F.col("__b") - F.col("__a")).alias("n"))
    # Of the rest with equal keys, as many rows are changed as the smaller side has.
    by_key, own = Window.partitionBy(*keys), Window.partitionBy(*keys, "side").orderBy("row")
    of = lambda name: F.sum(F.when(F.col("side") == name, F.col("n")).otherwise(0)).over(by_key)
    until = F.sum("n").over(own.rowsBetween(Window.unboundedPreceding, 0))
    placed = rest.select("*", F.least(of("before"), of("after")).alias("pairs"), until.alias("until"))
    changed = F.greatest(F.lit(0), F.least("n", F.col("pairs") - F.col("until") + F.col("n")))
    alone = F.when(F.col("side") == "before", "removed").otherwise("added")
    kinds = F.array(F.struct(F.lit("changed").alias("kind"), changed.alias("n")), F.struct(alone.alias("kind"), (F.col("n") - changed).alias("n")))
    return same.unionByName(placed.select("side", "row", F.explode(kinds).alias("k")).select("k.kind", "side", "row", "k.n").where("n > 0"))


def star_differences(before: Star, after: Star) -> DataFrame:
    """``row_differences`` of all seven tables, with their ``table_name``."""
    return functools.reduce(DataFrame.unionByName, [
        row_differences(natural_rows(before, table), natural_rows(after, table), keys).select(F.lit(table).alias("table_name"), "*")
        for table, keys in NATURAL_KEYS.items()])


def difference_summary(differences: DataFrame) -> DataFrame:
    """One row per table with its rows before and after, and how many are the same, changed, removed and added."""
    def rows(*kinds: str, side: str | None = None):
        held = F.col("kind").isin(*kinds) & (F.lit(True) if side is None else F.coalesce(F.col("side") == side, F.lit(True)))
        return F.coalesce(F.sum(F.when(held, F.col("n"))), F.lit(0)).cast("bigint")

    named = differences.sparkSession.createDataFrame([(t,) for t in NATURAL_KEYS], "table_name string")
    return named.join(differences, "table_name", "left").groupBy("table_name").agg(
        rows("same", "changed", "removed", side="before").alias("rows_before"), rows("same", "changed", "added", side="after").alias("rows_after"),
        rows("same").alias("same"), rows("changed", side="before").alias("changed"), rows("removed").alias("removed"), rows("added").alias("added"))
