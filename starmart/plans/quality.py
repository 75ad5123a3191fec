"""Data-quality reports: what the star silently drops, multiplies or miscounts.

The star's inner joins drop rows without a match and its dimensions can hold
one key several times; these reports make both visible. Each lookup is a
left join against the *distinct* keys of a dimension, so no check multiplies
the rows it counts.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.config import INCOME_STATEMENT_PREFIXES
from starmart.functions import title_case
from starmart.operators.filters import keep_prefixes
from starmart.operators.hierarchy import keep_leaves, proper_prefixes
from starmart.operators.scoped import attach_one_row
from starmart.plans.warehouse import ENROLLMENT_GRAIN, Star, carrier_locations, dealt_by_grain


def _lookup(df: DataFrame, keys: DataFrame, pairs: list[tuple[str, str]], name: str) -> DataFrame:
    """Add boolean ``name``: the row's values equal some key row (NULL never matches)."""
    k = keys.select(*[F.col(kc).alias(f"__k{i}") for i, (_, kc) in enumerate(pairs)]).distinct()
    k = k.withColumn(name, F.lit(True))
    cond = None
    for i, (dc, _) in enumerate(pairs):
        term = df[dc] == k[f"__k{i}"]
        cond = term if cond is None else cond & term
    out = df.join(k, cond, "left").drop(*[f"__k{i}" for i in range(len(pairs))])
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def _first_failure(checks: list[tuple[str, str]]) -> Column:
    expr = None
    for flag, reason in checks:
        cond = ~F.col(flag)
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit("kept"))


def ledger_join_losses(ledger: DataFrame, calendar: DataFrame, carrier: DataFrame,
                       account: DataFrame, location: DataFrame) -> DataFrame:
    """Leaf ledger rows and closing amounts by the first lookup that drops them from the fact."""
    leaves = keep_leaves(ledger, "account_code", ["carrier_id", "period"])
    rows = leaves.select("period", "carrier_id", "account_code", "closing")
    rows = _lookup(rows, calendar, [("period", "day")], "in_calendar")
    rows = _lookup(rows, carrier, [("carrier_id", "carrier_id")], "known_carrier")
    rows = _lookup(rows, account, [("account_code", "account_code")], "income_account")
    located = carrier_locations(carrier, location)
    rows = _lookup(rows, located, [("carrier_id", "carrier_id")], "located")
    reason = _first_failure([("in_calendar", "period_outside_calendar"),
                             ("known_carrier", "unknown_carrier"),
                             ("income_account", "account_not_income"),
                             ("located", "no_location")])
    return (rows.withColumn("reason", reason).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("closing").cast("decimal(28,2)").alias("closing")))


def _enrollment_reasons(enrollment: DataFrame, calendar: DataFrame, carrier: DataFrame,
                        product: DataFrame, location: DataFrame) -> DataFrame:
    """Staged rows and lives per natural key, with the first lookup that drops them or 'kept'."""
    rows = dealt_by_grain(enrollment).groupBy(*ENROLLMENT_GRAIN).agg(F.count(F.lit(1)).alias("rows"), F.sum("lives").alias("lives"))
    rows = _lookup(rows, calendar, [("period", "day")], "in_calendar")
    rows = _lookup(rows, carrier, [("carrier_id", "carrier_id")], "known_carrier")
    rows = _lookup(rows, product, [("plan_code", "plan_code")], "known_plan")
    rows = _lookup(rows, location, [("state", "state"), ("city", "city")], "known_location")
    return rows.withColumn("reason", _first_failure([("in_calendar", "period_outside_calendar"),
                                                     ("known_carrier", "unknown_carrier"),
                                                     ("known_plan", "unknown_plan"),
                                                     ("known_location", "unknown_location")]))


def enrollment_join_losses(enrollment: DataFrame, calendar: DataFrame, carrier: DataFrame,
                           product: DataFrame, location: DataFrame) -> DataFrame:
    """Staged enrollment rows and lives by the first lookup that drops them from the fact."""
    return (_enrollment_reasons(enrollment, calendar, carrier, product, location).groupBy("reason")
            .agg(F.sum("rows").alias("rows"), F.sum("lives").cast("bigint").alias("lives")))


def enrollment_reconciliation_by_carrier(enrollment: DataFrame, star: Star) -> DataFrame:
    """Each carrier's lives from source to fact: dropped by a lookup, or counted again by a repeated key."""
    none = F.lit(0).cast("bigint")
    staged = (_enrollment_reasons(enrollment, star.calendar, star.carrier, star.product, star.location)
              .groupBy("carrier_id")
              .agg(F.sum("lives").alias("source_lives"),
                   F.coalesce(F.sum(F.when(F.col("reason") != "kept", F.col("lives"))), none).alias("dropped_lives")))
    stored = star.rollup("fact_enrollment", ["carrier_id"], ["lives"])
    fact = F.coalesce("lives", none)
    return staged.join(stored, "carrier_id", "left").select(
        "carrier_id", "source_lives", "dropped_lives",
        (fact - (F.col("source_lives") - F.col("dropped_lives"))).alias("repeated_lives"), fact.alias("fact_lives"))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Every column of the tables in stored order: its type, NULLs and exact number of different values."""
    profiles = [df.agg(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.lit(i).alias("position"), F.lit(column).alias("column_name"),
                 F.lit(kind).alias("data_type"), F.count_if(F.col(column).isNull()).alias("nulls"),
                 F.count_distinct(column).alias("distinct_values"))
        for i, (column, kind) in enumerate(df.dtypes, start=1)]).alias("columns")) for name, df in tables.items()]
    return functools.reduce(DataFrame.unionByName, profiles).select(F.inline("columns"))


def account_label_variants(ledger: DataFrame, account: DataFrame) -> DataFrame:
    """Income-statement codes with two or more title-cased descriptions (NULL counts as one)."""
    income = keep_prefixes(ledger, "account_code", INCOME_STATEMENT_PREFIXES)
    labels = income.select("account_code", title_case("description").alias("d"))
    variants = (labels.groupBy("account_code")
                .agg((F.count_distinct("d") + F.max(F.col("d").isNull().cast("int")))
                     .cast("bigint").alias("descriptions"))
                .where(F.col("descriptions") >= 2))
    dim_rows = account.groupBy("account_code").agg(F.count(F.lit(1)).alias("dimension_rows"))
    out = variants.join(dim_rows, "account_code", "left")
    return out.select("account_code", "descriptions",
                      F.coalesce("dimension_rows", F.lit(0)).cast("bigint").alias("dimension_rows"))


def plan_code_collisions(products: DataFrame) -> DataFrame:
    """Plan codes listed in two or more catalog rows, with the number of distinct carriers."""
    return (products.where(F.col("plan_code").isNotNull()).groupBy("plan_code")
            .agg(F.count(F.lit(1)).alias("product_rows"),
                 F.count_distinct("carrier_id").alias("carriers"))
            .where(F.col("product_rows") >= 2)
            .select("plan_code", F.col("product_rows").cast("bigint"),
                    F.col("carriers").cast("bigint")))


def city_spelling_variants(location: DataFrame) -> DataFrame:
    """(state, title-cased city) pairs spelled two or more ways in the location dimension."""
    return (location.where(F.col("city").isNotNull())
            .select("state", "city", title_case("city").alias("normalized_city"))
            .groupBy("state", "normalized_city")
            .agg(F.count_distinct("city").cast("bigint").alias("spellings"))
            .where(F.col("spellings") >= 2))


def top_level_rows(df: DataFrame, code: str, within: list[str]) -> DataFrame:
    """Rows none of whose proper prefixes is the code of a row in the same group."""
    codes = df.select(*within, F.col(code).alias("__anc")).distinct()
    prefixes = (df.select(*within, code,
                          F.explode(proper_prefixes(code)).alias("__anc"))
                .where(F.length("__anc") > 0))
    has_ancestor = prefixes.join(codes, within + ["__anc"], "left_semi").select(
        *within, code).distinct()
    return df.join(has_ancestor, within + [code], "left_anti")


def leaf_root_reconciliation(ledger: DataFrame) -> DataFrame:
    """Per carrier and period: summed closing of leaf rows against that of top-level rows."""
    keys = ["carrier_id", "period"]
    rows = ledger.where(F.col("carrier_id").isNotNull() & F.col("period").isNotNull()
                        & F.col("account_code").isNotNull())
    leaves = keep_leaves(rows, "account_code", keys).groupBy(*keys).agg(
        F.sum("closing").alias("leaf_closing"))
    tops = top_level_rows(rows, "account_code", keys).groupBy(*keys).agg(
        F.sum("closing").alias("top_closing"))
    out = leaves.join(tops, keys, "full")
    diff = F.col("leaf_closing") - F.col("top_closing")
    return out.select(
        *keys, F.col("leaf_closing").cast("decimal(28,2)").alias("leaf_closing"),
        F.col("top_closing").cast("decimal(28,2)").alias("top_closing"),
        diff.cast("decimal(29,2)").alias("difference"),
        (diff == 0).alias("balanced"))


def _fact_key_check(table: str, fact: DataFrame, column: str, dim: DataFrame,
                    dim_key: str) -> DataFrame:
    per_value = fact.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    matches = dim.groupBy(F.col(dim_key).alias("__dk")).agg(F.count(F.lit(1)).alias("m"))
    joined = per_value.join(matches, per_value[column] == matches["__dk"], "left")
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("m").isNull(), F.col("n"))), F.lit(0)).alias("unmatched"),
        F.coalesce(F.sum(F.when(F.col("m") > 1, F.col("n"))), F.lit(0)).alias("repeated"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
             *[F.col(c).cast("bigint").alias(c) for c in ("rows", "unmatched", "repeated")])


def _dimension_key_check(table: str, dim: DataFrame, key: str) -> DataFrame:
    per_value = dim.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("distinct_all"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeated"),
    )
    # Values inside 1..rows, counted once each; the rest of 1..rows is missing.
    in_range = attach_one_row(per_value, stats.select(F.col("rows").alias("__rows"))).where(
        (F.col(key) >= 1) & (F.col(key) <= F.col("__rows"))).agg(
        F.count(F.lit(1)).alias("present"))
    return attach_one_row(stats, in_range).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("present")).cast("bigint").alias("unmatched"),
        F.col("repeated").cast("bigint").alias("repeated"))


def star_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Unmatched and repeated keys of both facts, and gaps or repeats in dimension keys."""
    dims = {"date_sk": "dim_calendar", "carrier_sk": "dim_carrier",
            "location_sk": "dim_location", "product_sk": "dim_product",
            "account_sk": "dim_account"}
    parts = []
    for fact, keys in (("fact_ledger", ("date_sk", "carrier_sk", "account_sk", "location_sk")),
                       ("fact_enrollment", ("date_sk", "carrier_sk", "product_sk",
                                            "location_sk"))):
        for k in keys:
            parts.append(_fact_key_check(fact, tables[fact], k, tables[dims[k]], k))
    for k, dim in dims.items():
        parts.append(_dimension_key_check(dim, tables[dim], k))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
