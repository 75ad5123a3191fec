"""Report tables of the market and financial pages, computed on a star.

Generic shapes first (slicers, cards, breakdowns, shares, pivots, drill-down,
labels), then the named tables the dashboards show. Every table is built from
``evaluate`` or from a pre-aggregated rollup of a fact, so fact rows are
summed before any join to a dimension and never paired with each other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.config import (CLAIMS_GROUP, NORMAL_STATUS, OTHER_GROUP, PREMIUM_GROUP,
                             CRITICAL_STATUS)
from starmart.functions import exact_ratio_at_least
from starmart.operators.keys import assign_keys
from starmart.operators.scoped import Scope, attach, attach_one_row, restrict, safe_ratio, value_filter
from starmart.plans.measures import ENROLLMENT, LEDGER, _ranked, all_of, evaluate, terms_table
from starmart.plans.warehouse import DIMENSION_ATTRIBUTES, Star, dimension_of

SENT_KEYS = 4_000_000  # so many keys of a slicer, 8 bytes each, go to every task rather than the fact's rows to them
LEVELS = ("level_1", "level_2", "level_3", "level_4")
# Contract types shown as pivot columns, with their output names.
CONTRACT_TYPE_COLUMNS = (("Individual ou familiar", "individual"),
                         ("Coletivo empresarial", "corporate"),
                         ("Coletivo por adesão", "affinity"),
                         ("Não Informado", "not_informed"))
ACCOUNT_GROUP_COLUMNS = ((PREMIUM_GROUP, "premium_revenue"), (CLAIMS_GROUP, "claims_expense"),
                         (OTHER_GROUP, "other_accounts"))


# ---------------------------------------------------------------- generic shapes

def slice_fact(star: Star, fact: str, filters: Mapping[str, Sequence]) -> DataFrame:
    """Fact rows whose dimension rows pass every filter (a semi-join per dimension).

    Filters on dimensions the fact is not linked to do not reach it.
    """
    f = star.fact(fact)
    per_dim: dict[str, dict] = {}
    for col, values in filters.items():
        per_dim.setdefault(dimension_of(col), {})[col] = values
    for dim, dim_filters in per_dim.items():
        sk = DIMENSION_ATTRIBUTES[dim][0]
        if sk not in f.columns:
            continue
        keys = restrict(star.dimension(dim), dim_filters).select(sk)
        if keys.count() <= SENT_KEYS:
            keys = F.broadcast(keys)
        f = f.join(keys, sk, "left_semi")
    return f.select(*star.fact(fact).columns)


def kpi_summary(star: Star, measures: Sequence[str], filters: Mapping | None = None) -> DataFrame:
    """One row of headline measures."""
    return evaluate(star, measures, (), filters)


def breakdown(star: Star, measures: Sequence[str], by: Sequence[str],
              filters: Mapping | None = None) -> DataFrame:
    """Measures by any dimension columns, from either fact or both, under slicer filters."""
    return evaluate(star, measures, by, filters)


def share_of_total(cells: DataFrame, value: str, name: str = "share") -> DataFrame:
    """Each row's part of the total of ``value`` over all rows (a one-row total, attached)."""
    total = cells.agg(F.sum(value).alias("__total"))
    return attach_one_row(cells, total).withColumn(name, safe_ratio(value, "__total")).drop("__total")


def stacked_share(cells: DataFrame, value: str, within: Sequence[str],
                  name: str = "share") -> DataFrame:
    """Each row's part of the total of its ``within`` group (a 100% stacked bar)."""
    w = Window.partitionBy(*within)
    return cells.withColumn(name, safe_ratio(F.col(value), F.sum(value).over(w)))


def pivot_matrix(df: DataFrame, rows: Sequence[str], column: str,
                 values: Sequence[tuple[str, str]], value: str,
                 other: str | None = None) -> DataFrame:
    """Pivot ``value`` sums by ``rows`` into one column per (label, output name) of ``column``.

    With ``other``, a last column sums every label not listed. Each cell is NULL
    when no row carries its label.
    """
    labels = [v for v, _ in values]
    aggs = [F.sum(F.when(F.col(column) == F.lit(v), F.col(value))).alias(out) for v, out in values]
    if other:
        outside = ~value_filter(column, labels) | F.col(column).isNull()
        aggs.append(F.sum(F.when(outside, F.col(value))).alias(other))
    return df.groupBy(*rows).agg(*aggs)


def account_drilldown(star: Star, value: str = "change",
                      filters: Mapping | None = None) -> DataFrame:
    """Sums of ``value`` at every depth of the account hierarchy, 0 (grand total) to 4.

    A rollup over the four level columns; ``grouping_id`` tells a subtotal
    from a level whose label is NULL.
    """
    cols = list(LEVELS) + [c for c in (filters or {}) if c not in LEVELS]
    base = restrict(star.rollup(LEDGER, cols, [value]), filters)
    out = base.rollup(*LEVELS).agg(F.sum(value).alias("total_change"), F.grouping_id().alias("gid"))
    depth = F.lit(len(LEVELS)) - F.bit_count(F.col("gid"))
    return out.select(depth.cast("int").alias("depth"), *LEVELS,
                      F.col("total_change").cast("decimal(29,2)").alias("total_change"))


def format_percent(c: Column | str, grouped: bool = False) -> Column:
    """Ratio as a percentage label with two decimals; ``grouped`` adds thousands commas."""
    col = (F.col(c) if isinstance(c, str) else c).cast("double") * 100
    text = (F.format_number(col, 2) if grouped
            else F.call_function("format_number", col, F.lit("0.00")))
    return F.when(col.isNotNull(), F.concat(text, F.lit("%")))


# ---------------------------------------------------------------- financial page

def _loss_terms():
    return {"claims": ("closing", Scope(fixed=(("account_group", CLAIMS_GROUP),))),
            "premiums": ("closing", Scope(fixed=(("account_group", PREMIUM_GROUP),)))}


def critical_loss_ratio_by_carrier_year(star: Star) -> DataFrame:
    """Carriers and years whose loss ratio (exact decimal quotient) reaches the threshold."""
    t = terms_table(star, LEDGER, ["carrier_id", "year"], None, _loss_terms())
    hit = exact_ratio_at_least("claims", "premiums", star.config.loss_ratio_threshold)
    return t.where(F.coalesce(hit, F.lit(False))).select(
        "carrier_id", "year", safe_ratio("claims", "premiums").alias("loss_ratio"),
        F.lit(CRITICAL_STATUS).alias("status"))


def total_change_by_account_type_year(star: Star) -> DataFrame:
    """Sum of balance change by account type and year."""
    return evaluate(star, ["total_change"], ["account_type", "year"])


def premium_revenue_by_carrier_quarter(star: Star) -> DataFrame:
    """Premium revenue per carrier and quarter."""
    return evaluate(star, ["premium_revenue"], ["carrier_id", "year", "quarter"])


def claims_expense_by_carrier_quarter(star: Star) -> DataFrame:
    """Claims expense per carrier and quarter."""
    return evaluate(star, ["claims_expense"], ["carrier_id", "year", "quarter"])


def operating_profit_by_carrier_year(star: Star) -> DataFrame:
    """Premium revenue minus claims expense per carrier and year."""
    return evaluate(star, ["operating_profit"], ["carrier_id", "year"])


def loss_ratio_by_carrier_quarter(star: Star) -> DataFrame:
    """Claims over premiums on closing balances, per carrier and quarter."""
    return evaluate(star, ["loss_ratio"], ["carrier_id", "year", "quarter"])


def loss_ratio_flags_by_carrier(star: Star) -> DataFrame:
    """Colour and status label of each carrier's loss ratio over all periods."""
    out = evaluate(star, ["loss_ratio", "loss_ratio_color", "loss_ratio_status"], ["carrier_id"])
    return out.select("carrier_id", "loss_ratio", F.col("loss_ratio_color").alias("color"),
                      F.col("loss_ratio_status").alias("status"))


def other_expenses_by_carrier_year(star: Star) -> DataFrame:
    """Expenses outside the claims group per carrier and year."""
    return evaluate(star, ["other_expenses"], ["carrier_id", "year"])


def premium_revenue_by_account_group(star: Star) -> DataFrame:
    """Premium revenue against each account group (the fixed group replaces the grouping)."""
    return evaluate(star, ["premium_revenue"], ["account_group"])


def finance_pivot_carrier_by_group(star: Star) -> DataFrame:
    """Carriers in rows, account groups in columns, balance change in the cells."""
    base = star.rollup(LEDGER, ["carrier_id", "account_group"], ["change", "closing"])
    pivot = pivot_matrix(base, ["carrier_id"], "account_group", ACCOUNT_GROUP_COLUMNS, "change")
    ratio = evaluate(star, ["loss_ratio"], ["carrier_id"]).withColumnRenamed("carrier_id", "__cid")
    out = pivot.join(ratio, pivot["carrier_id"].eqNullSafe(ratio["__cid"]), "left")
    return out.select("carrier_id",
                      *[F.col(name).cast("decimal(29,2)").alias(name)
                        for _, name in ACCOUNT_GROUP_COLUMNS], "loss_ratio")


def finance_kpi_cards(star: Star) -> DataFrame:
    """One row of headline financial measures."""
    out = kpi_summary(star, ["total_change", "premium_revenue", "claims_expense",
                             "operating_profit", "other_expenses", "loss_ratio",
                             "loss_ratio_status"])
    return out.withColumnRenamed("loss_ratio_status", "status")


# ---------------------------------------------------------------- market page

def total_lives_by_month_state(star: Star) -> DataFrame:
    """Active lives by month and member state."""
    out = evaluate(star, ["total_lives"], ["day", "state"])
    return out.select(F.col("day").alias("month"), "state", F.col("total_lives").alias("lives"))


def modality_lives_by_year(star: Star) -> DataFrame:
    """Active lives by carrier modality and year."""
    out = evaluate(star, ["modality_lives"], ["modality", "year"])
    return out.withColumnRenamed("modality_lives", "lives")


def modality_rank_by_state(star: Star) -> DataFrame:
    """Dense rank of every carrier modality by lives within each member state."""
    return _ranked(star, ["state", "modality"], None, star.config)


def top_modality_lives_by_state(star: Star) -> DataFrame:
    """Lives of the top-ranked modalities per state; other modalities blank."""
    r = _ranked(star, ["state", "modality"], None, star.config)
    return r.select("state", "modality", "rank",
                    F.when(F.col("rank") <= star.config.top_k, F.col("lives")).alias("top_lives"))


def group_share_by_state_city(star: Star) -> DataFrame:
    """Share of lives held by the carrier group in each member city."""
    return evaluate(star, ["group_share"], ["state", "city"])


def city_sort_key(star: Star) -> DataFrame:
    """The group's share over every city of the same name, used to sort city lists."""
    out = evaluate(star, ["city_sort_key"], ["state", "city"])
    return out.withColumnRenamed("city_sort_key", "sort_key")


def city_list_order(star: Star) -> DataFrame:
    """Cities by sort key descending (NULLs last), then city, then state, numbered from 1.

    Numbered with the parallel key assigner on the negated key, so no single
    task has to sort the whole list.
    """
    keyed = city_sort_key(star).withColumn("__neg", -F.col("sort_key"))
    out = assign_keys(keyed, ["__neg", "city", "state"], "position")
    return out.select("state", "city", "sort_key", "position")


def focal_market_share_by_month(star: Star) -> DataFrame:
    """The focal carrier's share of all lives per month."""
    out = evaluate(star, ["market_share"], ["day"])
    return out.select(F.col("day").alias("month"), "market_share")


def focal_market_share_by_modality(star: Star) -> DataFrame:
    """Focal market share per modality; the denominator lifts carrier restrictions."""
    return evaluate(star, ["market_share"], ["modality"])


def focal_share_within_group_by_month(star: Star) -> DataFrame:
    """The focal carrier's share of the carrier group's lives per month."""
    out = evaluate(star, ["share_within_group"], ["day"])
    return out.select(F.col("day").alias("month"), F.col("share_within_group").alias("share"))


def focal_share_within_state_by_month(star: Star) -> DataFrame:
    """The focal carrier's lives over all lives of the focal state, per month."""
    out = evaluate(star, ["share_within_state"], ["day"])
    return out.select(F.col("day").alias("month"), F.col("share_within_state").alias("share"))


def focal_share_within_state_filtered(star: Star) -> DataFrame:
    """The focal share within the focal state under a state slicer."""
    out = evaluate(star, ["share_within_state"], (), {"state": [star.config.focal_state]})
    return out.select(F.col("share_within_state").alias("share"))


def market_share_labels(star: Star) -> DataFrame:
    """Formatted percentage labels of the focal carrier's monthly shares."""
    out = evaluate(star, ["market_share", "share_within_group"], ["day"])
    return out.select(F.col("day").alias("month"),
                      format_percent("market_share").alias("market_share_label"),
                      format_percent("share_within_group", grouped=True)
                      .alias("group_share_label"))


def group_share_by_region_month(star: Star) -> DataFrame:
    """The carrier group's share of lives by region and month."""
    group = ("carrier_group", star.config.group_label)
    t = terms_table(star, ENROLLMENT, ["region", "day"], None,
                    {"group_lives": ("lives", Scope(fixed=(group,))),
                     "lives": ("lives", Scope(lift=("carrier_group",)))})
    return t.select("region", F.col("day").alias("month"), "group_lives", "lives",
                    safe_ratio("group_lives", "lives").alias("group_share"))


def focal_market_share_by_city(star: Star) -> DataFrame:
    """The focal carrier's lives and market share in each member city."""
    focal = ("carrier_id", star.config.focal_carrier)
    t = terms_table(star, ENROLLMENT, ["state", "city"], None,
                    {"focal_lives": ("lives", Scope(fixed=(focal,))),
                     "lives": ("lives", all_of("carrier"))})
    return t.select("state", "city", "focal_lives",
                    safe_ratio("focal_lives", "lives").alias("market_share"))


def market_kpi_cards(star: Star) -> DataFrame:
    """One row of headline market measures."""
    out = kpi_summary(star, ["total_lives", "group_share", "market_share", "share_within_group",
                             "share_within_state"])
    return out


def lives_share_by_region(star: Star) -> DataFrame:
    """Each region's lives and its share of all lives."""
    cells = evaluate(star, ["total_lives"], ["region"]).withColumnRenamed("total_lives", "lives")
    return share_of_total(cells, "lives")


def modality_share_within_state(star: Star) -> DataFrame:
    """Each modality's share of the lives of its state (a stacked bar)."""
    cells = evaluate(star, ["total_lives"], ["state", "modality"]).withColumnRenamed(
        "total_lives", "lives")
    return stacked_share(cells, "lives", ["state"])


def lives_pivot_state_by_contract(star: Star) -> DataFrame:
    """Member states in rows, contract types in columns, lives in the cells."""
    base = star.rollup(ENROLLMENT, ["state", "contract_type"], ["lives"])
    return pivot_matrix(base, ["state"], "contract_type", CONTRACT_TYPE_COLUMNS, "lives",
                        other="other_types")


def region_breakdown_both_facts(star: Star) -> DataFrame:
    """Measures of both facts side by side by region."""
    out = breakdown(star, ["total_lives", "premium_revenue", "claims_expense"], ["region"])
    return out.withColumnRenamed("total_lives", "lives")


def carrier_scorecard(star: Star) -> DataFrame:
    """Lives, own market share and financial health per carrier id, from both facts."""
    market = terms_table(star, ENROLLMENT, ["carrier_id"], None,
                         {"lives": ("lives", Scope()), "all_lives": ("lives", all_of("carrier"))})
    market = market.select("carrier_id", "lives",
                           safe_ratio("lives", "all_lives").alias("market_share"))
    finance = evaluate(star, ["premium_revenue", "claims_expense", "loss_ratio",
                              "loss_ratio_status"], ["carrier_id"])
    fin = finance.select(F.col("carrier_id").alias("__cid"), "premium_revenue", "claims_expense",
                         "loss_ratio", "loss_ratio_status")
    joined = market.join(fin, market["carrier_id"].eqNullSafe(fin["__cid"]), "full")
    return joined.select(
        F.coalesce(market["carrier_id"], fin["__cid"]).alias("carrier_id"), "lives",
        "market_share", "premium_revenue", "claims_expense", "loss_ratio",
        F.coalesce(F.col("loss_ratio_status"), F.lit(NORMAL_STATUS)).alias("status"))


# ---------------------------------------------------------------- slicers

def enrollment_slice_by_product(star: Star, plan_status: str = "Ativo",
                                coverage: str = "Médico-hospitalar") -> DataFrame:
    """Enrollment fact rows under a product slicer."""
    return slice_fact(star, ENROLLMENT, {"plan_status": [plan_status], "coverage": [coverage]})


def ledger_slice_by_region(star: Star, region: str = "Nordeste",
                           account_type: str = "Despesa") -> DataFrame:
    """Ledger fact rows under a region slicer."""
    return slice_fact(star, LEDGER, {"region": [region], "account_type": [account_type]})


# ---------------------------------------------------------------- trends and rivals

def lives_change_by_carrier_month(star: Star) -> DataFrame:
    """Each carrier's lives per month next to its previous month with data, and the change.

    Lives are summed to (carrier, month) first, so the window holds one row
    per month of a carrier, however many enrollment rows that carrier has.
    The first month of a carrier has no previous lives and no change.
    """
    monthly = evaluate(star, ["total_lives"], ["carrier_id", "day"])
    w = Window.partitionBy("carrier_id").orderBy("day")
    previous = F.lag("total_lives").over(w)
    return monthly.select(
        "carrier_id", F.col("day").alias("month"), F.col("total_lives").alias("lives"),
        previous.alias("previous_lives"), (F.col("total_lives") - previous).alias("change"))


def carrier_share_rank_by_state(star: Star) -> DataFrame:
    """Every carrier's share of the lives in each member state, and its dense rank there.

    The rank orders carriers by lives, most first, within the state; a
    carrier's share is its lives over all lives of the state.
    """
    cells = evaluate(star, ["total_lives"], ["state", "carrier_id"])
    state = Window.partitionBy("state")
    ranked = Window.partitionBy("state").orderBy(F.col("total_lives").desc())
    return cells.select(
        "state", "carrier_id", F.col("total_lives").alias("lives"),
        safe_ratio(F.col("total_lives"), F.sum("total_lives").over(state)).alias("share"),
        F.dense_rank().over(ranked).cast("bigint").alias("rank"))


def loss_ratio_trend_by_carrier(star: Star) -> DataFrame:
    """Loss ratio per carrier and quarter next to the carrier's previous quarter with data.

    ``turned_critical`` marks a critical quarter whose previous quarter was
    not critical or did not exist, so a run of critical quarters is flagged once.
    """
    cells = evaluate(star, ["loss_ratio", "loss_ratio_status"], ["carrier_id", "year", "quarter"])
    w = Window.partitionBy("carrier_id").orderBy("year", "quarter")
    critical = F.col("loss_ratio_status") == F.lit(CRITICAL_STATUS)
    flagged = cells.withColumn("critical", critical)
    return flagged.select(
        "carrier_id", "year", "quarter", "loss_ratio",
        F.lag("loss_ratio").over(w).alias("previous_loss_ratio"), "critical",
        (F.col("critical") & ~F.coalesce(F.lag("critical").over(w), F.lit(False)))
        .alias("turned_critical"))


def focal_share_change_by_state_month(star: Star) -> DataFrame:
    """The focal carrier's share of lives per member state and month, against the previous month.

    Lives are summed to (state, month, carrier) before the focal carrier's
    part is taken, so each state's window holds one row per month. A month
    where the focal carrier holds no lives in a state has focal lives 0 and
    share 0, so entering or leaving a state shows as a change. The previous
    share is the state's previous month with data; the first month has none.
    """
    cells = star.rollup(ENROLLMENT, ["state", "day", "carrier_id"], ["lives"])
    focal = F.col("carrier_id") == F.lit(star.config.focal_carrier)
    monthly = cells.groupBy("state", "day").agg(
        F.sum(F.when(focal, F.col("lives")).otherwise(F.lit(0))).cast("bigint")
        .alias("focal_lives"),
        F.sum("lives").cast("bigint").alias("lives"))
    share = monthly.withColumn("share", safe_ratio("focal_lives", "lives"))
    previous = F.lag("share").over(Window.partitionBy("state").orderBy("day"))
    return share.select(
        "state", F.col("day").alias("month"), "focal_lives", "lives", "share",
        previous.alias("previous_share"), (F.col("share") - previous).alias("change"))


def member_month_costs_by_carrier_quarter(star: Star) -> DataFrame:
    """Premium revenue and claims expense per member and month, to compare carriers of any size."""
    keys = ["carrier_id", "year", "quarter"]
    lives = (star.rollup("fact_enrollment", [*keys, "month"], ["lives"]).groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("months"), F.sum("lives").alias("member_months")))

    def change_in(group: str) -> Column:
        return F.sum(F.when(F.col("account_group") == group, F.col("change"))).cast("decimal(29,2)")

    costs = (star.rollup("fact_ledger", [*keys, "account_group"], ["change"]).groupBy(*keys)
             .agg(change_in(PREMIUM_GROUP).alias("premium_revenue"), change_in(CLAIMS_GROUP).alias("claims_expense")))
    return lives.join(costs, keys, "full").select(
        *keys, F.coalesce("months", F.lit(0).cast("bigint")).alias("months"), "member_months", "premium_revenue",
        "claims_expense", safe_ratio("premium_revenue", "member_months").alias("premium_per_member_month"),
        safe_ratio("claims_expense", "member_months").alias("claims_per_member_month"))


def trailing_year_results_by_carrier(star: Star) -> DataFrame:
    """Year-to-date and trailing-year results per carrier and quarter; missing quarters don't stretch the year."""
    keys = ["carrier_id", "year", "quarter"]

    def closing_in(group: str) -> Column:
        return F.sum(F.when(F.col("account_group") == group, F.col("closing")))

    closings = (star.rollup("fact_ledger", [*keys, "account_group"], ["closing"]).groupBy(*keys)
                .agg(closing_in(CLAIMS_GROUP).alias("claims"), closing_in(PREMIUM_GROUP).alias("premiums")))
    rows = member_month_costs_by_carrier_quarter(star).join(closings, keys, "left")
    in_year = Window.partitionBy("carrier_id", "year").orderBy("quarter").rangeBetween(Window.unboundedPreceding, 0)
    four_quarters = Window.partitionBy("carrier_id").orderBy(F.col("year") * 4 + F.col("quarter")).rangeBetween(-3, 0)
    sums = ["member_months", "premium_revenue", "claims_expense"]
    return rows.select(*keys, F.count(F.lit(1)).over(four_quarters).alias("quarters"),
                       *[F.sum(c).over(in_year).alias(f"{c}_ytd") for c in sums], *[F.sum(c).over(four_quarters).alias(f"{c}_12m") for c in sums],
                       safe_ratio(F.sum("claims").over(four_quarters), F.sum("premiums").over(four_quarters)).alias("loss_ratio_12m"))


def municipality_map(enrollment: DataFrame) -> DataFrame:
    """Lives per municipality code and month of staged enrollment, with the code's most frequent city and state name."""
    rows = enrollment.groupBy("period", "city_code", "city", "state").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lives").alias("lives"))

    def label(name: str) -> DataFrame:
        counts = rows.where(F.col(name).isNotNull()).groupBy("city_code", name).agg(F.sum("n").alias("n"))
        return counts.groupBy("city_code").agg(F.min_by(name, F.struct(-F.col("n"), F.col(name))).alias(name))

    cells = rows.groupBy("period", "city_code").agg(F.sum("lives").alias("lives"))
    cells = stacked_share(cells, "lives", ["period"])
    for name in ("city", "state"):
        cells = attach(cells, label(name), ["city_code"])
    return cells.select("period", "city_code", "city", "state", "lives", "share")
