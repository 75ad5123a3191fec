"""The seventeen report measures of the warehouse, evaluable under any grouping and filters.

A measure is one or more scoped sums over a fact (see
``starmart.operators.scoped``) combined into a value. ``evaluate`` computes
any set of measures for the cells of a grouping, with dimension filters;
measures of both facts can be mixed as long as the grouping columns belong
to dimensions both facts share (calendar, carrier, location).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.config import (CLAIMS_GROUP, CRITICAL_COLOR, CRITICAL_STATUS, EXPENSE_TYPE,
                             NORMAL_COLOR, NORMAL_STATUS, OTHER_GROUP, PREMIUM_GROUP,
                             WarehouseConfig)
from starmart.functions import exact_ratio_at_least
from starmart.operators.scoped import (Scope, attach, attach_one_row, report_cells, restrict,
                                       safe_ratio, scoped_sums)
from starmart.plans.warehouse import DIMENSION_ATTRIBUTES, FACT_DIMENSIONS, Star, dimension_of

ENROLLMENT = "fact_enrollment"
LEDGER = "fact_ledger"


def dimension_columns(dim: str) -> tuple[str, ...]:
    return DIMENSION_ATTRIBUTES[dim][1]


def all_of(dim: str, *extra: tuple[str, object]) -> Scope:
    """Lift every restriction of a dimension, then apply ``extra`` equalities."""
    return Scope(fixed=tuple(extra), lift=dimension_columns(dim))


def all_except(dim: str, keep: Sequence[str], *extra: tuple[str, object],
               lift: Sequence[str] = ()) -> Scope:
    """Lift a dimension's restrictions except on ``keep``."""
    return Scope(fixed=tuple(extra),
                 lift=tuple(c for c in dimension_columns(dim) if c not in keep) + tuple(lift))


@dataclass(frozen=True)
class Measure:
    """Scoped sums over one fact and how they combine into the measure's value."""

    fact: str
    terms: Mapping[str, tuple[str, Scope]]
    combine: Callable[[Mapping[str, Column]], Column]
    description: str


def _difference(a: Column, b: Column) -> Column:
    """a - b with a NULL side counting as 0; NULL only when both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0)))


def measure_definitions(config: WarehouseConfig = WarehouseConfig()) -> dict[str, Measure]:
    """All measures by name, with the focal carrier, group, state and threshold of ``config``."""
    premium = ("account_group", PREMIUM_GROUP)
    claims = ("account_group", CLAIMS_GROUP)
    group = ("carrier_group", config.group_label)
    focal = ("carrier_id", config.focal_carrier)
    threshold = config.loss_ratio_threshold

    def critical(t):
        return F.coalesce(exact_ratio_at_least(t["claims"], t["premiums"], threshold), F.lit(False))

    loss_terms = {"claims": ("closing", Scope(fixed=(claims,))),
                  "premiums": ("closing", Scope(fixed=(premium,)))}
    return {
        "total_lives": Measure(ENROLLMENT, {"lives": ("lives", Scope())},
                               lambda t: t["lives"], "Sum of active lives."),
        "total_change": Measure(LEDGER, {"change": ("change", Scope())},
                                lambda t: t["change"],
                                "Sum of balance change; expenses are added, not netted."),
        "premium_revenue": Measure(LEDGER, {"v": ("change", Scope(fixed=(premium,)))},
                                   lambda t: t["v"], "Balance change in the premium group."),
        "claims_expense": Measure(LEDGER, {"v": ("change", Scope(fixed=(claims,)))},
                                  lambda t: t["v"], "Balance change in the claims group."),
        "operating_profit": Measure(
            LEDGER, {"revenue": ("change", Scope(fixed=(premium,))),
                     "claims": ("change", Scope(fixed=(claims,)))},
            lambda t: _difference(t["revenue"], t["claims"]),
            "Premium revenue minus claims expense; other expenses are not subtracted."),
        "loss_ratio": Measure(LEDGER, loss_terms,
                              lambda t: safe_ratio(t["claims"], t["premiums"]),
                              "Claims over premiums on closing balances."),
        "loss_ratio_color": Measure(
            LEDGER, loss_terms,
            lambda t: F.when(critical(t), F.lit(CRITICAL_COLOR)).otherwise(F.lit(NORMAL_COLOR)),
            "Red at or above the threshold, green otherwise (blank ratios too)."),
        "loss_ratio_status": Measure(
            LEDGER, loss_terms,
            lambda t: F.when(critical(t), F.lit(CRITICAL_STATUS)).otherwise(F.lit(NORMAL_STATUS)),
            "Critical at or above the threshold, normal otherwise (blank ratios too)."),
        "other_expenses": Measure(
            LEDGER, {"v": ("change", Scope(fixed=(("account_type", EXPENSE_TYPE),
                                                  ("account_group", OTHER_GROUP))))},
            lambda t: t["v"], "Change in expense accounts outside the claims group."),
        "modality_lives": Measure(ENROLLMENT, {"lives": ("lives", Scope())},
                                  lambda t: t["lives"], "Lives, normally grouped by modality."),
        "modality_rank": Measure(ENROLLMENT, {"lives": ("lives", Scope())},
                                 lambda t: t["rank"],
                                 "Dense rank by lives among all modalities."),
        "top_modality_lives": Measure(
            ENROLLMENT, {"lives": ("lives", Scope())},
            lambda t: F.when(t["rank"] <= config.top_k, t["lives"]),
            "Lives when the modality's dense rank is within the top k."),
        "group_share": Measure(
            ENROLLMENT, {"num": ("lives", Scope(fixed=(group,))),
                         "den": ("lives", Scope(lift=("carrier_group",)))},
            lambda t: safe_ratio(t["num"], t["den"]),
            "The carrier group's lives over the lives of all groups."),
        "city_sort_key": Measure(
            ENROLLMENT, {"num": ("lives", all_except("location", ["city"], group)),
                         "den": ("lives", all_except("location", ["city"],
                                                     lift=("carrier_group",)))},
            lambda t: safe_ratio(t["num"], t["den"]),
            "Group share over every city of the same name, in any state."),
        "market_share": Measure(
            ENROLLMENT, {"num": ("lives", Scope(fixed=(focal,))),
                         "den": ("lives", all_of("carrier"))},
            lambda t: safe_ratio(t["num"], t["den"]),
            "Focal carrier's lives over lives with every carrier restriction lifted."),
        "share_within_group": Measure(
            ENROLLMENT, {"num": ("lives", Scope(fixed=(focal,))),
                         "den": ("lives", all_of("carrier", group))},
            lambda t: safe_ratio(t["num"], t["den"]),
            "Focal carrier's lives over the carrier group's lives."),
        "share_within_state": Measure(
            ENROLLMENT, {"num": ("lives", Scope(fixed=(focal,))),
                         "den": ("lives", Scope(fixed=(("state", config.focal_state),),
                                                lift=dimension_columns("carrier")))},
            lambda t: safe_ratio(t["num"], t["den"]),
            "Focal carrier's lives over all lives in the focal state."),
    }


MEASURE_NAMES = tuple(measure_definitions())
RANKED = ("modality_rank", "top_modality_lives")


def _sum_type(star: Star, fact: str, value: str) -> str:
    dt = star.fact(fact).schema[value].dataType
    if isinstance(dt, DecimalType):
        return f"decimal({min(38, dt.precision + 10)},{dt.scale})"
    return "bigint"


def _base(star: Star, fact: str, by: Sequence[str], filters: Mapping | None,
          terms: Mapping[str, tuple[str, Scope]]) -> DataFrame:
    cols: list[str] = []
    for c in [*by, *(filters or {})]:
        if c not in cols:
            cols.append(c)
    # Of a column that terms only compare with fixed values, no other value is told apart.
    compared: dict[str, set] = {}
    for _, scope in terms.values():
        for c, value in scope.fixed:
            if c not in cols:
                compared.setdefault(c, set()).add(value)
    values = sorted({v for v, _ in terms.values()})
    return star.rollup(fact, [*cols, *sorted(compared)], values, compared)


def _linked(fact: str, filters: Mapping | None) -> dict:
    """Filters that reach the fact: those on dimensions it is linked to."""
    return {c: v for c, v in (filters or {}).items()
            if dimension_of(c) in FACT_DIMENSIONS[fact]}


def _check_by(fact: str, by: Sequence[str]) -> None:
    for c in by:
        if dimension_of(c) not in FACT_DIMENSIONS[fact]:
            raise KeyError(f"{fact} cannot be grouped by {c!r}")


def terms_table(star: Star, fact: str, by: Sequence[str], filters: Mapping | None,
                terms: Mapping[str, tuple[str, Scope]]) -> DataFrame:
    """Cells of ``by`` present in the filtered fact, with one typed column per term."""
    _check_by(fact, by)
    filters = _linked(fact, filters)
    base = _base(star, fact, by, filters, terms)
    out = scoped_sums(base, by, filters, terms)
    for name, (value, _) in terms.items():
        out = out.withColumn(name, F.col(name).cast(_sum_type(star, fact, value)))
    return out


def _ranked(star: Star, by: Sequence[str], filters: Mapping | None,
            config: WarehouseConfig) -> DataFrame:
    """Lives and dense rank of every modality per cell of the other ``by`` columns.

    The rank ignores any modality filter, which applies to the output rows
    only. Without modality in ``by``, the cell's lives are ranked among those
    of the single modalities: first, unless a filter leaves only some of them.
    """
    _check_by(ENROLLMENT, by)
    filters = _linked(ENROLLMENT, filters)
    if "modality" not in by:
        t = terms_table(star, ENROLLMENT, by, filters, {"lives": ("lives", Scope())})
        if "modality" not in filters:
            return t.withColumn("rank", F.lit(1).cast("bigint"))
        every = {c: v for c, v in filters.items() if c != "modality"}
        single = terms_table(star, ENROLLMENT, [*by, "modality"], every, {"each": ("lives", Scope())})
        above = F.when(F.col("each") > F.col("lives"), F.col("each"))
        ranks = attach(single, t, by).groupBy(*by).agg((F.count_distinct(above) + 1).alias("rank"))
        return attach(t, ranks, by)
    others = [c for c in by if c != "modality"]
    unfiltered = {c: v for c, v in filters.items() if c != "modality"}
    base = _base(star, ENROLLMENT, by, unfiltered, {"lives": ("lives", Scope())})
    sums = restrict(base, unfiltered).groupBy(*by).agg(F.sum("lives").cast("bigint").alias("lives"))
    # The report lists every modality in every cell, so the grid is cells times
    # modalities by definition; modalities are the few carrier types of the
    # carrier dimension, broadcast to the tasks holding the cells.
    modalities = star.carrier.select("modality").distinct()
    cells = report_cells(base, others, unfiltered)
    grid = cells.join(F.broadcast(modalities)) if others else modalities
    out = attach(grid, sums, list(by))
    order = Window.orderBy(F.col("lives").desc_nulls_last())
    if others:
        order = Window.partitionBy(*others).orderBy(F.col("lives").desc_nulls_last())
    out = out.withColumn("rank", F.dense_rank().over(order).cast("bigint"))
    if "modality" in filters:
        out = restrict(out, {"modality": filters["modality"]})
    return out.select(*by, "lives", "rank")


def evaluate(star: Star, measures: Sequence[str], by: Sequence[str] = (),
             filters: Mapping | None = None) -> DataFrame:
    """Cells of ``by`` with one column per requested measure.

    Cells are the ``by`` combinations present in each measure's filtered fact;
    with measures of both facts the cells of either are kept (a null-safe full
    outer join on ``by``), and fact rows of the two facts are never paired.
    """
    config = star.config
    defs = measure_definitions(config)
    by = list(by)
    per_fact: dict[str, list[str]] = {}
    for m in measures:
        if m not in defs:
            raise KeyError(f"unknown measure {m!r}")
        per_fact.setdefault(defs[m].fact, []).append(m)
    parts = []
    for fact, names in per_fact.items():
        plain = [m for m in names if m not in RANKED]
        table = None
        if plain:
            terms = {}
            for m in plain:
                for tname, term in defs[m].terms.items():
                    terms[f"{m}__{tname}"] = term
            table = terms_table(star, fact, by, filters, terms)
            table = table.select(*by, *[
                defs[m].combine({t: F.col(f"{m}__{t}") for t in defs[m].terms}).alias(m)
                for m in plain])
        ranked = [m for m in names if m in RANKED]
        if ranked:
            r = _ranked(star, by, filters, config)
            r = r.select(*by, *[defs[m].combine({"lives": F.col("lives"),
                                                 "rank": F.col("rank")}).alias(m)
                                for m in ranked])
            table = r if table is None else _full_join(table, r, by)
        parts.append(table)
    out = parts[0]
    for p in parts[1:]:
        out = _full_join(out, p, by)
    return out.select(*by, *measures)


def _full_join(a: DataFrame, b: DataFrame, by: Sequence[str]) -> DataFrame:
    """Null-safe full outer join on ``by``, one column per ``by`` name."""
    if not by:
        return attach_one_row(a, b)
    rb = b.select(*[F.col(c).alias(f"__r_{c}") for c in by],
                  *[c for c in b.columns if c not in by])
    cond = F.lit(True)
    for c in by:
        cond = cond & a[c].eqNullSafe(rb[f"__r_{c}"])
    joined = a.join(rb, cond, "full")
    keys = [F.coalesce(a[c], rb[f"__r_{c}"]).alias(c) for c in by]
    rest = [c for c in a.columns if c not in by] + [c for c in b.columns if c not in by]
    return joined.select(*keys, *rest)
