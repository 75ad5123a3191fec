"""The star: five dimensions and two facts built from the four staged sources.

Every output is a lazy DataFrame. ``build_star`` composes staging, dimensions
and facts; ``Star.attributes`` joins a fact to just the dimensions a query
names, on surrogate keys (N:1 joins).
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import (ACCOUNT_GROUPS, ACCOUNT_TYPES, INCOME_STATEMENT_PREFIXES, MONTH_NAMES,
                             NOT_INFORMED, OTHER_GROUP, REGIONS, UNKNOWN_REGION, WarehouseConfig)
from starmart.functions import (balance_change, classify_prefix, date_parts, display_name,
                                fill_blank, map_values, month_name, tag_keyword, title_case)
from starmart.operators.dimensional import date_series, lookup_keys
from starmart.operators.filters import keep_prefixes
from starmart.operators.hierarchy import flatten_hierarchy, keep_leaves
from starmart.operators.keys import assign_keys, number_by_date
from starmart.plans import staging

RAW_TABLES = ("carrier_registry", "plan_catalog", "enrollment_counts", "ledger_balances")

# Which dimension, through which surrogate key, provides each attribute.
DIMENSION_ATTRIBUTES = {
    "calendar": ("date_sk", ("day", "year", "quarter", "month", "month_name")),
    "carrier": ("carrier_sk", ("carrier_id", "legal_name", "trade_name", "modality", "hq_city",
                               "hq_state", "carrier_group")),
    "location": ("location_sk", ("state", "city", "region")),
    "product": ("product_sk", ("plan_code", "contract_type", "coverage", "segment",
                               "plan_status", "reach")),
    "account": ("account_sk", ("account_code", "description", "account_type", "account_group",
                               "level_1", "level_2", "level_3", "level_4")),
}
FACT_DIMENSIONS = {
    "fact_enrollment": ("calendar", "carrier", "location", "product"),
    "fact_ledger": ("calendar", "carrier", "location", "account"),
}
FACT_PART_ROWS = 1_000_000  # rows of the ledger fact that one task makes, about
GRAIN_PART_ROWS = 500_000  # rows of staged enrollment that one task sums, about
PRODUCT_ATTRIBUTES = ("contract_type", "coverage", "segment", "plan_status", "reach")


def dimension_of(column: str) -> str:
    for dim, (_, cols) in DIMENSION_ATTRIBUTES.items():
        if column in cols:
            return dim
    raise KeyError(f"no dimension has a column named {column!r}")


@dataclass
class RawTables:
    """The four raw sources, every value as delivered text."""

    carriers: DataFrame
    products: DataFrame
    enrollment: DataFrame
    ledger: DataFrame

    @staticmethod
    def read(spark: SparkSession, root: str) -> RawTables:
        """Read ``{root}/{name}.parquet`` for the four raw tables."""
        paths = [f"{root.rstrip('/')}/{name}.parquet" for name in RAW_TABLES]
        return RawTables(*[spark.read.parquet(p) for p in paths])


@dataclass
class Staged:
    carriers: DataFrame
    products: DataFrame
    enrollment: DataFrame
    ledger: DataFrame

    @staticmethod
    def from_raw(raw: RawTables, config: WarehouseConfig = WarehouseConfig(),
                 carrier_columns=staging.CARRIER_COLUMNS) -> Staged:
        return Staged(
            staging.stage_carriers(raw.carriers, carrier_columns),
            staging.stage_products(raw.products),
            staging.stage_enrollment(raw.enrollment, id_width=config.id_width),
            staging.stage_ledger(raw.ledger),
        )


def dim_calendar(spark: SparkSession, start, end) -> DataFrame:
    """One row per day with year, quarter, month and Portuguese month name; key = day number."""
    days = date_series(spark, start, end)
    parts = date_parts("day")
    cal = days.select("day", parts["year"].alias("year"), parts["quarter"].alias("quarter"),
                      parts["month"].alias("month"),
                      month_name("day", MONTH_NAMES).alias("month_name"))
    return number_by_date(cal, "day", start, "date_sk")


def dim_carrier(carriers: DataFrame, config: WarehouseConfig = WarehouseConfig()) -> DataFrame:
    """One keyed row per staged carrier, with display name and carrier group."""
    order = ["carrier_id", "tax_id", "legal_name", "trade_name", "modality", "hq_city", "hq_state"]
    keyed = assign_keys(carriers.select(*order), order, "carrier_sk")
    return keyed.select(
        "carrier_sk", "carrier_id", "legal_name",
        display_name("trade_name", "legal_name").alias("trade_name"),
        "modality", "hq_city", "hq_state",
        tag_keyword("legal_name", config.group_keyword, config.group_label,
                    config.other_label).alias("carrier_group"),
    )


def location_members(enrollment: DataFrame, carriers: DataFrame,
                     normalize_cities: bool = False) -> DataFrame:
    """Distinct (state, city) of members united with carriers' (state, title-cased city)."""
    member_city = title_case("city") if normalize_cities else F.col("city")
    members = enrollment.select("state", member_city.alias("city"))
    hqs = carriers.select(F.col("hq_state").alias("state"), title_case("hq_city").alias("city"))
    return members.unionByName(hqs).where(F.col("state").isNotNull()).distinct()


def dim_location(enrollment: DataFrame, carriers: DataFrame,
                 normalize_cities: bool = False) -> DataFrame:
    """Conformed locations of members and headquarters, with region; NULL states dropped."""
    members = location_members(enrollment, carriers, normalize_cities)
    keyed = assign_keys(members, ["state", "city"], "location_sk")
    return keyed.select("location_sk", "state", "city",
                        map_values("state", REGIONS, UNKNOWN_REGION).alias("region"))


def keyed_products(products: DataFrame) -> DataFrame:
    """Staged plans keyed by plan code and then every other staged column."""
    order = ["plan_code", "plan_id", "carrier_id", *PRODUCT_ATTRIBUTES]
    return assign_keys(products.select(*order), order, "product_sk")


def dim_product(products_keyed: DataFrame) -> DataFrame:
    """One row per staged plan; blank attributes become 'Não Informado'."""
    return products_keyed.select(
        "product_sk", "plan_code",
        *[fill_blank(c, NOT_INFORMED).alias(c) for c in PRODUCT_ATTRIBUTES])


def account_base(ledger: DataFrame, one_label_per_code: bool = False) -> DataFrame:
    """Distinct income-statement (code, title-cased description) pairs of all carriers."""
    accounts = keep_prefixes(ledger, "account_code", INCOME_STATEMENT_PREFIXES).select(
        "account_code", title_case("description").alias("description"))
    if one_label_per_code:
        return accounts.groupBy("account_code").agg(F.min("description").alias("description"))
    return accounts.distinct()


def dim_account(ledger: DataFrame, one_label_per_code: bool = False) -> DataFrame:
    """Classified chart of accounts flattened to four levels by code prefix."""
    return accounts_from_base(account_base(ledger, one_label_per_code), one_label_per_code)


def accounts_from_base(base: DataFrame, one_label_per_code: bool = False) -> DataFrame:
    """The account dimension from the distinct (code, description) pairs of ``account_base``.

    ``base`` is read once per hierarchy level, so callers holding a large
    ledger pass a stored copy of it.
    """
    flat = flatten_hierarchy(base, "account_code", "description")
    levels = ["level_1", "level_2", "level_3", "level_4"]
    order = ["account_code"] if one_label_per_code else ["account_code", "description", *levels]
    keyed = assign_keys(flat.select("account_code", "description", *levels), order, "account_sk")
    return keyed.select(
        "account_sk", "account_code", "description",
        classify_prefix("account_code", ACCOUNT_TYPES).alias("account_type"),
        classify_prefix("account_code", ACCOUNT_GROUPS, OTHER_GROUP).alias("account_group"),
        *levels)


def ledger_leaves(ledger: DataFrame) -> DataFrame:
    """Staged ledger rows that are leaves within their carrier and period."""
    return keep_leaves(ledger, "account_code", ["carrier_id", "period"])


def carrier_locations(carrier: DataFrame, location: DataFrame) -> DataFrame:
    """Each carrier row with the location key of its headquarters (state, title-cased city)."""
    hq = carrier.select("carrier_sk", "carrier_id", "hq_state",
                        title_case("hq_city").alias("hq_city_key"))
    loc = location.select("location_sk", "state", "city")
    return (hq.join(loc, (hq["hq_state"] == loc["state"]) & (hq["hq_city_key"] == loc["city"]))
            .select("carrier_id", "carrier_sk", "location_sk"))


def ledger_fact_parts(ledger: DataFrame, account: DataFrame, rows: int = FACT_PART_ROWS) -> int:
    """How many parts of about ``rows`` rows the ledger fact needs.

    A balance gives a row for each account row of its code, and a code has one
    for every combination of wordings above it: a small ledger can make a large fact.
    """
    codes = account.groupBy("account_code").agg(F.count(F.lit(1)).alias("accounts"))
    found = (ledger.groupBy("account_code").agg(F.count(F.lit(1)).alias("balances")).join(codes, "account_code")
             .agg(F.sum(F.col("accounts") * F.col("balances"))).first()[0])
    return max(1, -(-(found or 0) // rows))


def fact_ledger(leaves: DataFrame, calendar: DataFrame, carrier: DataFrame, account: DataFrame,
                location: DataFrame, parts: int | None = None) -> DataFrame:
    """Leaf balances keyed by date, carrier, account and headquarters location.

    With ``parts``, balances are dealt into so many tasks, by carrier and date,
    before their accounts multiply them.
    """
    f = lookup_keys(leaves, calendar, [("period", "day")], ["date_sk"], broadcast=True)
    f = lookup_keys(f, carrier_locations(carrier, location), [("carrier_id", "carrier_id")],
                    ["carrier_sk", "location_sk"])
    if parts:
        f = f.repartition(parts, "carrier_sk", "date_sk")
    f = lookup_keys(f, account, [("account_code", "account_code")], ["account_sk"])
    return f.select("date_sk", "carrier_sk", "account_sk", "location_sk", "opening", "closing",
                    balance_change("opening", "closing").alias("change"))


ENROLLMENT_GRAIN = ("period", "carrier_id", "plan_code", "state", "city")


def dealt_by_grain(enrollment: DataFrame, rows: int = GRAIN_PART_ROWS) -> DataFrame:
    """Staged keys and lives dealt out by natural key, in parts of about ``rows`` rows.

    Grouping by ``ENROLLMENT_GRAIN`` then needs no further shuffle, and a task's
    memory depends neither on the input's size nor on how its files are split.
    Few rows share all these keys, so sums made before the shuffle would hold
    nearly every row of a file part in memory and save little of the shuffle.
    """
    parts = max(1, -(-enrollment.count() // rows))
    return enrollment.select(*ENROLLMENT_GRAIN, "lives").repartition(parts, *ENROLLMENT_GRAIN)


def enrollment_grain(enrollment: DataFrame, rows: int = GRAIN_PART_ROWS) -> DataFrame:
    """Staged lives summed on the natural keys the fact and the location dimension use.

    Summing again is harmless, so the result can stand in for the staged rows
    wherever only these columns are read. Each task sums about ``rows`` rows.
    """
    return dealt_by_grain(enrollment, rows).groupBy(*ENROLLMENT_GRAIN).agg(F.sum("lives").cast("long").alias("lives"))


def fact_enrollment(grain: DataFrame, calendar: DataFrame, carrier: DataFrame,
                    products_keyed: DataFrame, location: DataFrame,
                    product_key_with_carrier: bool = False) -> DataFrame:
    """Active lives summed by month, carrier, product and member location.

    ``grain`` is the result of ``enrollment_grain``. Summing first keeps the sums
    exact (every later join multiplies a whole group alike). A surrogate key
    names one row of its dimension and so one natural key, which is why no two
    rows of the grain meet in a fact row and nothing is left to sum.
    """
    f = lookup_keys(grain, calendar, [("period", "day")], ["date_sk"], broadcast=True)
    f = lookup_keys(f, carrier, [("carrier_id", "carrier_id")], ["carrier_sk"])
    f = lookup_keys(f, location, [("state", "state"), ("city", "city")], ["location_sk"])
    product_on = [("plan_code", "plan_code")]
    if product_key_with_carrier:
        product_on.append(("carrier_id", "carrier_id"))
    f = lookup_keys(f, products_keyed, product_on, ["product_sk"])
    return f.select("date_sk", "carrier_sk", "product_sk", "location_sk", "lives")


@dataclass
class Star:
    """Dimensions and facts of one build, plus the staged inputs they came from."""

    config: WarehouseConfig
    staged: Staged | None
    calendar: DataFrame
    carrier: DataFrame
    location: DataFrame
    product: DataFrame
    account: DataFrame
    fact_ledger: DataFrame
    fact_enrollment: DataFrame
    products_keyed: DataFrame | None = None
    leaves: DataFrame | None = None
    _persisted: list = field(default_factory=list, repr=False)

    def tables(self) -> dict[str, DataFrame]:
        """The seven published tables by name."""
        return {
            "dim_calendar": self.calendar, "dim_carrier": self.carrier,
            "dim_location": self.location, "dim_product": self.product,
            "dim_account": self.account, "fact_ledger": self.fact_ledger,
            "fact_enrollment": self.fact_enrollment,
        }

    def dimension(self, name: str) -> DataFrame:
        return {"calendar": self.calendar, "carrier": self.carrier, "location": self.location,
                "product": self.product, "account": self.account}[name]

    def fact(self, name: str) -> DataFrame:
        return {"fact_enrollment": self.fact_enrollment, "fact_ledger": self.fact_ledger}[name]

    def attributes(self, fact: str | DataFrame, columns: Iterable[str],
                   fact_name: str | None = None) -> DataFrame:
        """Fact rows with the named dimension columns attached through their keys."""
        f = self.fact(fact) if isinstance(fact, str) else fact
        name = fact if isinstance(fact, str) else fact_name
        wanted: dict[str, list[str]] = {}
        for c in columns:
            if c in f.columns:
                continue
            dim = dimension_of(c)
            if name and dim not in FACT_DIMENSIONS[name]:
                raise KeyError(f"{name} has no link to the {dim} dimension (column {c!r})")
            wanted.setdefault(dim, [])
            if c not in wanted[dim]:
                wanted[dim].append(c)
        for dim, cols in wanted.items():
            sk = DIMENSION_ATTRIBUTES[dim][0]
            d = self.dimension(dim).select(sk, *cols)
            if dim == "calendar":
                d = F.broadcast(d)
            f = f.join(d, sk)
        return f

    def rollup(self, fact: str, columns: Sequence[str], values: Sequence[str],
               only: Mapping[str, Collection] | None = None) -> DataFrame:
        """Sum ``values`` of a fact per combination of dimension ``columns``.

        Attributes take the place of surrogate keys before the fact is summed,
        so each task holds as many sums as the result has cells, not one per
        fact row. Plans are the exception: their dimension grows with the
        catalog, so the fact is summed per plan first and joined to it then.
        Every surrogate key matches one dimension row, so either order gives
        the same sums. ``only`` names the values of a column that matter to the
        caller; all others count as NULL there.
        """
        f = self.fact(fact)
        plan = [c for c in columns if c not in f.columns and dimension_of(c) == "product"]
        near = [c for c in columns if c not in plan]
        rows = self.attributes(f, near, fact_name=fact)
        for c, kept in (only or {}).items():
            if c in near:
                rows = rows.withColumn(c, F.when(F.col(c).isin(list(kept)), F.col(c)))
        sums = [F.sum(v).alias(v) for v in values]
        if plan:
            if "product" not in FACT_DIMENSIONS[fact]:
                raise KeyError(f"{fact} has no link to the product dimension (column {plan[0]!r})")
            by_plan = rows.groupBy(*dict.fromkeys([*near, "product_sk"])).agg(*sums)
            rows = self.attributes(by_plan, plan, fact_name=fact)
        return rows.groupBy(*columns).agg(*sums)

    def persist(self) -> Star:
        """Keep the tables cached; lost partitions are recomputed from the same plan."""
        for name in ("calendar", "carrier", "location", "product", "account", "fact_ledger",
                     "fact_enrollment", "products_keyed"):
            df = getattr(self, name)
            if df is not None:
                setattr(self, name, df.persist())
                self._persisted.append(getattr(self, name))
        return self

    def unpersist(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()


def build_star(spark: SparkSession, raw: RawTables,
               config: WarehouseConfig = WarehouseConfig(), staged: Staged | None = None) -> Star:
    """Stage the raw tables, then build the five dimensions and the two facts."""
    st = staged or Staged.from_raw(raw, config)
    calendar = dim_calendar(spark, config.calendar_start, config.calendar_end)
    carrier = dim_carrier(st.carriers, config)
    location = dim_location(st.enrollment, st.carriers, config.normalize_cities)
    products_keyed = keyed_products(st.products)
    product = dim_product(products_keyed)
    account = dim_account(st.ledger, config.one_label_per_code)
    income = keep_prefixes(st.ledger, "account_code", INCOME_STATEMENT_PREFIXES)
    # Descendants share their ancestor's first digit, so filtering the classes
    # before the leaf test leaves the income-statement leaves unchanged.
    leaves = ledger_leaves(income)
    fl = fact_ledger(leaves, calendar, carrier, account, location)
    fe = fact_enrollment(enrollment_grain(st.enrollment), calendar, carrier, products_keyed, location,
                         config.product_key_with_carrier)
    return Star(config, st, calendar, carrier, location, product, account, fl, fe,
                products_keyed=products_keyed, leaves=leaves)


def star_columns(star: Star, fact: str) -> Sequence[str]:
    """Every attribute reachable from a fact."""
    out: list[str] = []
    for dim in FACT_DIMENSIONS[fact]:
        out.extend(DIMENSION_ATTRIBUTES[dim][1])
    return out
