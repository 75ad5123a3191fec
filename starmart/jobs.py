"""Runnable jobs: each takes a session and the folder of input tables and returns a DataFrame.

The input folder holds the raw tables as ``{name}.parquet``. Report jobs read
the published star of that folder (built and published under the session's
shared folder on first use, see ``starmart.sources.store``); staging and
dimension jobs compute lazily from the raw tables. Ingest and streaming jobs
write their tables under the shared folder named by ``spark.checkpoint.dir``
(or the SQL warehouse folder when that is unset).
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import WarehouseConfig
from starmart.load import load_warehouse
from starmart.plans import comparison, cube, history, late_loads, quality, reports, staging
from starmart.plans import warehouse as wh
from starmart.plans.measures import MEASURE_NAMES, evaluate
from starmart.session import checkpoint_dir, scratch_root
from starmart.sources import delivered
from starmart.sources.monthly import apply_delivery, publish_months
from starmart.sources.nested import load_records, nested_fields
from starmart.sources.store import is_published, load_star, publish_star, star_folder, star_for
from starmart.sources.versions import new_version, publish
from starmart.streaming.alerts import run_alerts
from starmart.streaming.deliveries import run_delivered_lives
from starmart.streaming.enrollment import run_enrollment_lives
from starmart.streaming.presence import run_presence
from starmart.streaming.tables import progress_folder, table_files

DEFAULT = WarehouseConfig()
DELIVERY_DAY = dt.date(2026, 6, 1)  # rows loaded from this day on are the new delivery
SEEN_FROM = dt.date(2026, 7, 1)  # the month in which late loads are estimated
LAST_QUARTER = dt.date(2026, 4, 1)  # the quarter whose balances came last


def _raw(spark: SparkSession, source_dir: str) -> wh.RawTables:
    return wh.RawTables.read(spark, source_dir)


def _staged(spark: SparkSession, source_dir: str,
            config: WarehouseConfig = DEFAULT) -> wh.Staged:
    return wh.Staged.from_raw(_raw(spark, source_dir), config)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _work_folder(spark: SparkSession, kind: str, source_dir: str) -> str:
    ident = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    return f"{scratch_root(spark)}/starmart/{kind}-{hashlib.sha1(ident.encode()).hexdigest()[:16]}"


# ---------------------------------------------------------------- staging

def stage_carriers(spark, source_dir):
    """Carrier registry rows with a registration id, renamed to English columns."""
    return _staged(spark, source_dir).carriers


def stage_products(spark, source_dir):
    """Plan catalog rows, typed and renamed."""
    return _staged(spark, source_dir).products


def stage_enrollment(spark, source_dir):
    """Enrollment counts typed, with only rows holding active lives."""
    return _staged(spark, source_dir).enrollment


def stage_enrollment_padded_ids(spark, source_dir):
    """Staged enrollment with carrier ids left-padded to six digits, to match the registry."""
    return staging.stage_enrollment(_table(spark, source_dir, "enrollment_counts"), id_width=6)


def stage_ledger(spark, source_dir):
    """Ledger balances parsed from decimal-comma text, without all-zero balances."""
    return _staged(spark, source_dir).ledger


# ---------------------------------------------------------------- dimensions and facts

def dim_calendar(spark, source_dir):
    """Calendar dimension of the published star."""
    return star_for(spark, source_dir).calendar


def dim_carrier(spark, source_dir):
    """Carrier dimension: keyed carriers with display name and carrier group."""
    return wh.dim_carrier(_staged(spark, source_dir).carriers, DEFAULT)


def dim_location(spark, source_dir):
    """Location dimension: member and headquarters (state, city) pairs with region."""
    st = _staged(spark, source_dir)
    return wh.dim_location(st.enrollment, st.carriers)


def dim_location_normalized(spark, source_dir):
    """Location dimension with member cities title-cased too, merging case variants."""
    st = _staged(spark, source_dir)
    return wh.dim_location(st.enrollment, st.carriers, normalize_cities=True)


def dim_product(spark, source_dir):
    """Product dimension: keyed plans with blank attributes labelled."""
    return wh.dim_product(wh.keyed_products(_staged(spark, source_dir).products))


def dim_account(spark, source_dir):
    """Account dimension: income-statement accounts, classified and flattened to four levels."""
    return wh.dim_account(_staged(spark, source_dir).ledger)


def dim_account_one_label(spark, source_dir):
    """Account dimension with one description per code, so wordings do not multiply rows."""
    return wh.dim_account(_staged(spark, source_dir).ledger, one_label_per_code=True)


def ledger_leaves(spark, source_dir):
    """Staged ledger rows that are leaves within their carrier and period."""
    return wh.ledger_leaves(_staged(spark, source_dir).ledger)


def fact_ledger(spark, source_dir):
    """Ledger fact of the published star."""
    return star_for(spark, source_dir).fact_ledger


def fact_enrollment(spark, source_dir):
    """Enrollment fact of the published star."""
    return star_for(spark, source_dir).fact_enrollment


def fact_enrollment_carrier_plan_key(spark, source_dir):
    """Enrollment fact where plans match on code and carrier, removing plan-code fan-out."""
    config = dataclasses.replace(DEFAULT, product_key_with_carrier=True)
    return star_for(spark, source_dir, config).fact_enrollment


def dim_carrier_history(spark, source_dir):
    """Carrier dimension with history: one row per version of a carrier's entry and the days it was valid."""
    return history.dim_carrier_history(_table(spark, source_dir, "carrier_changes"))


def enrollment_as_registered(spark, source_dir):
    """Lives per month and carrier with the carrier's entry as it was in that month."""
    return history.enrollment_as_registered(star_for(spark, source_dir), _table(spark, source_dir, "carrier_changes"))


def build_warehouse(spark, source_dir):
    """Rebuild and republish the whole star; one row per table with its stored row count."""
    root = star_folder(spark, source_dir, DEFAULT)
    return publish_star(spark, _raw(spark, source_dir), root, DEFAULT)


def apply_enrollment_delivery(spark, source_dir, since=DELIVERY_DAY):
    """Publish the enrollment fact as loaded before a day, apply what came since, and compare lives per month."""
    raw, root = _raw(spark, source_dir), new_version(_work_folder(spark, "monthly", source_dir))
    new = F.coalesce(F.col("dt_carga").cast("date") >= F.lit(since), F.lit(False))
    publish_months(spark, dataclasses.replace(raw, enrollment=raw.enrollment.where(~new)), root)
    return apply_delivery(spark, root, raw.enrollment.where(new), since.isoformat())


def reopen_published_star(spark, source_dir):
    """Columns of the published star with their types, NULLs and different values; built first if inputs changed."""
    return quality.column_profile(star_for(spark, source_dir).tables())


# ---------------------------------------------------------------- data quality

def ledger_join_losses(spark, source_dir):
    """Leaf ledger rows and amounts the ledger fact drops, by first failing lookup."""
    star = star_for(spark, source_dir)
    return quality.ledger_join_losses(_staged(spark, source_dir).ledger, star.calendar,
                                      star.carrier, star.account, star.location)


def enrollment_join_losses(spark, source_dir):
    """Staged enrollment rows and lives the enrollment fact drops, by first failing lookup."""
    star = star_for(spark, source_dir)
    return quality.enrollment_join_losses(_staged(spark, source_dir).enrollment, star.calendar,
                                          star.carrier, star.product, star.location)


def enrollment_reconciliation_by_carrier(spark, source_dir):
    """Each carrier's lives from source to fact, with those dropped and those counted again."""
    return quality.enrollment_reconciliation_by_carrier(_staged(spark, source_dir).enrollment,
                                                        star_for(spark, source_dir))


def account_label_variants(spark, source_dir):
    """Income-statement account codes described in more than one way."""
    return quality.account_label_variants(_staged(spark, source_dir).ledger,
                                          star_for(spark, source_dir).account)


def plan_code_collisions(spark, source_dir):
    """Plan codes listed more than once in the catalog."""
    return quality.plan_code_collisions(_staged(spark, source_dir).products)


def city_spelling_variants(spark, source_dir):
    """Cities present in the location dimension under several spellings."""
    return quality.city_spelling_variants(star_for(spark, source_dir).location)


def leaf_root_reconciliation(spark, source_dir):
    """Per carrier and period, leaf closing balances against top-level ones."""
    return quality.leaf_root_reconciliation(_staged(spark, source_dir).ledger)


def star_integrity_report(spark, source_dir):
    """Unmatched and repeated keys of the published star."""
    return quality.star_integrity_report(star_for(spark, source_dir).tables())


# ---------------------------------------------------------------- reports on the star

def _report(fn):
    def job(spark, source_dir):
        return fn(star_for(spark, source_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


critical_loss_ratio_by_carrier_year = _report(reports.critical_loss_ratio_by_carrier_year)
total_change_by_account_type_year = _report(reports.total_change_by_account_type_year)
premium_revenue_by_carrier_quarter = _report(reports.premium_revenue_by_carrier_quarter)
claims_expense_by_carrier_quarter = _report(reports.claims_expense_by_carrier_quarter)
operating_profit_by_carrier_year = _report(reports.operating_profit_by_carrier_year)
loss_ratio_by_carrier_quarter = _report(reports.loss_ratio_by_carrier_quarter)
loss_ratio_flags_by_carrier = _report(reports.loss_ratio_flags_by_carrier)
other_expenses_by_carrier_year = _report(reports.other_expenses_by_carrier_year)
premium_revenue_by_account_group = _report(reports.premium_revenue_by_account_group)
finance_pivot_carrier_by_group = _report(reports.finance_pivot_carrier_by_group)
finance_kpi_cards = _report(reports.finance_kpi_cards)
account_drilldown = _report(reports.account_drilldown)
total_lives_by_month_state = _report(reports.total_lives_by_month_state)
modality_lives_by_year = _report(reports.modality_lives_by_year)
modality_rank_by_state = _report(reports.modality_rank_by_state)
top_modality_lives_by_state = _report(reports.top_modality_lives_by_state)
group_share_by_state_city = _report(reports.group_share_by_state_city)
city_sort_key = _report(reports.city_sort_key)
city_list_order = _report(reports.city_list_order)
focal_market_share_by_month = _report(reports.focal_market_share_by_month)
focal_market_share_by_modality = _report(reports.focal_market_share_by_modality)
focal_market_share_by_city = _report(reports.focal_market_share_by_city)
focal_share_within_group_by_month = _report(reports.focal_share_within_group_by_month)
focal_share_within_state_by_month = _report(reports.focal_share_within_state_by_month)
focal_share_within_state_filtered = _report(reports.focal_share_within_state_filtered)
market_share_labels = _report(reports.market_share_labels)
group_share_by_region_month = _report(reports.group_share_by_region_month)
market_kpi_cards = _report(reports.market_kpi_cards)
lives_share_by_region = _report(reports.lives_share_by_region)
modality_share_within_state = _report(reports.modality_share_within_state)
lives_pivot_state_by_contract = _report(reports.lives_pivot_state_by_contract)
region_breakdown_both_facts = _report(reports.region_breakdown_both_facts)
carrier_scorecard = _report(reports.carrier_scorecard)
enrollment_slice_by_product = _report(reports.enrollment_slice_by_product)
ledger_slice_by_region = _report(reports.ledger_slice_by_region)
lives_change_by_carrier_month = _report(reports.lives_change_by_carrier_month)
carrier_share_rank_by_state = _report(reports.carrier_share_rank_by_state)
loss_ratio_trend_by_carrier = _report(reports.loss_ratio_trend_by_carrier)
focal_share_change_by_state_month = _report(reports.focal_share_change_by_state_month)
member_month_costs_by_carrier_quarter = _report(reports.member_month_costs_by_carrier_quarter)

trailing_year_results_by_carrier = _report(reports.trailing_year_results_by_carrier)


def market_cube(spark, source_dir):
    """Publish lives, carriers and plans for every combination of the market page's dimensions, and the cells behind them."""
    root = _work_folder(spark, "cube", source_dir)
    return publish(cube.market_cube(publish(cube.market_cells(star_for(spark, source_dir)), f"{root}/cells")), f"{root}/cube")


def compare_published_stars(spark, source_dir, delivered_since=DELIVERY_DAY, quarters_since=LAST_QUARTER):
    """Compare the star with the one published before the latest deliveries, and store each row that differs."""
    raw, root = _raw(spark, source_dir), f"{star_folder(spark, source_dir, DEFAULT)}-before-{delivered_since}-{quarters_since}"
    earlier = lambda column, day: F.coalesce(F.col(column).cast("date") < F.lit(day), F.lit(True))
    if not is_published(spark, root):
        publish_star(spark, dataclasses.replace(raw, enrollment=raw.enrollment.where(earlier("dt_carga", delivered_since)),
                                                ledger=raw.ledger.where(earlier("data", quarters_since))), root, DEFAULT)
    found = comparison.star_differences(load_star(spark, root), star_for(spark, source_dir))
    return comparison.difference_summary(publish(found, f"{_work_folder(spark, 'comparison', source_dir)}/differences"))


def expected_final_lives(spark, source_dir, seen_from=SEEN_FROM):
    """Estimate each month's lives once late loads are in, and store what was known of each month after every delay."""
    known = late_loads.lives_by_delay(_table(spark, source_dir, "enrollment_counts"), seen_from)
    return late_loads.expected_final_lives(publish(known, _work_folder(spark, "lives-by-delay", source_dir)))


def municipality_map(spark, source_dir):
    """Lives per municipality and month, however the city's name is spelled."""
    return reports.municipality_map(_staged(spark, source_dir).enrollment)


def measure_under_any_context(spark, source_dir):
    """All seventeen measures by year and region, with the region slicer on two regions.

    The region filter is lifted or replaced per measure exactly as each measure
    defines; a real caller passes its own grouping and filters to ``evaluate``.
    """
    return evaluate(star_for(spark, source_dir), list(MEASURE_NAMES), ["year", "region"],
                    {"region": ["Nordeste", "Sudeste"]})


def breakdown_any_dimensions(spark, source_dir):
    """Lives and premium revenue by year and carrier group, from both facts, for one region."""
    return reports.breakdown(star_for(spark, source_dir),
                             ["total_lives", "premium_revenue", "claims_expense", "loss_ratio"],
                             ["year", "carrier_group"], {"region": ["Nordeste"]})


# ---------------------------------------------------------------- delivered files

def _ingest(spark, source_dir) -> delivered.IngestRun:
    return delivered.ingest(spark, _table(spark, source_dir, "csv_lines"), _table(spark, source_dir, "load_manifest"),
                            _work_folder(spark, "ingest", source_dir))


def detect_file_encodings(spark, source_dir):
    """Encoding of each delivered file, judged on all of its bytes."""
    return delivered.detect_encodings(_table(spark, source_dir, "csv_lines"))


def quarantine_malformed_lines(spark, source_dir):
    """Data lines whose field count differs from their file's header, stored with their text."""
    stored = delivered.quarantine_malformed_lines(
        _table(spark, source_dir, "csv_lines"), _table(spark, source_dir, "load_manifest"),
        _work_folder(spark, "quarantine", source_dir))
    return stored.select("file_name", "line_number", "fields", "expected")


def ingest_raw_sources(spark, source_dir):
    """Load every manifest entry into raw string tables; one report row per entry."""
    return _ingest(spark, source_dir).report


def load_run_status(spark, source_dir):
    """Load every manifest entry and return the stored record of the run, with its status."""
    return _ingest(spark, source_dir).record


def load_warehouse_from_files(spark, source_dir):
    """Load the delivered files, set bad lines aside and publish the star of the rest; rows stored per table."""
    return load_warehouse(spark, _table(spark, source_dir, "csv_lines"), _table(spark, source_dir, "load_manifest"),
                          _work_folder(spark, "load", source_dir))[0]


def load_nested_deliveries(spark, source_dir):
    """Store nested JSON deliveries with all their fields, and list every field found."""
    root = _work_folder(spark, "nested", source_dir)
    return nested_fields(load_records(_table(spark, source_dir, "json_deliveries"), root), root)


def raw_row_counts(spark, source_dir):
    """Per source, files, data lines, malformed lines and stored rows of one load."""
    return delivered.raw_row_counts(spark, _ingest(spark, source_dir))


def describe_raw_columns(spark, source_dir):
    """Columns of each stored raw table, in order."""
    return delivered.describe_raw_columns(spark, _ingest(spark, source_dir))


# ---------------------------------------------------------------- streaming

def _stream_inputs(spark: SparkSession, source_dir: str, table: str, kind: str) -> tuple[str, str, str]:
    """Folder and name pattern of a table's files, and where the stream over them keeps its progress."""
    checkpoint_dir(spark)
    folder, pattern = table_files(spark, source_dir, table)
    return folder, pattern, progress_folder(spark, _work_folder(spark, kind, source_dir), folder, pattern)


def stream_enrollment_lives(spark, source_dir):
    """Lives per month and carrier, kept by a stream over the folder's enrollment files, new and replaced ones included."""
    folder, pattern, root = _stream_inputs(spark, source_dir, "enrollment_counts", "stream")
    return run_enrollment_lives(spark, folder, pattern, f"{root}/lives_by_period_carrier", f"{root}/checkpoint")


def stream_delivered_enrollment(spark, source_dir):
    """Lives per month and carrier from JSON deliveries, the latest of each file, kept by a stream."""
    return run_delivered_lives(spark, *_stream_inputs(spark, source_dir, "json_deliveries", "delivered"))


def carrier_presence_by_municipality(spark, source_dir):
    """Unbroken stretches of months in which each carrier had members in a municipality, kept by a stream."""
    return run_presence(spark, *_stream_inputs(spark, source_dir, "enrollment_counts", "presence"))


def critical_loss_ratio_alerts(spark, source_dir):
    """Runs of quarters with a critical loss ratio per carrier, with the quarter that raised an alert, kept by a stream."""
    return run_alerts(spark, *_stream_inputs(spark, source_dir, "ledger_balances", "alerts"), _staged(spark, source_dir).carriers)


__all__ = [n for n in dir() if not n.startswith("_") and callable(globals()[n])]
