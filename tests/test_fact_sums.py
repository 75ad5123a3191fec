"""How facts are built and summed: by few groups, in even parts and without moving more than needed."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from starmart.config import WarehouseConfig
from starmart.plans import cube, reports
from starmart.plans import warehouse as wh


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark):
    """Two carriers, two cities, two plans and two accounts, made up for the test."""
    day, carriers = dt.date(2025, 1, 1), [(1, "312827", "Group"), (2, "400001", "Others")]
    make = spark.createDataFrame
    return wh.Star(
        WarehouseConfig(), None,
        make([(1, day, 2025, 1, 1)], "date_sk long, day date, year long, quarter long, month long"),
        make(carriers, "carrier_sk long, carrier_id string, carrier_group string"),
        make([(1, "CE", "A", "Nordeste"), (2, "SP", "B", "Sudeste")], "location_sk long, state string, city string, region string"),
        make([(1, "p", "Ativo", "Médico-hospitalar"), (2, "q", "Cancelado", "Odontológico")],
             "product_sk long, plan_code string, plan_status string, coverage string"),
        make([(1, "31", "Receita", "Receita de Prêmios"), (2, "41", "Despesa", "Despesa com Sinistros")],
             "account_sk long, account_code string, account_type string, account_group string"),
        make([(1, c, a, 1, 10 * c * a, 20 * c * a) for c in (1, 2) for a in (1, 2)],
             "date_sk long, carrier_sk long, account_sk long, location_sk long, change long, closing long"),
        make([(1, c, p, c, c + p) for c in (1, 2) for p in (1, 2)],
             "date_sk long, carrier_sk long, product_sk long, location_sk long, lives long"))


@pytest.mark.parametrize("report", [
    "premium_revenue_by_carrier_quarter",
    "focal_market_share_by_city",
    "region_breakdown_both_facts",
    "carrier_scorecard",
    "finance_pivot_carrier_by_group",
    "operating_profit_by_carrier_year",
    "critical_loss_ratio_by_carrier_year",
    "other_expenses_by_carrier_year",
    "loss_ratio_by_carrier_quarter",
    "trailing_year_results_by_carrier",
    "member_month_costs_by_carrier_quarter",
    "claims_expense_by_carrier_quarter",
])
def test_reports_sum_facts_by_attributes_not_by_surrogate_keys(star, report):
    plan = plan_of(getattr(reports, report)(star))
    assert "HashAggregate(keys=[" in plan
    assert not re.search(r"keys=\[[^\]]*_sk#", plan)


def test_a_small_ledger_with_many_wordings_gets_parts_for_its_fact_rows(spark):
    ledger = spark.createDataFrame([("31",)] * 5 + [("32",)] * 2, "account_code string")
    account = spark.createDataFrame([("31",)] * 40 + [("32",)] * 3 + [("33",)], "account_code string")
    assert wh.ledger_fact_parts(ledger, account, rows=50) == 5  # 5 x 40 + 2 x 3 rows
    assert wh.ledger_fact_parts(ledger.limit(0), account) == 1


def test_enrollment_is_summed_in_parts_of_bounded_size(spark):
    # Made up for the test: 60 keys, each of them twice, one key with NULLs.
    staged = spark.createDataFrame(
        [(dt.date(2025, 1, 1), "312827", str(i % 60) if i % 60 else None, "CE" if i % 60 else None, "A", i) for i in range(120)],
        "period date, carrier_id string, plan_code string, state string, city string, lives int")
    grain = wh.enrollment_grain(staged, rows=15)
    assert "Aggregate" not in plan_of(grain).partition("Exchange")[2]  # no part of the input is summed whole
    assert grain.rdd.getNumPartitions() == 8
    assert {r["plan_code"]: r["lives"] for r in grain.collect()} == {str(i) if i else None: 2 * i + 60 for i in range(60)}
    assert grain.count() == 60 and wh.enrollment_grain(staged.limit(0)).count() == 0


def test_slicer_keys_go_to_the_fact_whatever_the_planner_guesses(spark, star):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sliced = reports.enrollment_slice_by_product(star)
        assert "Exchange hashpartitioning" not in plan_of(sliced)
        assert sorted(sliced.collect()) == [(1, 1, 1, 1, 2), (1, 2, 1, 2, 3)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_summed_enrollment_is_not_summed_again(spark, star):
    grain = spark.createDataFrame([(dt.date(2025, 1, 1), "312827", "p", "CE", "A", 5)],
                                  "period date, carrier_id string, plan_code string, state string, city string, lives long")
    keyed = star.product.withColumnRenamed("plan_status", "status")
    fact = wh.fact_enrollment(grain, star.calendar, star.carrier, keyed, star.location)
    assert "Aggregate" not in plan_of(fact)
    assert fact.collect() == [(1, 1, 1, 1, 5)]


def test_plan_sketches_are_merged_before_they_are_repeated_for_each_grouping(spark):
    cells = spark.sql("""SELECT DATE'2025-01-01' AS month, 'S' AS region, 'm' AS modality, 'g' AS carrier_group, 't' AS contract_type,
                         carrier_id, sum(id) AS lives, hll_sketch_agg(id, 12) AS plan_sketch
                         FROM (SELECT id, string(id % 3) AS carrier_id FROM range(9)) GROUP BY carrier_id""")
    found = cube.market_cube(cells)
    assert re.search(r"keys=\[(?![^\]]*grouping_id)[^\]]*\], functions=\[[^\n]*hll_union", plan_of(found))
    assert {(r["lives"], r["carriers"], r["plans"]) for r in found.collect()} == {(36, 3, 9)} and found.count() == 32
