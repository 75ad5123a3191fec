"""Physical plans of the main jobs stay JVM-side and never pair fact rows.

Checked on the plans Spark prints: no Python evaluation nodes, no cartesian
product, and fact scans that read only the columns a job needs.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from starmart import jobs

JOBS = ["fact_enrollment", "fact_ledger", "ledger_leaves", "dim_account",
        "loss_ratio_by_carrier_quarter", "focal_market_share_by_city", "modality_rank_by_state",
        "region_breakdown_both_facts", "measure_under_any_context", "leaf_root_reconciliation",
        "quarantine_malformed_lines", "detect_file_encodings"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_jvm_side_without_cartesian_products(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan


def test_reports_read_only_needed_fact_columns(spark, data_root):
    plan = _plan(jobs.total_lives_by_month_state(spark, f"{data_root}/sf0.001"))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    fact = [s for s in schemas if "lives" in s]
    assert fact and all("product_sk" not in s for s in fact)
