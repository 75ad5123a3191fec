"""Estimates of late loads on a few rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.plans.late_loads import expected_final_lives, lives_by_delay

COLUMNS = "id_cmpt_movel string, qt_beneficiario_ativo string, dt_carga string"


def test_young_months_grow_as_old_ones_did(spark):
    rows = [("2026-01", "100", "2026-01-31"), ("2026-01", "50", "2026-02-01"), ("2026-01", "30", "2026-03-09"),
            ("2026-02", "100", None), ("2026-02", "100", "2026-03-01"), ("2026-02", "7", "2026-09-01"),
            ("2026-03", "40", "2025-12-01"), ("2026-03", "0", "2026-03-01"), ("2026-03", None, "2026-03-01"), ("2026-04", "9", "2026-04-01")]
    known = lives_by_delay(spark.createDataFrame(rows, COLUMNS), dt.date(2026, 3, 1))
    got = {r["period"].month: tuple(r)[1:] for r in expected_final_lives(known).collect()}
    first, second = (150 + 200) / (100 + 100), 180 / 150
    assert got == {1: (2, 180, pytest.approx(180), 180), 2: (1, 200, pytest.approx(200 * second), 207),
                   3: (0, 40, pytest.approx(40 * first * second), 40)}
    assert expected_final_lives(lives_by_delay(spark.createDataFrame([], COLUMNS), dt.date(2026, 3, 1))).collect() == []
