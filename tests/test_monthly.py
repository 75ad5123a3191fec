"""Deliveries applied to a published fact leave what a build from all rows gives, and touch only their months.

The rows are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from starmart.plans.warehouse import RawTables
from starmart.sources.monthly import apply_delivery, publish_months, published_fact

ENROLLMENT = ("id_cmpt_movel string, cd_operadora string, cd_plano string, cd_municipio string, nm_municipio string, "
              "sg_uf string, qt_beneficiario_ativo string")


def row(month: str, lives: str | None, city: str | None = "Fortaleza", plan: str = "P1", state: str | None = "CE") -> tuple:
    return (month, "100001", plan, "1", city, state, lives)


FIRST = [row("2026-01", "10"), row("2026-02", "20"), row("2026-02", "20"), row("2026-03", "30", "Sobral")]
SECOND = [row("2026-02", "5", "Crato"), row("2026-04", "7", "Crato"), row("2026-04", "1", None), row("2026-01", "0"), row("2026-03", None),
          row("2026-03", "4", plan="unknown"), row("2026-02", "9", state=None)]


@pytest.fixture
def tables(spark):
    carriers = spark.createDataFrame([("100001", "1", "ALFA", None, "Seguradora", "RECIFE", "PE")],
                                     "registro_operadora string, cnpj string, razao_social string, nome_fantasia string, "
                                     "modalidade string, cidade string, uf string")
    products = spark.createDataFrame([(str(k), code, "100001") for k, code in enumerate(["P1", "P1", "P2"])],
                                     "id_plano string, cd_plano string, registro_operadora string")
    for name in ("gr_contratacao", "cobertura", "gr_sgmt_assistencial", "situacao_plano", "abrangencia_cobertura"):
        products = products.selectExpr("*", f"CAST(NULL AS STRING) AS {name}")
    return lambda rows: RawTables(carriers, products, spark.createDataFrame(rows, ENROLLMENT), None)


def lives(spark, root) -> list[tuple]:
    read = lambda name: spark.read.parquet(f"{root}/{name}")
    fact = published_fact(spark, root)
    rows = (fact.join(read("dim_calendar"), "date_sk").join(read("dim_carrier"), "carrier_sk").join(read("dim_location"), "location_sk"))
    assert rows.count() == fact.count()  # every key has its dimension row, and one only
    return sorted(tuple(r) for r in rows.select("day", "carrier_id", "product_sk", "state", "city", "lives").collect())


def files(root) -> dict[str, float]:
    return {f"{folder}/{name}": os.path.getmtime(f"{folder}/{name}") for folder, _, names in os.walk(f"{root}/fact_enrollment")
            for name in names if name.endswith(".parquet")}


def test_a_delivery_rewrites_its_months_alone(spark, tables, tmp_path):
    stepwise, whole = str(tmp_path / "stepwise"), str(tmp_path / "whole")
    publish_months(spark, tables(FIRST), stepwise)
    stored = files(stepwise)
    for attempt in (1, 2):  # the second time changes nothing
        report = {str(r["month"]): tuple(r)[1:] for r in
                  apply_delivery(spark, stepwise, spark.createDataFrame(SECOND, ENROLLMENT), "2026-05-01").collect()}
        assert report == {"2026-01-01": (20, 20, 0, False), "2026-03-01": (60, 60, 0, True),
                          "2026-02-01": (80 if attempt == 1 else 90, 90, 10 if attempt == 1 else 0, True),
                          "2026-04-01": (None if attempt == 1 else 14, 14, 14 if attempt == 1 else 0, True)}
    january = {f: t for f, t in stored.items() if f in files(stepwise)}
    assert len(january) == 1 and all(files(stepwise)[f] == t for f, t in january.items())
    publish_months(spark, tables(FIRST + SECOND), whole)
    assert lives(spark, stepwise) == lives(spark, whole)


def test_a_corrected_delivery_takes_back_its_rows(spark, tables, tmp_path):
    root = str(tmp_path / "star")
    publish_months(spark, tables(FIRST), root)
    first = lives(spark, root)
    apply_delivery(spark, root, spark.createDataFrame(SECOND, ENROLLMENT), "2026-05-01")
    report = apply_delivery(spark, root, spark.createDataFrame([], ENROLLMENT), "2026-05-01").collect()
    assert lives(spark, root) == first
    assert {str(r["month"]): r["change"] for r in report} == {"2026-01-01": 0, "2026-02-01": -10, "2026-03-01": 0, "2026-04-01": -14}
