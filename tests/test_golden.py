"""A hand-made warehouse whose every table and measure is known in advance.

The carriers, plans, enrollment and ledger rows below are made up for the
test. They hold one case of each cleaning rule: a NULL carrier id, zero
lives, all-zero and NULL-opening balances, two spellings of one city, a
state without cities, an account whose child is zero, and rows that the fact
lookups drop.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starmart.config import WarehouseConfig
from starmart.plans.measures import evaluate
from starmart.plans.warehouse import RawTables, Staged, build_star, ledger_leaves

CONFIG = WarehouseConfig(focal_carrier="100001", group_keyword="COOPVIDA", group_label="Coops",
                         focal_state="CE", top_k=2)

CARRIERS = [
    ("100001", "11111111000111", "COOPVIDA ALFA COOPERATIVA", "COOPVIDA ALFA", "Cooperativa Médica",
     "FORTALEZA", "CE"),
    ("100002", "22222222000122", "Coopvida Beta do Vale", None, "Cooperativa Médica",
     "JUAZEIRO DO NORTE", "CE"),
    ("100003", "33333333000133", "GAMA SAÚDE S.A.", "GAMA-VIDA", "Medicina de Grupo", "SÃO PAULO",
     "SP"),
    ("100004", "44444444000144", "DELTA SEGUROS", "DELTA COOPVIDA", "Seguradora", None, "XX"),
    ("100005", "55555555000155", "ÉPSILON CAIXA", None, "Autogestão", "RECIFE", None),
    (None, "66666666000166", "SEM REGISTRO", None, "Seguradora", "NATAL", "RN"),
]
PRODUCTS = [
    ("1", "P1", "100001", "Individual", "Médica", "Hospitalar", "Ativo", "Estadual"),
    ("2", "P2", "100002", None, "Médica", " ", "Ativo", "Municipal"),
    ("3", "P3", "100003", "Coletivo Empresarial", "Médica", "Ambulatorial", "Cancelado", "Nacional"),
    ("4", "P4", "100004", "Individual", "Odontológica", "Odontológico", "Ativo", "Nacional"),
]
ENROLLMENT = [
    ("2026-01", "100001", "P1", "1", "Fortaleza", "CE", "30"),
    ("2026-01", "100001", "P1", "1", "Fortaleza", "CE", "10"),
    ("2026-01", "100001", "P1", "2", "Cascavel", "PR", "10"),
    ("2026-01", "100002", "P2", "3", "Juazeiro do Norte", "CE", "10"),
    ("2026-01", "100003", "P3", "4", "Cascavel", "CE", "20"),
    ("2026-01", "100004", "P4", "1", "Fortaleza", "CE", "20"),
    ("2026-01", "100001", "P1", "5", "Sobral", "CE", "0"),
    ("2026-01", "999999", "P1", "6", "Crato", "CE", "7"),
    ("2026-01", "100001", "P9", "1", "Fortaleza", "CE", "7"),
    ("2022-12", "100001", "P1", "1", "Fortaleza", "CE", "7"),
]
LEDGER = [
    ("2025-07-01", "100001", "3", "RECEITAS", "400,00", "1000,00"),
    ("2025-07-01", "100001", "31", "CONTRAPRESTAÇÕES", "400,00", "1000,00"),
    ("2025-07-01", "100001", "3111", "MENSALIDADES", "400,00", "1000,00"),
    ("2025-07-01", "100001", "4", "DESPESAS", "520,00", "950,50"),
    ("2025-07-01", "100001", "41", "EVENTOS", "500,00", "900,00"),
    ("2025-07-01", "100001", "411", "CONSULTAS", "500,00", "900,00"),
    ("2025-07-01", "100001", "46", "ADMINISTRATIVAS", "20,00", "50,50"),
    ("2025-07-01", "100001", "461", "PESSOAL", "0,00", "0,00"),
    ("2025-07-01", "100001", "12", "ATIVO CIRCULANTE", "5,00", "6,00"),
    ("2025-07-01", "100002", "41", "EVENTOS", "0,00", "80,00"),
    ("2025-07-01", "100003", "31", "CONTRAPRESTAÇÕES", None, "200,00"),
    ("2025-07-01", "100003", "41", "EVENTOS", None, "0,00"),
    ("2025-07-01", "100004", "31", "CONTRAPRESTAÇÕES", "0,00", "70,00"),
]


def _raw(spark, products=PRODUCTS, ledger=LEDGER) -> RawTables:
    s = "string"
    return RawTables(
        spark.createDataFrame(CARRIERS, ", ".join(f"{c} {s}" for c in [
            "registro_operadora", "cnpj", "razao_social", "nome_fantasia", "modalidade",
            "cidade", "uf"])),
        spark.createDataFrame(products, ", ".join(f"{c} {s}" for c in [
            "id_plano", "cd_plano", "registro_operadora", "gr_contratacao", "cobertura",
            "gr_sgmt_assistencial", "situacao_plano", "abrangencia_cobertura"])),
        spark.createDataFrame(ENROLLMENT, ", ".join(f"{c} {s}" for c in [
            "id_cmpt_movel", "cd_operadora", "cd_plano", "cd_municipio", "nm_municipio", "sg_uf",
            "qt_beneficiario_ativo"])),
        spark.createDataFrame(ledger, ", ".join(f"{c} {s}" for c in [
            "data", "reg_ans", "cd_conta_contabil", "descricao", "vl_saldo_inicial",
            "vl_saldo_final"])),
    )


@pytest.fixture(scope="module")
def star(spark):
    return build_star(spark, _raw(spark), CONFIG)


def _one(df, col):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][col]


def test_staging_and_dimensions(spark, star):
    st = Staged.from_raw(_raw(spark), CONFIG)
    assert [st.carriers.count(), st.products.count(), st.enrollment.count(),
            st.ledger.count()] == [5, 4, 9, 11]
    assert star.calendar.count() == 1826
    keys = {r["day"]: r["date_sk"] for r in star.calendar.where(
        "day in (date'2025-07-01', date'2026-01-01')").collect()}
    assert keys == {dt.date(2025, 7, 1): 913, dt.date(2026, 1, 1): 1097}

    carriers = {r["carrier_id"]: r for r in star.carrier.collect()}
    assert len(carriers) == 5 and star.carrier.count() == 5
    assert carriers["100002"]["trade_name"] == "Coopvida Beta Do Vale"
    assert carriers["100003"]["trade_name"] == "Gama-vida"
    assert carriers["100005"]["trade_name"] == "Épsilon Caixa"
    assert carriers["100004"]["carrier_group"] == "Outros"
    assert carriers["100001"]["carrier_group"] == "Coops"

    locations = [(r["state"], r["city"], r["region"]) for r in star.location.collect()]
    assert len(locations) == 8
    cities = {c for _, c, _ in locations}
    assert {"Juazeiro do Norte", "Juazeiro Do Norte", "Crato"} <= cities
    assert not cities & {"Sobral", "Recife", "Natal"}
    assert ("XX", None, "Desconhecido") in locations

    products = {r["plan_code"]: r for r in star.product.collect()}
    assert len(products) == 4
    assert products["P2"]["contract_type"] == "Não Informado"
    assert products["P2"]["segment"] == "Não Informado"

    accounts = {r["account_code"]: r for r in star.account.collect()}
    assert len(accounts) == 7 and star.account.count() == 7
    assert accounts["3111"]["level_3"] is None
    assert [accounts["41"][f"level_{i}"] for i in (2, 3, 4)] == ["Eventos"] * 3


def test_leaves_and_facts(spark, star):
    st = Staged.from_raw(_raw(spark), CONFIG)
    leaves = {(r["carrier_id"], r["account_code"]) for r in ledger_leaves(st.ledger).collect()}
    assert len(leaves) == 7
    assert ("100001", "46") in leaves and ("100002", "41") in leaves
    assert ("100001", "41") not in leaves
    assert star.fact_ledger.count() == 5
    fe = star.fact_enrollment.collect()
    assert len(fe) == 5 and sum(r["lives"] for r in fe) == 100


def test_financial_measures(star):
    names = ["total_change", "premium_revenue", "claims_expense", "operating_profit",
             "loss_ratio", "loss_ratio_status", "other_expenses"]
    got = {r["carrier_id"]: tuple(r[n] for n in names)
           for r in evaluate(star, names, ["carrier_id"]).collect()}
    critical, normal = "⚠ Sinistralidade Crítica", "✓ Sinistralidade Normal"
    assert got["100001"] == (Decimal("1030.50"), Decimal("600.00"), Decimal("400.00"),
                             Decimal("200.00"), 0.9, critical, Decimal("30.50"))
    assert got["100002"] == (Decimal("80.00"), None, Decimal("80.00"), Decimal("-80.00"), None,
                             normal, None)
    assert got["100003"] == (None, None, None, None, None, normal, None)
    total = evaluate(star, names).collect()[0]
    assert tuple(total[n] for n in names[:4]) == (Decimal("1110.50"), Decimal("600.00"),
                                                  Decimal("480.00"), Decimal("120.00"))
    assert total["loss_ratio"] == pytest.approx(980 / 1200)
    assert total["loss_ratio_status"] == normal and total["other_expenses"] == Decimal("30.50")
    by_group = evaluate(star, ["premium_revenue"], ["account_group"]).collect()
    assert len(by_group) == 3 and {r["premium_revenue"] for r in by_group} == {Decimal("600.00")}


def test_market_measures(star):
    assert _one(evaluate(star, ["total_lives"]), "total_lives") == 100
    assert _one(evaluate(star, ["modality_lives"]), "modality_lives") == 100
    ranked = {r["modality"]: (r["modality_rank"], r["top_modality_lives"]) for r in
              evaluate(star, ["modality_rank", "top_modality_lives"], ["modality"]).collect()}
    assert ranked == {"Cooperativa Médica": (1, 60), "Medicina de Grupo": (2, 20),
                      "Seguradora": (2, 20), "Autogestão": (3, None)}
    assert _one(evaluate(star, ["group_share"]), "group_share") == pytest.approx(0.6)
    cells = {(r["state"], r["city"]): (r["group_share"], r["city_sort_key"]) for r in
             evaluate(star, ["group_share", "city_sort_key"], ["state", "city"]).collect()}
    assert cells[("CE", "Cascavel")][0] is None
    assert cells[("PR", "Cascavel")][0] == pytest.approx(1.0)
    assert cells[("CE", "Cascavel")][1] == pytest.approx(10 / 30)
    assert cells[("PR", "Cascavel")][1] == pytest.approx(10 / 30)
    assert _one(evaluate(star, ["market_share"]), "market_share") == pytest.approx(0.5)
    assert _one(evaluate(star, ["market_share"], (), {"modality": ["Seguradora"]}),
                "market_share") is None
    assert _one(evaluate(star, ["share_within_group"]), "share_within_group") == pytest.approx(50 / 60)
    assert _one(evaluate(star, ["share_within_state"]), "share_within_state") == pytest.approx(50 / 90)
    assert _one(evaluate(star, ["share_within_state"], (), {"state": ["CE"]}),
                "share_within_state") == pytest.approx(40 / 90)


def test_fan_out_options(spark):
    extra_plan = PRODUCTS + [("5", "P1", "100003", "Individual", "Médica", "Hospitalar", "Ativo",
                              "Estadual")]
    default = build_star(spark, _raw(spark, products=extra_plan), CONFIG).fact_enrollment.collect()
    assert (len(default), sum(r["lives"] for r in default)) == (7, 150)
    keyed = WarehouseConfig(**{**CONFIG.__dict__, "product_key_with_carrier": True})
    fixed = build_star(spark, _raw(spark, products=extra_plan), keyed).fact_enrollment.collect()
    assert (len(fixed), sum(r["lives"] for r in fixed)) == (5, 100)

    reworded = LEDGER + [("2025-07-01", "100002", "41", "SINISTROS", "0,00", "0,00")]
    reworded[9] = ("2025-07-01", "100002", "41", "SINISTROS", "0,00", "80,00")
    many = build_star(spark, _raw(spark, ledger=reworded[:-1]), CONFIG)
    assert many.account.count() == 23 and many.fact_ledger.count() == 21
    assert _one(evaluate(many, ["claims_expense"]), "claims_expense") == Decimal("2080.00")
    one = WarehouseConfig(**{**CONFIG.__dict__, "one_label_per_code": True})
    single = build_star(spark, _raw(spark, ledger=reworded[:-1]), one)
    assert single.account.count() == 7 and single.fact_ledger.count() == 5
    assert _one(evaluate(single, ["claims_expense"]), "claims_expense") == Decimal("480.00")
