"""Staging: keep, rename and type the columns the star needs, and drop unusable rows.

Raw tables hold every value as text. Column names are resolved
case-insensitively, so the same code stages the stored raw tables
(lower-case headers) and tables ingested from delivered files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import month_start, pad_left, parse_comma_decimal
from starmart.operators.filters import keep_any_nonzero, keep_positive, require_keys

# Raw column read for each staged column, per source.
CARRIER_COLUMNS = {
    "carrier_id": "registro_operadora", "tax_id": "cnpj", "legal_name": "razao_social",
    "trade_name": "nome_fantasia", "modality": "modalidade", "hq_city": "cidade", "hq_state": "uf",
}
PRODUCT_COLUMNS = {
    "plan_id": "id_plano", "plan_code": "cd_plano", "carrier_id": "registro_operadora",
    "contract_type": "gr_contratacao", "coverage": "cobertura", "segment": "gr_sgmt_assistencial",
    "plan_status": "situacao_plano", "reach": "abrangencia_cobertura",
}
ENROLLMENT_COLUMNS = {
    "period": "id_cmpt_movel", "carrier_id": "cd_operadora", "plan_code": "cd_plano",
    "city_code": "cd_municipio", "city": "nm_municipio", "state": "sg_uf",
    "lives": "qt_beneficiario_ativo",
}
LEDGER_COLUMNS = {
    "period": "data", "carrier_id": "reg_ans", "account_code": "cd_conta_contabil",
    "description": "descricao", "opening": "vl_saldo_inicial", "closing": "vl_saldo_final",
}
# The delivered carrier files name the registration id differently.
DELIVERED_CARRIER_COLUMNS = {**CARRIER_COLUMNS, "carrier_id": "registro_ans"}


def _src(names: Mapping[str, str], staged: str):
    return F.col(f"`{names[staged]}`")


def stage_carriers(raw: DataFrame, names: Mapping[str, str] = CARRIER_COLUMNS) -> DataFrame:
    """Seven carrier columns, values unchanged; rows without a registration id go."""
    out = raw.select(*[_src(names, c).cast("string").alias(c) for c in CARRIER_COLUMNS])
    return require_keys(out, ["carrier_id"])


def stage_products(raw: DataFrame, names: Mapping[str, str] = PRODUCT_COLUMNS) -> DataFrame:
    """Eight plan columns with the plan id as integer; no row filter."""
    return raw.select(*[
        (_src(names, c).cast("int") if c == "plan_id" else _src(names, c).cast("string")).alias(c)
        for c in PRODUCT_COLUMNS
    ])


def stage_enrollment(raw: DataFrame, names: Mapping[str, str] = ENROLLMENT_COLUMNS,
                     id_width: int | None = None) -> DataFrame:
    """Typed enrollment rows with active lives above zero.

    ``id_width`` left-pads shorter carrier ids with zeros so they match the registry.
    """
    carrier = _src(names, "carrier_id").cast("string")
    if id_width:
        carrier = pad_left(carrier, id_width)
    out = raw.select(
        month_start(_src(names, "period")).alias("period"),
        carrier.alias("carrier_id"),
        _src(names, "plan_code").cast("string").alias("plan_code"),
        _src(names, "city_code").cast("int").alias("city_code"),
        _src(names, "city").cast("string").alias("city"),
        _src(names, "state").cast("string").alias("state"),
        _src(names, "lives").cast("int").alias("lives"),
    )
    return keep_positive(out, "lives")


def stage_ledger(raw: DataFrame, names: Mapping[str, str] = LEDGER_COLUMNS,
                 thousands: str | None = None) -> DataFrame:
    """Typed ledger rows; amounts use a decimal comma; rows with no non-zero balance go."""
    out = raw.select(
        _src(names, "period").cast("date").alias("period"),
        _src(names, "carrier_id").cast("string").alias("carrier_id"),
        _src(names, "account_code").cast("string").alias("account_code"),
        _src(names, "description").cast("string").alias("description"),
        parse_comma_decimal(_src(names, "opening"), thousands=thousands).alias("opening"),
        parse_comma_decimal(_src(names, "closing"), thousands=thousands).alias("closing"),
    )
    return keep_any_nonzero(out, ["opening", "closing"])
