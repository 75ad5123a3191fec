"""Parameters of the health-insurance warehouse, with their defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Region of each Brazilian state code (UF), matched case-sensitively.
REGIONS = {
    "Norte": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MS", "MT"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}
UNKNOWN_REGION = "Desconhecido"

# Portuguese month names, January to December.
MONTH_NAMES = ("Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho",
               "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro")

# Account classification by code prefix: first matching prefix wins.
ACCOUNT_TYPES = (("3", "Receita"), ("4", "Despesa"))
PREMIUM_GROUP = "Receita de Contraprestação"
CLAIMS_GROUP = "Despesa Assistencial"
OTHER_GROUP = "Outras Contas"
ACCOUNT_GROUPS = (("31", PREMIUM_GROUP), ("41", CLAIMS_GROUP))
INCOME_STATEMENT_PREFIXES = ("3", "4")
EXPENSE_TYPE = "Despesa"

NOT_INFORMED = "Não Informado"

# Loss-ratio labels.
CRITICAL_COLOR = "#C0392B"
NORMAL_COLOR = "#27AE60"
CRITICAL_STATUS = "⚠ Sinistralidade Crítica"
NORMAL_STATUS = "✓ Sinistralidade Normal"


@dataclass(frozen=True)
class WarehouseConfig:
    """Everything that shapes the star and the measures.

    The options at the end correct known fan-outs of the default model:
    ``one_label_per_code`` keeps a single description per account code,
    ``product_key_with_carrier`` matches plans on code and carrier,
    ``normalize_cities`` title-cases member cities too, and ``id_width`` pads
    enrollment carrier ids with leading zeros.
    """

    calendar_start: dt.date = dt.date(2023, 1, 1)
    calendar_end: dt.date = dt.date(2027, 12, 31)
    group_keyword: str = "COOPVIDA"
    group_label: str = "Grupo"
    other_label: str = "Outros"
    focal_carrier: str = "312827"
    focal_state: str = "CE"
    loss_ratio_threshold: str = "0.9"
    top_k: int = 5
    one_label_per_code: bool = False
    product_key_with_carrier: bool = False
    normalize_cities: bool = False
    id_width: int | None = None
