"""From delivered files to a published star: bad lines are set aside, missing files do not stop the build.

The lines are made up for the test.
"""

from __future__ import annotations

import pytest

from starmart.load import load_warehouse

FILES = {
    "operadoras/a.csv": ["Registro_ANS;CNPJ;Razao_Social;Nome_Fantasia;Modalidade;Cidade;UF",
                         "100001;1;ALFA;;Seguradora;FORTALEZA;CE"],
    "produtos/a.csv": ["ID_PLANO;CD_PLANO;REGISTRO_OPERADORA", "1;P1;100001", "x;P2;100001", ";P3;100001"],
    "beneficiarios/a.csv": ["ID_CMPT_MOVEL;CD_OPERADORA;CD_PLANO;CD_MUNICIPIO;NM_MUNICIPIO;SG_UF;QT_BENEFICIARIO_ATIVO",
                            "2026-01;100001;P1;1;Fortaleza;CE;30", "2026-01;100001;P1;1;Fortaleza;CE;many",
                            "January;100001;P1;1;Fortaleza;CE;1", "2026-01;100001;P1;1"],
}


def test_load_publishes_what_can_be_read(spark, tmp_path):
    lines = spark.createDataFrame([(name, n, bytearray(line.encode())) for name, rows in FILES.items()
                                   for n, line in enumerate(rows, start=1)],
                                  "file_name string, line_number bigint, line binary")
    manifest = spark.createDataFrame([(name.split("/")[0], name, ";", True) for name in [*FILES, "financeiro/a.csv"]],
                                     "source_name string, file_name string, delimiter string, has_header boolean")
    loads = [load_warehouse(spark, lines, manifest, str(tmp_path)) for _ in range(2)]
    for report, run in loads:  # the first stays readable after the second
        assert {(r["layer"], r["table_name"]): r["rows"] for r in report.collect()} == {
            ("raw", "operadoras"): 1, ("raw", "produtos"): 2, ("raw", "beneficiarios"): 1, ("raw", "financeiro"): 0,
            ("dw", "dim_calendar"): 1826, ("dw", "dim_carrier"): 1, ("dw", "dim_location"): 1, ("dw", "dim_product"): 2,
            ("dw", "dim_account"): 0, ("dw", "fact_ledger"): 0, ("dw", "fact_enrollment"): 1}
        aside = spark.read.parquet(f"{run.root}/quarantine")
        assert sorted((r["file_name"], r["line_number"]) for r in aside.collect()) == [
            ("beneficiarios/a.csv", 3), ("beneficiarios/a.csv", 4), ("beneficiarios/a.csv", 5), ("produtos/a.csv", 3)]
        with pytest.raises(RuntimeError, match="financeiro/a.csv"):
            run.raise_if_failed()
