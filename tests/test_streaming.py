"""Streams equal what a batch over all rows gives, and resume without double counting. The rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

from starmart import jobs
from starmart.plans.staging import stage_enrollment
from starmart.streaming.alerts import run_alerts
from starmart.streaming.enrollment import lives_by_period_carrier, run_enrollment_lives
from starmart.streaming.presence import run_presence

from helpers import assert_same_rows

SCHEMA = ("id_cmpt_movel string, cd_operadora string, cd_plano string, cd_municipio string, "
          "nm_municipio string, sg_uf string, qt_beneficiario_ativo string, dt_carga string")
# Made-up enrollment rows: a repeated row, a null carrier, zero lives, and a
# restatement for an old period arriving in a later file.
FIRST = [("2024-01", "1", "P", "1", "A", "CE", "5", "2024-02-01"),
         ("2024-01", "1", "P", "1", "A", "CE", "5", "2024-02-01"),
         ("2024-01", None, "P", "1", "A", "CE", "2", "2024-02-01"),
         ("2024-02", "2", "Q", "2", "B", "PE", "0", "2024-03-01")]
SECOND = [("2024-01", "1", "P", "1", "A", "CE", "7", "2025-01-15"),
          ("2024-02", "2", "Q", "2", "B", "PE", "3", "2024-03-01")]


def test_stream_resumes_and_matches_batch(spark):
    source = tempfile.mkdtemp(prefix="starmart-stream-src-")
    work = tempfile.mkdtemp(prefix="starmart-stream-")
    table, checkpoint = f"{work}/table", f"{work}/checkpoint"
    spark.createDataFrame(FIRST, SCHEMA).coalesce(1).write.parquet(f"{source}/part=1")
    first = run_enrollment_lives(spark, f"{source}/part=1", "*.parquet", table, checkpoint)
    batch = lives_by_period_carrier(stage_enrollment(spark.createDataFrame(FIRST, SCHEMA)))
    assert_same_rows(batch.collect(), first.collect())

    # New file lands in the same folder; the restarted query reads only that file.
    spark.createDataFrame(SECOND, SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{source}/part=1")
    second = run_enrollment_lives(spark, f"{source}/part=1", "*.parquet", table, checkpoint)
    both = lives_by_period_carrier(stage_enrollment(spark.createDataFrame(FIRST + SECOND, SCHEMA)))
    assert_same_rows(both.collect(), second.collect())
    got = {(str(r["period"]), r["carrier_id"]): (r["lives"], r["rows"]) for r in second.collect()}
    assert got[("2024-01-01", "1")] == (17, 3)


def test_stream_job_reads_a_folder_table(spark):
    source = tempfile.mkdtemp(prefix="starmart-stream-folder-")
    spark.createDataFrame(FIRST + SECOND, SCHEMA).repartition(3).write.parquet(
        f"{source}/enrollment_counts.parquet")
    got = jobs.stream_enrollment_lives(spark, source)
    both = lives_by_period_carrier(stage_enrollment(spark.createDataFrame(FIRST + SECOND, SCHEMA)))
    assert_same_rows(both.collect(), got.collect())


def test_stream_job_follows_a_replaced_file(spark, tmp_path):
    write = lambda rows: spark.createDataFrame(rows, SCHEMA).toPandas().to_parquet(tmp_path / "enrollment_counts.parquet")
    lives = lambda: {(str(r["period"]), r["carrier_id"]): r["lives"] for r in jobs.stream_enrollment_lives(spark, str(tmp_path)).collect()}
    write(FIRST)
    before = lives()
    assert before == lives() == {("2024-01-01", "1"): 10, ("2024-01-01", None): 2}
    spark.createDataFrame(SECOND, SCHEMA).toPandas().to_parquet(tmp_path / "enrollment_counts_2.parquet")
    assert lives() == {("2024-01-01", "1"): 17, ("2024-01-01", None): 2, ("2024-02-01", "2"): 3}
    write(SECOND)
    assert lives() == {("2024-01-01", "1"): 14, ("2024-02-01", "2"): 6}


def test_presence_joins_stretches_when_a_late_month_arrives(spark, tmp_path):
    row = lambda month, lives="5", city="1": (month, "c", "P", city, "A", "CE", lives, "2025-01-01")
    source, work = str(tmp_path / "source"), str(tmp_path / "work")

    def found(rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        return sorted((r["city_code"] or 0, str(r["first_month"]), r["months"], r["months_away"], r["lives_last"], r["still_present"])
                      for r in run_presence(spark, source, "*.parquet", work).collect())

    assert found([row("2023-12"), row("2024-02"), row("2024-02", "6"), row("2024-05"), row("2024-01", "0"), row("2024-05", city=None)]) == [
        (0, "2024-05-01", 1, None, 5, True), (1, "2023-12-01", 1, None, 5, False), (1, "2024-02-01", 1, 1, 11, False),
        (1, "2024-05-01", 1, 2, 5, True)]
    assert found([row("2024-01")])[1:] == [(1, "2023-12-01", 3, None, 11, False), (1, "2024-05-01", 1, 2, 5, True)]


def test_a_run_of_critical_quarters_raises_one_alert(spark, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    carriers = spark.createDataFrame([("c", "1", "C", None, "M", "FORTALEZA", "CE")],
                                     "carrier_id string, tax_id string, legal_name string, trade_name string, modality string, "
                                     "hq_city string, hq_state string")

    def found(*quarters):
        rows = [(day, "c", code, "conta", "0", amount) for day, claims in quarters for code, amount in (("311", "100"), ("411", claims))]
        spark.createDataFrame(rows, "data string, reg_ans string, cd_conta_contabil string, descricao string, vl_saldo_inicial string, "
                                    "vl_saldo_final string").coalesce(1).write.mode("append").parquet(source)
        runs = run_alerts(spark, source, "*.parquet", work, carriers).collect()
        raised = spark.read.parquet(f"{work}/alerts").collect()
        return (sorted((str(r["first_quarter"]), r["quarters"], str(r["alert_quarter"]), r["worst_loss_ratio"]) for r in runs),
                sorted(str(r["alert_quarter"]) for r in raised))

    assert found(("2024-10-01", "90"), ("2025-04-01", "95,5"), ("2025-07-01", "89,99")) == (
        [("2024-10-01", 1, "None", 0.9), ("2025-04-01", 1, "None", 0.955)], [])
    assert found(("2025-01-01", "91")) == ([("2024-10-01", 3, "2025-01-01", 0.955)], ["2025-01-01"])
    assert found(("2024-07-01", "120"), ("2025-10-01", "99")) == (
        [("2024-07-01", 4, "2024-10-01", 1.2), ("2025-10-01", 1, "None", 0.99)], ["2025-01-01"])
