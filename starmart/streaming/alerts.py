"""Stretches of critical loss ratio per carrier, with one alert for each that lasts, while ledger balances keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import CLAIMS_GROUP, INCOME_STATEMENT_PREFIXES, PREMIUM_GROUP, WarehouseConfig
from starmart.operators.filters import keep_prefixes
from starmart.functions.columns import exact_ratio_at_least, safe_ratio
from starmart.operators.stretches import quarters_of, stretches
from starmart.plans.staging import stage_ledger
from starmart.plans.warehouse import Star, dim_account, dim_calendar, dim_carrier, dim_location, fact_ledger, ledger_leaves
from starmart.sources.versions import publish, read_newest
from starmart.streaming.tables import file_stream, finished, keep_table

ALERT_AFTER = 2  # critical quarters in a row that raise an alert
RAISED = "carrier_id string, first_quarter date, alert_quarter date, batch int"


def balances(staged: DataFrame) -> DataFrame:
    """Staged balances summed per account, wording, carrier and period; a row for each, zero sums included."""
    return staged.groupBy("period", "carrier_id", "account_code", "description").agg(
        F.sum("opening").alias("opening"), F.sum("closing").alias("closing"))


def loss_terms(ledger: DataFrame, calendar: DataFrame, carrier: DataFrame, location: DataFrame, config: WarehouseConfig) -> DataFrame:
    """Claims and premiums on closing balances per carrier and quarter, as the ledger fact of these rows gives them."""
    income = keep_prefixes(ledger, "account_code", INCOME_STATEMENT_PREFIXES)
    account = dim_account(income, config.one_label_per_code)
    fact = fact_ledger(ledger_leaves(income), calendar, carrier, account, location)
    sums = Star(config, None, calendar, carrier, location, None, account, fact, None).rollup(
        "fact_ledger", ["carrier_id", "year", "quarter", "account_group"], ["closing"])
    of = lambda group: F.sum(F.when(F.col("account_group") == group, F.col("closing")))
    return sums.groupBy("carrier_id", F.make_date("year", F.col("quarter") * 3 - 2, F.lit(1)).alias("first_day")).agg(
        of(CLAIMS_GROUP).alias("claims"), of(PREMIUM_GROUP).alias("premiums"))


def critical_runs(terms: DataFrame, threshold: str, alert_after: int = ALERT_AFTER) -> DataFrame:
    """Unbroken runs of critical quarters per carrier; ``alert_quarter`` is null where a run is too short for an alert."""
    critical = terms.where(exact_ratio_at_least(F.col("claims"), F.col("premiums"), threshold))
    runs = stretches(critical, ["carrier_id"], quarters_of("first_day"), [
        F.min("first_day").alias("first_quarter"), F.count(F.lit(1)).cast("int").alias("quarters"),
        F.max(safe_ratio("claims", "premiums")).alias("worst_loss_ratio")], "quarters_away")
    alert = F.when(F.col("quarters") >= alert_after, F.add_months("first_quarter", 3 * (alert_after - 1)))
    return runs.select("carrier_id", "first_quarter", alert.alias("alert_quarter"), "quarters", "worst_loss_ratio")


def raise_alerts(runs: DataFrame, folder: str, batch: int) -> None:
    """Append the runs that are due an alert and had none to ``folder``, under the number of the batch.

    A batch repeated after a failure replaces what it wrote, and a run that
    joins others keeps the alerts they had.
    """
    spark = runs.sparkSession
    raised = spark.read.schema(RAISED).parquet(folder) if batch else spark.createDataFrame([], RAISED)
    before = raised.where(F.col("batch") < batch).select(F.col("carrier_id").alias("of"), F.col("alert_quarter").alias("at"))
    last = F.add_months("first_quarter", 3 * (F.col("quarters") - 1))
    had = (F.col("carrier_id") == F.col("of")) & F.col("at").between(F.col("first_quarter"), last)
    due = runs.where("alert_quarter IS NOT NULL").join(before, had, "left_anti")
    due.select("carrier_id", "first_quarter", "alert_quarter").write.mode("overwrite").parquet(f"{folder}/batch={batch}")


def run_alerts(spark: SparkSession, source_dir: str, file_glob: str, folder: str, carriers: DataFrame,
               config: WarehouseConfig = WarehouseConfig()) -> DataFrame:
    """Read the balances that arrived since the last run, and return the runs of critical quarters as they are now.

    ``carriers`` are the staged carriers. New alerts are appended to
    ``{folder}/alerts``. The state holds a row per carrier, period, account and
    wording; late balances may lengthen, join, split or end runs.
    """
    calendar, carrier = dim_calendar(spark, config.calendar_start, config.calendar_end), dim_carrier(carriers, config)
    # The fact places a carrier at its own seat, so the carriers' places are all that it needs.
    location = dim_location(spark.createDataFrame([], "state string, city string"), carriers)

    def finish(totals: DataFrame, batch: int) -> DataFrame:
        runs = publish(critical_runs(loss_terms(totals, calendar, carrier, location, config), config.loss_ratio_threshold),
                       f"{folder}/runs-found")
        raise_alerts(runs, f"{folder}/alerts", batch)
        return runs

    stream = balances(stage_ledger(file_stream(spark, source_dir, file_glob)))
    finished(keep_table(stream, f"{folder}/runs", f"{folder}/checkpoint", finish))
    return read_newest(spark, f"{folder}/runs")
