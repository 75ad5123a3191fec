"""The whole load in one job: delivered files to raw tables, and those to a published star.

Run as a program it ends with status 1 when any file failed to load, so that
a scheduler does not go on with an incomplete load:

    spark-submit starmart/load.py LINES_TABLE MANIFEST_TABLE OUTPUT_FOLDER
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import WarehouseConfig
from starmart.plans import staging
from starmart.plans.warehouse import RawTables
from starmart.session import RECOMMENDED_CONF
from starmart.sources.delivered import IngestRun, ingest
from starmart.sources.store import publish_star

# Raw columns that the star reads from each delivered source.
SOURCES = {"operadoras": staging.CARRIER_COLUMNS, "produtos": staging.PRODUCT_COLUMNS,
           "beneficiarios": staging.ENROLLMENT_COLUMNS, "financeiro": staging.LEDGER_COLUMNS}
OTHER_NAMES = {"registro_operadora": "registro_ans"}


def _integer(text: Column) -> Column:
    return text.try_cast("int")


def _amount(text: Column) -> Column:
    return F.translate(text, ",.", ".?").try_cast("decimal(18,2)")


# How the typed columns are read; each gives NULL where staging would fail.
READERS = {
    "produtos": {"id_plano": _integer},
    "beneficiarios": {"id_cmpt_movel": lambda text: F.try_to_date(text, "yyyy-MM"), "cd_municipio": _integer,
                      "qt_beneficiario_ativo": _integer},
    "financeiro": {"data": lambda text: text.try_cast("date"), "vl_saldo_inicial": _amount,
                   "vl_saldo_final": _amount},
}


def _delivered(table: DataFrame, name: str) -> Column:
    """A column by its raw or other name in any letter case; NULL where no file has it."""
    found = {c.lower(): c for c in table.columns}
    columns = [F.col(f"`{found[n]}`") for n in (name, OTHER_NAMES.get(name)) if n in found]
    return F.coalesce(*columns) if columns else F.lit(None).cast("string")


def _readable(readers: Mapping[str, Callable[[Column], Column]]) -> Callable[[DataFrame], Column]:
    def check(table: DataFrame) -> Column:
        fits = F.lit(True)
        for name, read in readers.items():
            text = _delivered(table, name)
            fits = fits & (text.isNull() | read(text).isNotNull())
        return fits

    return check


def load_warehouse(spark: SparkSession, lines: DataFrame, manifest: DataFrame, root: str,
                   config: WarehouseConfig = WarehouseConfig()) -> tuple[DataFrame, IngestRun]:
    """Load the files under ``root``, publish the star of their lines, and return stored row counts and the run.

    Lines with a wrong number of fields or a value that staging cannot read
    are set aside in ``quarantine`` of the run's folder. A missing file or source does not
    stop the build; the run's record tells of it.
    """
    run = ingest(spark, lines, manifest, root, {source: _readable(readers) for source, readers in READERS.items()})
    empty = spark.createDataFrame([], "none string")
    tables = {source: spark.read.parquet(f"{run.root}/raw/{source}") if source in run.sources else empty
              for source in SOURCES}
    raw = RawTables(*[table.select(*[_delivered(table, name).alias(name) for name in dict.fromkeys(SOURCES[source].values())])
                      for source, table in tables.items()])
    star = publish_star(spark, raw, f"{run.root}/star", config)
    loaded = [table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("raw").alias("layer"),
                                                                F.lit(source).alias("table_name"), "rows")
              for source, table in tables.items()]
    stored = star.select(F.lit("dw").alias("layer"), "table_name", "rows")
    return functools.reduce(DataFrame.unionByName, loaded, stored), run


def main(lines: str, manifest: str, root: str) -> None:
    """Load from two Parquet tables; a failed load raises after all that could be loaded is stored."""
    builder = SparkSession.builder.appName("starmart-load")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    report, run = load_warehouse(spark, spark.read.parquet(lines), spark.read.parquet(manifest), root)
    report.show(truncate=False)
    run.raise_if_failed()


if __name__ == "__main__":
    main(*sys.argv[1:])
