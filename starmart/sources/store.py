"""Publishing the star as Parquet and reading it back for reporting.

Every build writes a new version folder under the star's root and never
touches earlier ones, so readers of an older version (a report running while
the star is rebuilt) keep working. Dimensions are written first and read
back; the facts are then built from the stored dimensions, so their
surrogate keys always match the published keys, even if an executor is lost
and part of a plan is recomputed. A small marker listing every table's
stored row count is written last, as the version's own partition of
``_published``; readers take the newest version that has a marker, so they
never see a half-written build. Old versions are left for the operator's
retention policy.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import os
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.config import WarehouseConfig
from starmart.plans.warehouse import (RAW_TABLES, RawTables, Staged, Star, account_base, accounts_from_base,
                                      dim_calendar, dim_carrier, dim_location, dim_product,
                                      enrollment_grain, fact_enrollment, fact_ledger,
                                      keyed_products, ledger_fact_parts, ledger_leaves)
from starmart.operators.filters import keep_prefixes
from starmart.config import INCOME_STATEMENT_PREFIXES
from starmart.session import scratch_root

STAR_TABLES = ("dim_calendar", "dim_carrier", "dim_location", "dim_product", "dim_account",
               "fact_ledger", "fact_enrollment")
DEFINITIONS = 2  # raise it when the definition of a star table changes, so that stars are rebuilt
MARKER = "_published"
WORK = "_work"
PRODUCT_KEYS = f"{WORK}/product_keys"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Snappy Parquet at ``path``, replacing what is there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_star(spark: SparkSession, raw: RawTables, root: str,
                 config: WarehouseConfig = WarehouseConfig()) -> DataFrame:
    """Build the star from the raw tables and publish its seven tables as a new version under ``root``.

    Returns one row per table with its row count as stored.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"{stamp}-{uuid.uuid4().hex[:8]}"
    base = root.rstrip("/")
    root = f"{base}/{version}"
    st = Staged.from_raw(raw, config)

    # Tables that don't need one another are written at the same time. The two
    # large inputs are each staged and scanned once: enrollment summed to its
    # natural grain, and the income-statement part of the ledger. Every later
    # step reads these stored copies.
    with ThreadPoolExecutor(max_workers=5) as writers:
        def write(make: Callable[[], DataFrame], name: str) -> Future[DataFrame]:
            return writers.submit(lambda: replace_table(make(), f"{root}/{name}"))

        grain = write(lambda: enrollment_grain(st.enrollment), f"{WORK}/enrollment_grain")
        income = write(lambda: keep_prefixes(st.ledger, "account_code", INCOME_STATEMENT_PREFIXES), f"{WORK}/income_ledger")
        keyed = write(lambda: keyed_products(st.products), PRODUCT_KEYS)
        carrier = write(lambda: dim_carrier(st.carriers, config), "dim_carrier")
        calendar = write(lambda: dim_calendar(spark, config.calendar_start, config.calendar_end), "dim_calendar")
        grain, income = grain.result(), income.result()
        location = write(lambda: dim_location(grain, st.carriers, config.normalize_cities), "dim_location")
        pairs = write(lambda: account_base(income, config.one_label_per_code), f"{WORK}/account_base").result()
        account = write(lambda: accounts_from_base(pairs, config.one_label_per_code), "dim_account")
        products_keyed = keyed.result()
        product = write(lambda: dim_product(products_keyed), "dim_product")
        calendar, carrier, location = calendar.result(), carrier.result(), location.result()
        fe = write(lambda: fact_enrollment(grain, calendar, carrier, products_keyed, location,
                                           config.product_key_with_carrier), "fact_enrollment")
        account = account.result()
        fl = write(lambda: fact_ledger(ledger_leaves(income), calendar, carrier, account, location,
                                       ledger_fact_parts(income, account)), "fact_ledger")
        product, fe, fl = product.result(), fe.result(), fl.result()
    tables = {"dim_calendar": calendar, "dim_carrier": carrier, "dim_location": location,
              "dim_product": product, "dim_account": account, "fact_ledger": fl,
              "fact_enrollment": fe}
    # All seven stored row counts in one job, one tiny row per table.
    report = functools.reduce(DataFrame.unionByName, [
        tables[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        for name in STAR_TABLES])
    marker = f"{base}/{MARKER}/version={version}"
    report.coalesce(1).write.mode("errorifexists").parquet(marker)
    return spark.read.parquet(marker)


def latest_version(spark: SparkSession, root: str) -> str:
    """Newest published version under ``root``; fails when none is published."""
    markers = spark.read.parquet(f"{root.rstrip('/')}/{MARKER}")
    newest = markers.agg(F.max("version").alias("v")).first()["v"]
    if newest is None:
        raise FileNotFoundError(f"no published star under {root}")
    return newest


def load_star(spark: SparkSession, root: str,
              config: WarehouseConfig = WarehouseConfig()) -> Star:
    """Read the newest published version of the star under ``root``."""
    root = f"{root.rstrip('/')}/{latest_version(spark, root)}"
    t = {name: spark.read.parquet(f"{root}/{name}") for name in STAR_TABLES}
    return Star(config, None, t["dim_calendar"], t["dim_carrier"], t["dim_location"],
                t["dim_product"], t["dim_account"], t["fact_ledger"], t["fact_enrollment"],
                products_keyed=spark.read.parquet(f"{root}/{PRODUCT_KEYS}"))


def input_state(spark: SparkSession, source_dir: str) -> str:
    """Digest of the path, size and modification time of every file behind the star; reads no contents."""
    paths = [f"{source_dir.rstrip('/')}/{name}.parquet" for name in RAW_TABLES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{state[0]}-{state[1]}"


def star_folder(spark: SparkSession, source_dir: str,
                config: WarehouseConfig = WarehouseConfig()) -> str:
    """Shared folder for the star of one state of an input folder and one configuration."""
    source = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    ident = f"{source}|{config!r}|{DEFINITIONS}|{input_state(spark, source_dir)}"
    digest = hashlib.sha1(ident.encode()).hexdigest()[:16]
    return f"{scratch_root(spark)}/starmart/star-{digest}"


def is_published(spark: SparkSession, root: str) -> bool:
    """Whether ``root`` holds a published star; a damaged one fails instead of passing for none."""
    try:
        latest_version(spark, root)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def star_for(spark: SparkSession, source_dir: str,
             config: WarehouseConfig = WarehouseConfig()) -> Star:
    """The star of the files now in ``source_dir``, built and published on their first use."""
    root = star_folder(spark, source_dir, config)
    if not is_published(spark, root):
        publish_star(spark, RawTables.read(spark, source_dir), root, config)
    return load_star(spark, root, config)
