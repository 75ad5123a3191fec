"""Spark session settings the library relies on, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: ANSI casts (a bad value fails the job instead of
# turning into NULL), adaptive execution with skew-join splitting, UTC dates.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(app_name: str = "starmart", cores: int = 8, checkpoint_dir: str | None = None,
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests; clusters configure their own."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, registered with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def scratch_root(spark: SparkSession) -> str:
    """A shared folder for job outputs when the caller names none.

    The folder named by ``spark.checkpoint.dir`` itself, which later sessions
    find again; the context's own folder below it is new in each session. The
    SQL warehouse folder is the fallback.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
            or spark.conf.get("spark.sql.warehouse.dir"))
    return root.rstrip("/")
