"""Tables that are replaced while others read them: each writing gets a folder of its own.

Folders are named by the time of writing, so the newest one sorts last. What is
written last in a folder marks it as complete. Old versions stay until the
storage's retention policy removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_version(root: str) -> str:
    """A folder under ``root`` for a new version."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/version-{stamp}-{uuid.uuid4().hex[:8]}"


def newest_version(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str:
    """The newest folder under ``root`` that holds ``marker``; fails when there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/version-*/{marker}")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    if not len(found):
        raise FileNotFoundError(f"no complete version under {root}")
    return max(str(status.getPath())[:-len(marker) - 1] for status in found)


def publish(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the newest version of the table under ``root`` and return it as stored."""
    path = new_version(root)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_newest(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the table under ``root``."""
    return spark.read.parquet(newest_version(spark, root))
