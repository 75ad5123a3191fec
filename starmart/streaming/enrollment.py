"""Monthly lives per carrier, kept current while enrollment files keep arriving.

New enrollment files are staged like the batch load (active lives above zero)
and summed per (period, carrier). A restatement arriving a year after its period
still updates that period. The state holds one row per (period, carrier), which
grows with months and carriers, not with rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.staging import stage_enrollment
from starmart.sources.versions import read_newest
from starmart.streaming.tables import file_stream, finished, keep_table


def lives_by_period_carrier(staged: DataFrame) -> DataFrame:
    """Lives and staged row count per (period, carrier_id); NULL keys form their own groups."""
    return staged.groupBy("period", "carrier_id").agg(
        F.sum("lives").cast("bigint").alias("lives"),
        F.count(F.lit(1)).cast("bigint").alias("rows"))


def start_enrollment_lives(spark: SparkSession, source_dir: str, file_glob: str,
                           table_path: str, checkpoint_path: str,
                           available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over Parquet files matching ``file_glob`` in ``source_dir``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    stream = stage_enrollment(file_stream(spark, source_dir, file_glob, max_files_per_trigger))
    return keep_table(lives_by_period_carrier(stream), table_path, checkpoint_path, available_now=available_now)


def run_enrollment_lives(spark: SparkSession, source_dir: str, file_glob: str,
                         table_path: str, checkpoint_path: str) -> DataFrame:
    """Process every file present, wait for the stream to finish, and read the newest result."""
    finished(start_enrollment_lives(spark, source_dir, file_glob, table_path, checkpoint_path))
    return read_newest(spark, table_path)
