"""Tables kept up to date by a stream: totals in the stream's state, published anew after each batch.

The state and the list of files read lie in the checkpoint folder, so a restarted
stream goes on where it stopped. There is no watermark: rows count however late
they arrive, and the state grows with the groups of the totals. Every batch is
published as a version of its own, so readers are never disturbed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.versions import new_version, newest_version, publish, read_newest

FOREVER = "30 seconds"  # how often a stream that keeps running looks for files


def table_files(spark: SparkSession, folder: str, table: str) -> tuple[str, str]:
    """Folder and name pattern of the Parquet files of a table: one file, or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{table}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return f"{folder.rstrip('/')}/{table}.parquet", "*.parquet"
    return folder, f"{table}*.parquet"


def file_stream(spark: SparkSession, folder: str, pattern: str, max_files: int | None = None) -> DataFrame:
    """Parquet files matching ``pattern`` in ``folder``, those to come included, as a stream."""
    reader = spark.readStream.schema(spark.read.parquet(f"{folder.rstrip('/')}/{pattern}").schema).option("pathGlobFilter", pattern)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(folder)


def progress_folder(spark: SparkSession, root: str, folder: str, pattern: str) -> str:
    """Where the stream over these files keeps its progress: where it did before, unless a file it read has changed.

    A changed or vanished file makes earlier totals wrong, so the stream then starts
    afresh in a new folder. New files continue it.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
             .select("path", "length", "modificationTime"))
    try:
        known = newest_version(spark, root, "files")
        if read_newest(spark, f"{known}/files").join(files, files.columns, "left_anti").isEmpty():
            publish(files, f"{known}/files")
            return known
    except FileNotFoundError:
        pass
    fresh = new_version(root)
    publish(files, f"{fresh}/files")
    return fresh


def keep_table(totals: DataFrame, table: str, checkpoint: str, finish: Callable[[DataFrame, int], DataFrame] | None = None,
               available_now: bool = True) -> StreamingQuery:
    """Start a stream that publishes its ``totals``, or what ``finish`` makes of them, under ``table`` after each batch.

    ``finish`` gets the stored totals and the number of the batch. With
    ``available_now`` the stream ends once all files present are read.
    """
    def publish_batch(batch: DataFrame, number: int) -> None:
        if finish is None:
            publish(batch, table)
        else:
            publish(finish(publish(batch, f"{table}-totals"), number), table)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=FOREVER)).start()


def finished(query: StreamingQuery) -> None:
    """Wait for a stream to end; fails if it did."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
