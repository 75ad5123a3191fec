"""Delimited files on disk read straight into DataFrames.

The counterpart of ``starmart.sources.delivered`` for files that sit in
storage rather than in a line table; encodings, quotes and malformed lines are
treated alike. All fields of a line are always split, so a count, one column
and the whole table come from the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.delivered import LATIN1, UTF8, decode_line, named_columns, split_fields

# Types tried for a column, narrowest first; text that fits none stays text.
INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean")


def _lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    return lines.select(F.col("_metadata.file_path").alias("file_path"),
                        F.col("_metadata.file_block_start").alias("block_start"), "value")


def file_encodings(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per file: its path, 'UTF-8' or 'ISO-8859-1', its line count and its first line.

    The first line is the earliest row of the split that starts the file: a
    task reads its splits front to back, so the smallest row id among them
    belongs to the file's first line.
    """
    first = F.when(F.col("block_start") == 0, F.monotonically_increasing_id())
    return (_lines(spark, paths)
            .select("file_path", F.is_valid_utf8(F.col("value")).alias("valid"), "value", first.alias("row_id"))
            .groupBy("file_path")
            .agg(F.bool_and("valid").alias("utf8"), F.count(F.lit(1)).cast("bigint").alias("lines"),
                 F.min_by("value", "row_id").alias("first_line"))
            .select("file_path",
                    F.when(F.col("utf8"), F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding"),
                    "lines", F.col("first_line").cast("binary").alias("first_line")))


def read_records(spark: SparkSession, paths: Sequence[str], sep: str = ";") -> DataFrame:
    """Every line after the first of each file: ``file_path``, the file's ``header`` and the line's ``fields``."""
    rows = (_lines(spark, paths).join(file_encodings(spark, paths), "file_path")
            .withColumn("line", F.col("value").cast("binary")))
    like_header = F.col("line") == F.col("first_line")
    # Lines equal to the header are interchangeable: one of them is the header, the others are data.
    copies = (rows.where(like_header)
              .withColumn("copy", F.row_number().over(Window.partitionBy("file_path").orderBy("block_start")))
              .where(F.col("copy") > 1).drop("copy"))

    def fields(line: str, is_first: bool):
        return split_fields(decode_line(F.col(line), F.col("encoding"), F.lit(is_first)), F.lit(sep))

    return rows.where(~like_header).unionByName(copies).select(
        "file_path", fields("first_line", True).alias("header"), fields("line", False).alias("fields"))


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the first of ``INFERRED_TYPES`` that all its values fit."""
    if not df.columns:
        return df
    quoted = ["`" + c.replace("`", "``") + "`" for c in df.columns]
    fits = df.agg(*[
        F.array(*[F.bool_and(F.col(c).try_cast(t).isNotNull() | F.col(c).isNull()) for t in INFERRED_TYPES],
                F.count(c) == 0).alias(f"c{i}") for i, c in enumerate(quoted)]).first()
    types = ["string" if found[-1] or True not in found else INFERRED_TYPES[found.index(True)] for found in fits]
    return df.select(*[F.col(c).cast(t).alias(name) for c, t, name in zip(quoted, types, df.columns)])


def read_delimited(spark: SparkSession, paths: Sequence[str], sep: str = ";",
                   drop_malformed: bool = True, infer_schema: bool = False) -> DataFrame:
    """Rows of delimited files with a header line, each file decoded in its own encoding.

    With ``drop_malformed`` a line whose field count differs from the header's
    is skipped (use ``starmart.sources.delivered`` to keep and report such
    lines); otherwise missing fields are NULL and further ones are left out.
    Values stay strings unless ``infer_schema`` asks for types that fit all of
    them. Files whose headers differ are united by column name (see
    ``column_layout``), absent columns being NULL.
    """
    found = file_encodings(spark, paths).select(
        "file_path", split_fields(decode_line(F.col("first_line"), F.col("encoding"), F.lit(True)),
                                  F.lit(sep)).alias("header"))
    headers = [row["header"] for row in found.groupBy("header").agg(F.min("file_path").alias("file_path"))
               .orderBy("file_path").collect()]
    if not headers:
        raise FileNotFoundError(f"no readable delimited files among {list(paths)}")
    records = read_records(spark, paths, sep)
    if drop_malformed:
        records = records.where(F.size("fields") == F.size("header"))
    out = named_columns(records, headers)
    return infer_types(out) if infer_schema else out
