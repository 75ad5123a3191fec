"""Delete runs of lines that repeat an earlier run, found by winnowing.

Every window of ``run`` consecutive lines elects the smallest of its line
hashes as its fingerprint. Equal windows elect equal fingerprints, so a
repeated run always shows as a repeated fingerprint, while most lines never
serve as one and need no comparison. Around the repeated ones, matches are
extended to both sides, window by window, and the lines of each window that an
earlier place holds are deleted. Windows of one line find the repeats that are
shorter than a longer window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _line_hashes(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), lambda line: F.xxhash64(F.trim(line)))


def repeated_runs(docs: DataFrame, run: int) -> DataFrame:
    """``doc_id``, ``at``: windows of ``run`` lines that an earlier document, or the same one further up, holds."""
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", _line_hashes(F.col("text")).alias("h"))
    starts = F.when(F.size("h") >= run, F.sequence(F.lit(1), F.size("h") - run + 1))
    windows = texts.select("doc_id", F.posexplode(F.transform(starts, lambda i: F.struct(
        F.array_min(F.slice("h", i, run)).alias("print"), F.xxhash64(F.slice("h", i, run)).alias("lines")))).alias("at", "w")
    ).select("doc_id", "at", "w.*")
    place = F.struct("doc_id", "at")
    if run == 1:  # a line is its own fingerprint; blank ones part paragraphs and say nothing
        near = windows.filter(F.col("print") != F.xxhash64(F.lit("")))
    else:  # a fingerprint seen in one window only cannot belong to a repeated run
        prints = (windows.groupBy("print").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                  .filter("first != last").select("print"))
        near = windows.join(prints, "print")
    first = near.groupBy("print", "lines").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return (near.join(first.drop("n"), ["print", "lines"])
            .filter((F.col("first.doc_id") < F.col("doc_id")) | (F.col("first.at") + run <= F.col("at")))
            .select("doc_id", "at"))


def dedup_lines(docs: DataFrame, run: int = 3, short_runs: bool = False) -> DataFrame:
    """All rows and columns of ``docs`` with repeated runs of at least ``run`` lines cut from ``text``.

    With ``short_runs``, repeats of fewer lines are cut as well, down to single
    lines; blank lines then go only as part of a run of ``run`` lines.

    A run counts as repeated if the same lines (outer blanks aside) stand in a
    document of smaller id, or further up in the same one without overlap. Runs
    are judged on the texts as given. Adds ``n_lines`` and ``n_deleted``
    (replacing columns of these names); a null text has no lines and stays
    null. Rows without an id stay as they are, and rows that repeat an id are
    taken as repeats of one document.
    """
    docs = docs.drop("n_lines", "n_deleted")
    found = repeated_runs(docs, run).withColumn("n", F.lit(run))
    if short_runs and run > 1:
        found = found.union(repeated_runs(docs, 1).withColumn("n", F.lit(1)))
    cuts = found.groupBy(F.col("doc_id").alias("__cut")).agg(F.collect_set(F.struct("at", "n")).alias("__at"))
    lines = F.split("text", "\n")
    hit = F.array_distinct(F.flatten(F.transform("__at", lambda w: F.sequence(w["at"], w["at"] + w["n"] - 1))))
    kept = F.when(F.col("__at").isNull(), F.col("text")).otherwise(F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), hit), lambda i: F.element_at(lines, i + 1)), "\n"))
    return (docs.join(cuts, F.col("doc_id") == F.col("__cut"), "left")
            .withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long"))
            .withColumn("n_deleted", F.when(F.col("__at").isNull(), 0).otherwise(F.size(hit)).cast("long"))
            .withColumn("text", kept).drop("__cut", "__at"))
