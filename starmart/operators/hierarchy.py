"""Account-code hierarchies: leaf detection and flattening to fixed levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def proper_prefixes(code: str) -> F.Column:
    """Array of every proper prefix of the code, the empty one included."""
    c = F.col(code)
    return F.when(
        F.length(c) > 0,
        F.transform(F.sequence(F.lit(0), F.length(c) - 1), lambda n: F.substring(c, 1, n)),
    ).otherwise(F.array().cast("array<string>"))


def keep_leaves(df: DataFrame, code: str, within: Sequence[str]) -> DataFrame:
    """Drop rows whose code is a proper prefix of another code in the same group.

    Codes are compared as literal text. Rows with a NULL in ``within`` or
    ``code`` are never dropped and never cause a drop. Instead of a theta join,
    each code lists its proper prefixes (at most its length); the distinct
    (group, prefix) pairs are the parents, removed with an equi anti-join whose
    keys include the code, so a large group still spreads over many tasks. The
    join sorts both sides: stored ledgers are so well compressed that their file
    size would let the planner send millions of parents to every task.
    """
    keys = list(within)
    complete = F.lit(True)
    for k in keys + [code]:
        complete = complete & F.col(k).isNotNull()
    parents = (df.where(complete)
               .select(*keys, F.explode(proper_prefixes(code)).alias(code))
               .distinct())
    return df.join(parents.hint("merge"), keys + [code], "left_anti").select(*df.columns)


def flatten_hierarchy(df: DataFrame, code: str, label: str,
                      widths: Sequence[int] = (1, 2, 3, 4),
                      level_names: Sequence[str] | None = None) -> DataFrame:
    """Attach, for each width n, the label of every row whose code equals the code's first n characters.

    Left joins: a missing ancestor gives NULL, and an ancestor with several
    labels multiplies the row. ``df`` is the (small) table of distinct
    (code, label) pairs of the hierarchy.
    """
    names = list(level_names or [f"level_{i + 1}" for i in range(len(widths))])
    out = df
    for width, name in zip(widths, names):
        lv = df.select(F.col(code).alias("__anc"), F.col(label).alias(name))
        out = (out.join(lv, F.substring(out[code], 1, width) == lv["__anc"], "left")
               .drop("__anc"))
    return out
