"""Row filters applied during staging; each keeps Catalyst free to push them into the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def keep_positive(df: DataFrame, col: str | Column) -> DataFrame:
    """Keep rows whose value is above zero; zero, negative and NULL go."""
    c = F.col(col) if isinstance(col, str) else col
    return df.where(c > 0)


def any_nonzero(cols: Sequence[str | Column]) -> Column:
    """True when at least one value is non-zero; NULLs never count as non-zero."""
    cond = F.lit(False)
    for col in cols:
        c = F.col(col) if isinstance(col, str) else col
        cond = cond | F.coalesce(c != 0, F.lit(False))
    return cond


def keep_any_nonzero(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Keep a row if any listed value is non-zero: (0, 0), (NULL, 0), (NULL, NULL) go."""
    return df.where(any_nonzero(cols))


def starts_with_any(col: str | Column, prefixes: Sequence[str]) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return cond


def keep_prefixes(df: DataFrame, col: str, prefixes: Sequence[str]) -> DataFrame:
    """Keep rows whose text starts with one of ``prefixes``."""
    return df.where(starts_with_any(col, prefixes))
