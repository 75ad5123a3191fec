"""Scoped aggregation: sums whose filter context differs from the report's.

A report cell is defined by grouping columns ``by`` and ``filters`` (column to
allowed values); both restrict the rows a cell sums. A term may change that
context the way report measures do:

* ``fixed``: a column must equal a value. The equality *replaces* any
  restriction on that column, grouping included, and keeps all others.
* ``lift``: columns whose filter and grouping are removed (a total across
  them); lifting every column of a dimension totals across the dimension,
  and lifting all but some keeps only those.

Every term is computed from one pre-aggregated table (the fact summed to the
columns involved), grouped by the ``by`` columns it still respects, and
joined back to the cells null-safely. A term that respects no ``by`` column
is a single row, attached to every cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scope:
    """How one term rescopes the report context."""

    fixed: tuple[tuple[str, object], ...] = ()
    lift: tuple[str, ...] = ()

    def lifted(self) -> set[str]:
        return set(self.lift) | {c for c, _ in self.fixed}

    def columns(self) -> set[str]:
        return {c for c, _ in self.fixed}


def value_filter(col: str, values: Iterable) -> Column:
    """``col`` is one of ``values``; a ``None`` among them admits NULL."""
    values = list(values)
    present = [v for v in values if v is not None]
    cond = F.col(col).isin(present) if present else F.lit(False)
    if len(present) < len(values):
        cond = cond | F.col(col).isNull()
    return cond


def restrict(df: DataFrame, filters: Mapping[str, Iterable] | None) -> DataFrame:
    """Rows allowed by every filter."""
    for col, values in (filters or {}).items():
        df = df.where(value_filter(col, values))
    return df


def null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = F.lit(True)
    for lc, rc in pairs:
        cond = cond & left[lc].eqNullSafe(right[rc])
    return cond


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table (an aggregate without grouping keys) to every row.

    The single row is broadcast, so each task appends it to its own rows; no
    shuffle of ``df`` and no growth in its row count.
    """
    return df.join(F.broadcast(one_row))


def attach(cells: DataFrame, values: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``values`` (grouped by ``on``) to ``cells`` null-safely, keeping the cells' columns.

    With no ``on`` column, ``values`` must be a single row (an ungrouped
    aggregate) and is attached to every cell.
    """
    extra = [c for c in values.columns if c not in on]
    if not on:
        return attach_one_row(cells, values.select(*extra))
    renamed = values.select(*[F.col(c).alias(f"__on_{i}") for i, c in enumerate(on)], *extra)
    joined = cells.join(renamed, null_safe_on(cells, renamed, [(c, f"__on_{i}")
                                                                for i, c in enumerate(on)]), how)
    return joined.drop(*[f"__on_{i}" for i in range(len(on))])


def report_cells(base: DataFrame, by: Sequence[str], filters: Mapping | None) -> DataFrame:
    """The ``by`` combinations present after all filters; one empty row when ungrouped."""
    if not by:
        return base.sparkSession.range(1).select()
    return restrict(base, filters).select(*by).distinct()


def scoped_sum(base: DataFrame, value: str, name: str, by: Sequence[str],
               filters: Mapping | None, scope: Scope = Scope()) -> tuple[DataFrame, list[str]]:
    """Sum of ``value`` under the rescoped context; returns the table and the ``by`` it keeps."""
    lifted = scope.lifted()
    kept_filters = {c: v for c, v in (filters or {}).items() if c not in lifted}
    kept_by = [c for c in by if c not in lifted]
    rows = restrict(base, kept_filters)
    for col, val in scope.fixed:
        rows = rows.where(F.col(col) == F.lit(val))
    return rows.groupBy(*kept_by).agg(F.sum(value).alias(name)), kept_by


def scoped_sums(base: DataFrame, by: Sequence[str], filters: Mapping | None,
                terms: Mapping[str, tuple[str, Scope]]) -> DataFrame:
    """Cells with one column per term: ``terms`` maps a name to (value column, scope).

    Terms that keep the same ``by`` columns and restrictions are computed in one
    aggregation with conditional sums, so the usual case costs one pass over
    ``base`` per distinct scope shape rather than per term. Terms that keep the
    whole context have exactly the report's cells as groups and start the table.
    """
    groups: dict[tuple, dict[str, Column]] = {}
    for name, (value, scope) in terms.items():
        lifted = scope.lifted()
        kept_by = tuple(c for c in by if c not in lifted)
        kept_filters = tuple(c for c in (filters or {}) if c not in lifted)
        cond = F.lit(True)
        for col, val in scope.fixed:
            cond = cond & (F.col(col) == F.lit(val))
        groups.setdefault((kept_by, kept_filters), {})[name] = F.sum(F.when(cond, F.col(value)))

    def summed(kept_by: tuple, kept_filters: tuple, sums: dict[str, Column]) -> DataFrame:
        rows = restrict(base, {c: filters[c] for c in kept_filters})
        return rows.groupBy(*kept_by).agg(*[total.alias(name) for name, total in sums.items()])

    whole = (tuple(by), tuple(filters or {}))
    out = summed(*whole, groups.pop(whole)) if whole in groups else report_cells(base, by, filters)
    for (kept_by, kept_filters), sums in groups.items():
        out = attach(out, summed(kept_by, kept_filters, sums), list(kept_by))
    return out.select(*by, *terms)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """Quotient as a double: NULL for a NULL numerator or a NULL or zero denominator."""
    n = (F.col(num) if isinstance(num, str) else num).cast("double")
    d = (F.col(den) if isinstance(den, str) else den).cast("double")
    return F.when(n.isNotNull() & d.isNotNull() & (d != 0), n / d)
