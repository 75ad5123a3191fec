"""Scalar column functions used by staging, dimensions and measures.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_strict(c: ColumnOrName, data_type: str) -> Column:
    """Cast that fails the job on a bad value (ANSI mode) instead of yielding NULL."""
    return _col(c).cast(data_type)


def parse_comma_decimal(c: ColumnOrName, precision: int = 18, scale: int = 2,
                        thousands: str | None = None) -> Column:
    """Read '1234,56' as a decimal; extra digits round half away from zero.

    A dot ('1.234,56', and '1.234' too) makes the cast fail unless
    ``thousands='.'`` says to strip it first.
    """
    text = _col(c)
    if thousands:
        text = F.replace(text, F.lit(thousands), F.lit(""))
    return F.translate(text, ",.", ".?").cast(f"decimal({precision},{scale})")


def month_start(c: ColumnOrName, fmt: str = "yyyy-MM") -> Column:
    """'YYYY-MM' to the first day of that month; other shapes fail the job."""
    return F.to_date(_col(c), fmt)


def title_case(c: ColumnOrName) -> Column:
    """Trim spaces, then upper-case the first letter of each space-separated word, lower the rest."""
    return F.initcap(F.trim(_col(c)))


def display_name(preferred: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Title-cased preferred name, or the fallback when the preferred one is NULL (not blank)."""
    return title_case(F.coalesce(_col(preferred), _col(fallback)))


def fill_blank(c: ColumnOrName, label: str) -> Column:
    """NULL or all-space values become ``label``; others are kept untrimmed."""
    col = _col(c)
    return F.when(F.trim(col) != "", col).otherwise(F.lit(label))


def tag_keyword(c: ColumnOrName, keyword: str, hit: str, miss: str) -> Column:
    """``hit`` when the upper-cased text contains ``keyword``, otherwise ``miss`` (NULL too)."""
    return F.when(F.upper(_col(c)).contains(keyword.upper()), F.lit(hit)).otherwise(F.lit(miss))


def map_values(c: ColumnOrName, mapping: Mapping[str, Iterable[str]], default: str) -> Column:
    """Label each value by the group whose members contain it, case-sensitively."""
    col = _col(c)
    expr = None
    for label, members in mapping.items():
        cond = col.isin(list(members))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def classify_prefix(c: ColumnOrName, rules: Sequence[tuple[str, str]],
                    default: str | None = None) -> Column:
    """Label of the first rule whose prefix starts the text, else ``default``."""
    col = _col(c)
    expr = None
    for prefix, label in rules:
        cond = col.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def code_prefix(c: ColumnOrName, n: int) -> Column:
    """First ``n`` characters, or the whole code when it is shorter."""
    return F.substring(_col(c), 1, n)


def date_parts(c: ColumnOrName) -> dict[str, Column]:
    """Year, quarter and month of a date as longs."""
    col = _col(c)
    return {
        "year": F.year(col).cast("long"),
        "quarter": F.quarter(col).cast("long"),
        "month": F.month(col).cast("long"),
    }


def month_name(c: ColumnOrName, names: Sequence[str]) -> Column:
    """Name of the date's month from a list of twelve names."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.month(_col(c)))


def balance_change(opening: ColumnOrName, closing: ColumnOrName) -> Column:
    """Closing minus opening; NULL when either side is NULL."""
    return _col(closing) - _col(opening)


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Double quotient that is NULL for a NULL numerator or a NULL or zero denominator."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(n.isNotNull() & d.isNotNull() & (d != 0), n / d)


def exact_ratio_at_least(num: ColumnOrName, den: ColumnOrName, threshold: str) -> Column:
    """Whether the exact decimal quotient num / den reaches ``threshold``.

    Compared by cross-multiplying decimals, so 0.99 / 1.10 counts as 0.9; NULL
    when the quotient is blank (NULL numerator, NULL or zero denominator).
    """
    n, d = _col(num), _col(den)
    t = F.lit(threshold).cast(f"decimal({max(len(threshold), 2)},{_scale(threshold)})")
    scaled = d * t
    return (F.when(n.isNull() | d.isNull() | (d == 0), F.lit(None).cast("boolean"))
            .when(d > 0, n >= scaled)
            .otherwise(n <= scaled))


def _scale(text: str) -> int:
    return len(text.split(".")[1]) if "." in text else 0


def format_percent(c: ColumnOrName, grouped: bool = False) -> Column:
    """Percentage label with two decimals ('12.34%'); ``grouped`` adds thousands commas."""
    col = _col(c).cast("double") * 100
    if grouped:
        text = F.concat(F.format_number(col, 2), F.lit("%"))
    else:
        text = F.format_string("%.2f%%", col)
    return F.when(col.isNotNull(), text)


def pad_left(c: ColumnOrName, width: int, fill: str = "0") -> Column:
    """Left-pad values shorter than ``width``; longer values and NULL are unchanged."""
    col = _col(c)
    return F.when(F.length(col) < width, F.lpad(col, width, fill)).otherwise(col)
