"""Column expressions: each function takes and returns ``pyspark.sql.Column`` values."""

from starmart.functions.columns import (
    balance_change,
    cast_strict,
    classify_prefix,
    code_prefix,
    date_parts,
    display_name,
    exact_ratio_at_least,
    fill_blank,
    format_percent,
    map_values,
    month_name,
    month_start,
    pad_left,
    parse_comma_decimal,
    safe_ratio,
    tag_keyword,
    title_case,
)
