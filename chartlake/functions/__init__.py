"""Column expressions: cleaning rules, strict casts and labels."""

from chartlake.functions.cleaning import (
    clean_chart_rows,
    clean_nullable_int,
    day_start_utc,
    missing_to_null,
    normalize_nulls,
    parse_date,
    parse_day_text,
    parse_int_text,
    partition_day,
    strict_casts,
    typed_projection,
)

__all__ = [
    "clean_chart_rows",
    "clean_nullable_int",
    "day_start_utc",
    "missing_to_null",
    "normalize_nulls",
    "parse_date",
    "parse_day_text",
    "parse_int_text",
    "partition_day",
    "strict_casts",
    "typed_projection",
]
