"""Column expressions shared by the jobs.

All helpers take and return ``Column`` objects built from built-in Spark
functions, so they stay inside whole-stage code generation.
"""

from crustflow.functions.numeric import decimal_mean, exact_ratio, parse_number, round_half_away
from crustflow.functions.text import (
    is_blank,
    is_missing,
    is_null_text,
    missing_to_null,
    null_text_to_null,
    remove_words,
    space_trim,
)
from crustflow.functions.time import (
    anchored_week_start,
    iso_weekday,
    monday_week_start,
    parse_local_timestamp,
    weekday_name,
    whole_minutes_between,
)

__all__ = [
    "anchored_week_start",
    "decimal_mean",
    "exact_ratio",
    "is_blank",
    "is_missing",
    "is_null_text",
    "iso_weekday",
    "missing_to_null",
    "monday_week_start",
    "null_text_to_null",
    "parse_local_timestamp",
    "parse_number",
    "remove_words",
    "round_half_away",
    "space_trim",
    "weekday_name",
    "whole_minutes_between",
]
