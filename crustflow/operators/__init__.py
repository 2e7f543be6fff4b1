"""Generic DataFrame operators: cleaning, list splitting, pair counting and statistics."""

from crustflow.operators.cleaning import (
    blank_to_null,
    find_blank_rows,
    explode_ids,
    list_positions,
    list_to_junction,
    rename_columns,
    retype_datetime,
    retype_number,
    sentinel_to_null,
    strip_units,
    update_where,
)
from crustflow.operators.pairs import counted, dealt_by, left_join_nonnull, pair_join, pair_total
from crustflow.operators.stats import attach_global_stats, linear_fit, pearson, top_k_counts

__all__ = [
    "attach_global_stats",
    "blank_to_null",
    "counted",
    "dealt_by",
    "find_blank_rows",
    "explode_ids",
    "left_join_nonnull",
    "linear_fit",
    "list_positions",
    "list_to_junction",
    "pair_join",
    "pair_total",
    "pearson",
    "top_k_counts",
    "rename_columns",
    "retype_datetime",
    "retype_number",
    "sentinel_to_null",
    "strip_units",
    "update_where",
]
