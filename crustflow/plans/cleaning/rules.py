"""Cleaning rules for order lines and delivery rows, as DataFrame transformations.

Raw tables are never modified: every rule is a projection from the raw
DataFrame to a clean one with the same number of rows, so cleaning runs in
the scan stage with no shuffle and can be repeated at will.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crustflow.functions.text import is_blank, is_missing, missing_to_null
from crustflow.operators.cleaning import (
    blank_to_null,
    rename_columns,
    retype_datetime,
    retype_number,
    sentinel_to_null,
    strip_units,
    update_where,
)

# Unit words removed before reading a measure, in the order they are removed.
DISTANCE_UNITS = ("km",)
DURATION_UNITS = ("minutes", "mins", "minute")

MODIFIERS = ("exclusions", "extras")
ORDER_LINE_COLUMNS = ("order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time")
DELIVERY_COLUMNS = ("order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation")
CLEAN_DELIVERY_COLUMNS = (
    "order_id",
    "runner_id",
    "pickup_time",
    "distance_km",
    "duration_min",
    "cancellation",
)


def is_delivered(cancellation: str | Column = "cancellation") -> Column:
    """A delivery row succeeded when its cancellation reason is missing in any spelling."""
    return is_missing(cancellation)


def has_change(exclusions: str = "exclusions", extras: str = "extras") -> Column:
    """A cleaned line carries a change when either modifier list is present."""
    return F.col(exclusions).isNotNull() | F.col(extras).isNotNull()


def clean_order_lines(co: DataFrame) -> DataFrame:
    """Order-line cleaning with the legacy rule for modifiers.

    The word ``null`` (any case) becomes NULL in each modifier; then a blank
    in either modifier nulls both of them on that line. Other text is kept as
    stored. One output row per input row.
    """
    named = sentinel_to_null(co.select(*ORDER_LINE_COLUMNS), MODIFIERS)
    none = F.lit(None).cast("string")
    return update_where(named, is_blank("exclusions") | is_blank("extras"), {c: none for c in MODIFIERS})


def clean_order_lines_lossless(co: DataFrame) -> DataFrame:
    """Order-line cleaning where each modifier is nulled only by its own placeholder."""
    return blank_to_null(sentinel_to_null(co.select(*ORDER_LINE_COLUMNS), MODIFIERS), MODIFIERS)


def parse_deliveries(ro: DataFrame, lossless: bool = False) -> DataFrame:
    """Raw delivery columns next to their cleaned values and the list of unreadable columns.

    Missing spellings become NULL. ``pickup_time`` is read as local
    ``'yyyy-MM-dd HH:mm:ss'``; distance and duration lose their unit words and
    are read as numbers rounded half away from zero, to whole kilometres (or to
    two decimals when ``lossless``) and whole minutes. A present value that
    cannot be read becomes NULL and its column is named in ``unreadable``.
    Any further input columns are carried through unchanged.

    The work is split into stacked projections (present text, then parsed
    value, then flags); the optimizer keeps them apart rather than inlining a
    costly expression into each of its uses, so every text is trimmed, stripped
    and parsed once per row.
    """
    carried = list(ro.columns)
    measures = {"_pickup": "pickup_time", "_distance": "distance", "_duration": "duration"}
    present = blank_to_null(
        sentinel_to_null(ro.withColumns({to: F.col(c) for to, c in measures.items()}), measures), measures
    )
    bare = strip_units(strip_units(present, "_distance", DISTANCE_UNITS), "_duration", DURATION_UNITS)
    copies = {"pickup_time_clean": "_pickup", "distance_km": "_distance", "duration_min": "_duration"}
    parsed = retype_datetime(bare.withColumns({to: F.col(c) for to, c in copies.items()}), "pickup_time_clean")
    parsed = retype_number(parsed, "distance_km", *(("decimal(9,2)", 2) if lossless else ("int", 0)))
    parsed = retype_number(parsed, "duration_min")
    unreadable = F.array_compact(
        F.array(
            F.when(F.col("_pickup").isNotNull() & F.col("pickup_time_clean").isNull(), F.lit("pickup_time")),
            F.when(F.col("_distance").isNotNull() & F.col("distance_km").isNull(), F.lit("distance")),
            F.when(F.col("_duration").isNotNull() & F.col("duration_min").isNull(), F.lit("duration")),
        )
    )
    return parsed.select(
        *carried,
        "pickup_time_clean",
        "distance_km",
        "duration_min",
        missing_to_null("cancellation").alias("cancellation_clean"),
        unreadable.alias("unreadable_columns"),
    )


def clean_deliveries(ro: DataFrame, lossless: bool = False) -> DataFrame:
    """Cleaned delivery rows, one per raw row, with typed pickup, distance and duration."""
    parsed = parse_deliveries(ro, lossless).select(
        "order_id", "runner_id", "pickup_time_clean", "distance_km", "duration_min", "cancellation_clean"
    )
    return rename_columns(parsed, {"pickup_time_clean": "pickup_time", "cancellation_clean": "cancellation"})


def quarantined_deliveries(ro: DataFrame, lossless: bool = False) -> DataFrame:
    """Raw delivery rows holding a present value that cannot be read, with the columns named.

    The rows are kept by a generator that emits a row only when the list of
    unreadable columns is non-empty. A plain filter would be pushed below the
    parsing projection with every parse inlined into it, parsing each row twice.
    """
    kept = F.when(
        F.size("unreadable_columns") > 0,
        F.array(F.struct(*DELIVERY_COLUMNS, "unreadable_columns")),
    ).otherwise(F.array().cast(f"array<struct<{_QUARANTINE_FIELDS}>>"))
    return parse_deliveries(ro, lossless).select(F.inline(kept))


_QUARANTINE_FIELDS = (
    "order_id:bigint,runner_id:bigint,pickup_time:string,distance:string,duration:string,"
    "cancellation:string,unreadable_columns:array<string>"
)
