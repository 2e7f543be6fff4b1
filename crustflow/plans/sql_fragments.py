"""Shared pieces of the DuckDB reference SQL that the tests compare jobs against.

Each job with an exactly stated result has a reference query written in plain
SQL over the raw tables (registered as views under their own names). These
fragments spell the cleaning rules once, in SQL, independently of the Spark
code they check.
"""

from __future__ import annotations


def missing(c: str) -> str:
    """SQL predicate: NULL, blank, or the text 'null' in any case (outer spaces ignored)."""
    return f"({c} IS NULL OR trim({c}, ' ') = '' OR lower(trim({c}, ' ')) = 'null')"


def exact_round2(n: str, d: str) -> str:
    """Integer ratio n/d rounded half away from zero to two places, NULL for d = 0."""
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE "
        f"CAST(sign({n}) * sign({d}) * ((200 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / 100.0 END)"
    )


NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
TIMESTAMP_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _number(text: str, scale: int) -> str:
    return (
        f"(CASE WHEN regexp_full_match({text}, '{NUMBER_RE}') "
        f"THEN round(TRY_CAST({text} AS DECIMAL(38,18)), {scale}) END)"
    )


def clean_deliveries_ctes(lossless: bool = False, name: str = "clean_ro") -> str:
    """CTEs ending in ``name``: delivery rows cleaned (whole km, or km to 2 places when lossless)."""
    distance_type = "DECIMAL(9,2)" if lossless else "INTEGER"
    distance_scale = 2 if lossless else 0
    return f"""
{name}_m AS (
  SELECT order_id, runner_id,
    CASE WHEN {missing('pickup_time')} THEN NULL ELSE pickup_time END AS pickup_raw,
    CASE WHEN {missing('distance')} THEN NULL ELSE distance END AS distance_raw,
    CASE WHEN {missing('duration')} THEN NULL ELSE duration END AS duration_raw,
    CASE WHEN {missing('cancellation')} THEN NULL ELSE cancellation END AS cancellation
  FROM runner_orders
),
{name}_t AS (
  SELECT *,
    trim(pickup_raw, ' ') AS pickup_text,
    trim(replace(distance_raw, 'km', ''), ' ') AS distance_text,
    trim(replace(replace(replace(duration_raw, 'minutes', ''), 'mins', ''), 'minute', ''), ' ') AS duration_text
  FROM {name}_m
),
{name} AS (
  SELECT order_id, runner_id,
    CASE WHEN regexp_full_match(pickup_text, '{TIMESTAMP_RE}') THEN TRY_CAST(pickup_text AS TIMESTAMP) END AS pickup_time,
    TRY_CAST({_number('distance_text', distance_scale)} AS {distance_type}) AS distance_km,
    TRY_CAST({_number('duration_text', 0)} AS INTEGER) AS duration_min,
    cancellation,
    pickup_raw, distance_raw, duration_raw
  FROM {name}_t
)"""


def clean_lines_ctes(name: str = "clean_co") -> str:
    """CTEs ending in ``name``: order lines cleaned with the both-columns blank rule."""
    return f"""
{name}_n AS (
  SELECT order_id, customer_id, pizza_id,
    CASE WHEN lower(trim(exclusions, ' ')) = 'null' THEN NULL ELSE exclusions END AS ex,
    CASE WHEN lower(trim(extras, ' ')) = 'null' THEN NULL ELSE extras END AS xt,
    order_time
  FROM customer_orders
),
{name} AS (
  SELECT order_id, customer_id, pizza_id,
    CASE WHEN trim(ex, ' ') = '' OR trim(xt, ' ') = '' THEN NULL ELSE ex END AS exclusions,
    CASE WHEN trim(ex, ' ') = '' OR trim(xt, ' ') = '' THEN NULL ELSE xt END AS extras,
    order_time
  FROM {name}_n
)"""


def lossless_lines_ctes(name: str = "lossless_co") -> str:
    """CTE ``name``: order lines with each modifier nulled by its own placeholder."""
    return f"""
{name} AS (
  SELECT order_id, customer_id, pizza_id,
    CASE WHEN {missing('exclusions')} THEN NULL ELSE exclusions END AS exclusions,
    CASE WHEN {missing('extras')} THEN NULL ELSE extras END AS extras,
    order_time
  FROM customer_orders
)"""


def id_items_sql(list_col: str) -> str:
    """SQL list of the digit-only, space-trimmed items of a comma list."""
    return (
        f"list_transform(list_filter(list_transform(string_split({list_col}, ','), lambda x: trim(x, ' ')), "
        f"lambda x: regexp_full_match(x, '[0-9]+')), lambda x: CAST(x AS BIGINT))"
    )


def minutes_between(a: str, b: str) -> str:
    """Whole minutes from a to b, truncated toward zero."""
    return f"date_sub('minute', {a}, {b})"


def decimal_mean_round2(x: str) -> str:
    """Mean of a DOUBLE column summed exactly with 16 decimals, to 10 decimals, then rounded half away from zero."""
    total = f"CAST(sum(CAST({x} AS DECIMAL(30,16))) * 10000000000000000 AS HUGEINT)"
    mean = f"((2 * {total} + count({x}) * 1000000) // (2 * count({x}) * 1000000))"
    return exact_round2(mean, f"CASE WHEN count({x}) = 0 THEN 0 ELSE 10000000000 END")
