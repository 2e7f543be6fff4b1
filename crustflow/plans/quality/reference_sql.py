"""DuckDB reference SQL for the data-quality reports, written from their definitions."""

from crustflow.plans.sql_fragments import (
    clean_deliveries_ctes,
    id_items_sql,
    lossless_lines_ctes,
    minutes_between,
    missing,
)


def _profile(table: str, column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS real_nulls,
  CAST(count(*) FILTER (WHERE trim({column}, ' ') = '') AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE lower(trim({column}, ' ')) = 'null') AS BIGINT) AS null_texts,
  CAST(count(*) FILTER (WHERE NOT {missing(column)}) AS BIGINT) AS present
FROM {table}"""


PROFILE_PLACEHOLDERS = "\nUNION ALL\n".join(
    [_profile("customer_orders", c) for c in ("exclusions", "extras")]
    + [_profile("runner_orders", c) for c in ("pickup_time", "distance", "duration", "cancellation")]
)


def _parse(label: str, raw: str, clean: str) -> str:
    return f"""
SELECT '{label}' AS column_name,
  CAST(count(*) FILTER (WHERE {raw} IS NOT NULL) AS BIGINT) AS present_rows,
  CAST(count(*) FILTER (WHERE {raw} IS NOT NULL AND {clean} IS NULL) AS BIGINT) AS unreadable_rows,
  CAST(count(DISTINCT CASE WHEN {raw} IS NOT NULL AND {clean} IS NULL THEN {raw} END) AS BIGINT)
    AS distinct_unreadable
FROM clean_ro"""


MEASURE_PARSE_REPORT = f"""
WITH {clean_deliveries_ctes()}
{_parse('pickup_time', 'pickup_raw', 'pickup_time')}
UNION ALL {_parse('distance', 'distance_raw', 'distance_km')}
UNION ALL {_parse('duration', 'duration_raw', 'duration_min')}
"""

ORPHAN_ORDERS_REPORT = """
WITH l AS (SELECT order_id, count(*) AS n FROM customer_orders WHERE order_id IS NOT NULL GROUP BY order_id),
r AS (SELECT order_id, count(*) AS n FROM runner_orders WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id, 'no_delivery_row' AS side, CAST(n AS BIGINT) AS row_count FROM l
WHERE order_id NOT IN (SELECT order_id FROM r)
UNION ALL
SELECT order_id, 'no_order_lines', CAST(n AS BIGINT) FROM r
WHERE order_id NOT IN (SELECT order_id FROM l)
"""

UNKNOWN_PIZZA_REFERENCES = """
SELECT 'order_line' AS source, pizza_id, CAST(count(*) AS BIGINT) AS row_count FROM customer_orders
WHERE pizza_id IS NOT NULL AND pizza_id NOT IN (SELECT pizza_id FROM pizza_names WHERE pizza_id IS NOT NULL)
GROUP BY pizza_id
UNION ALL
SELECT 'recipe', pizza_id, CAST(count(*) AS BIGINT) FROM pizza_recipes
WHERE pizza_id IS NOT NULL AND pizza_id NOT IN (SELECT pizza_id FROM pizza_names WHERE pizza_id IS NOT NULL)
GROUP BY pizza_id
"""

UNKNOWN_TOPPING_REFERENCES = f"""
WITH {lossless_lines_ctes()},
items AS (
  SELECT 'recipe' AS source, unnest({id_items_sql('toppings')}) AS topping_id FROM pizza_recipes
  UNION ALL SELECT 'exclusion', unnest({id_items_sql('exclusions')}) FROM lossless_co
  UNION ALL SELECT 'extra', unnest({id_items_sql('extras')}) FROM lossless_co
)
SELECT source, topping_id, CAST(count(*) AS BIGINT) AS item_count FROM items
WHERE topping_id NOT IN (SELECT topping_id FROM pizza_toppings WHERE topping_id IS NOT NULL)
GROUP BY source, topping_id
"""

REPEATED_RUNNER_ORDERS = f"""
WITH {clean_deliveries_ctes(lossless=True)},
raw AS (
  SELECT order_id, count(*) AS raw_rows,
    count(DISTINCT (runner_id, pickup_time, distance, duration, cancellation)) AS distinct_raw
  FROM runner_orders WHERE order_id IS NOT NULL GROUP BY order_id
),
cl AS (
  SELECT order_id, count(DISTINCT (runner_id, pickup_time, distance_km, duration_min, cancellation)) AS distinct_clean
  FROM clean_ro WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT raw.order_id, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(distinct_raw AS BIGINT) AS distinct_raw,
  CAST(distinct_clean AS BIGINT) AS distinct_clean
FROM raw JOIN cl ON raw.order_id = cl.order_id
WHERE raw_rows >= 2
"""

EARLY_PICKUP_REPORT = f"""
WITH {clean_deliveries_ctes()},
first_time AS (SELECT order_id, min(order_time) AS order_time FROM customer_orders
               WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT r.order_id, r.runner_id, f.order_time, r.pickup_time,
  CAST({minutes_between('r.pickup_time', 'f.order_time')} AS BIGINT) AS minutes_early
FROM clean_ro r JOIN first_time f ON r.order_id = f.order_id
WHERE r.pickup_time IS NOT NULL AND r.pickup_time < f.order_time
"""

LATE_BACKFILL_REPORT = """
WITH placed AS (
  SELECT order_id, min(order_time) AS first_time FROM customer_orders
  WHERE order_id IS NOT NULL AND order_time IS NOT NULL GROUP BY order_id
),
around AS (
  SELECT order_id,
    max(first_time) OVER (ORDER BY order_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS lower,
    max(first_time) OVER (ORDER BY order_id ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS higher
  FROM placed
),
near AS (
  SELECT order_id, least(lower, higher) AS neighbour_time FROM around WHERE lower IS NOT NULL AND higher IS NOT NULL
)
SELECT order_id, customer_id, pizza_id, order_time, neighbour_time,
  CAST(floor(epoch(neighbour_time - order_time) / 60) AS BIGINT) AS gap_minutes
FROM customer_orders JOIN near USING (order_id)
WHERE order_time <= neighbour_time - INTERVAL 60 MINUTE
"""

STACKED_DELIVERIES = f"""
WITH {clean_deliveries_ctes()},
trip AS (
  SELECT runner_id, order_id, min(pickup_time) AS starts, max(pickup_time + to_minutes(duration_min)) AS ends
  FROM clean_ro
  WHERE cancellation IS NULL AND order_id IS NOT NULL AND runner_id IS NOT NULL
    AND pickup_time IS NOT NULL AND duration_min >= 0
  GROUP BY runner_id, order_id
)
SELECT t.runner_id, t.order_id, t.starts AS pickup_time, CAST(count(*) AS BIGINT) AS others_out
FROM trip t JOIN trip o
  ON t.runner_id = o.runner_id AND t.order_id <> o.order_id AND o.starts <= t.starts AND t.starts < o.ends
GROUP BY 1, 2, 3
"""
