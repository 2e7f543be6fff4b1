"""DuckDB reference SQL for the cleaning jobs, written from their definitions."""

from crustflow.plans.sql_fragments import (
    clean_deliveries_ctes,
    clean_lines_ctes,
    id_items_sql,
    lossless_lines_ctes,
)

FIND_BLANK_ROWS = "SELECT * FROM customer_orders WHERE trim(extras, ' ') = ''"

CLEAN_CUSTOMER_ORDERS = f"WITH {clean_lines_ctes()} SELECT * FROM clean_co"

CLEAN_CUSTOMER_ORDERS_LOSSLESS = f"WITH {lossless_lines_ctes()} SELECT * FROM lossless_co"

CLEAN_RUNNER_ORDERS = f"""
WITH {clean_deliveries_ctes()}
SELECT order_id, runner_id, pickup_time, distance_km, duration_min, cancellation FROM clean_ro
"""

CLEAN_RUNNER_ORDERS_LOSSLESS = f"""
WITH {clean_deliveries_ctes(lossless=True)}
SELECT order_id, runner_id, pickup_time, distance_km, duration_min, cancellation FROM clean_ro
"""

BUILD_TOPPING_JUNCTION = f"""
SELECT pizza_id, unnest({id_items_sql('toppings')}) AS topping_id FROM pizza_recipes
"""

LIST_POSITIONS = """
WITH items AS (
  SELECT pizza_id, unnest(string_split(toppings, ',')) AS item,
    unnest(range(1, len(string_split(toppings, ',')) + 1)) AS pos
  FROM pizza_recipes WHERE toppings IS NOT NULL
)
SELECT pizza_id, CAST(pos AS INTEGER) AS pos, CAST(trim(item, ' ') AS BIGINT) AS topping_id
FROM items WHERE regexp_full_match(trim(item, ' '), '[0-9]+')
"""

LOAD_RAW_TABLES = """
SELECT 'customer_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customer_orders
UNION ALL SELECT 'runner_orders', count(*) FROM runner_orders
UNION ALL SELECT 'runners', count(*) FROM runners
UNION ALL SELECT 'pizza_names', count(*) FROM pizza_names
UNION ALL SELECT 'pizza_recipes', count(*) FROM pizza_recipes
UNION ALL SELECT 'pizza_toppings', count(*) FROM pizza_toppings
"""

REFRESH_CLEAN_TABLES = f"""
SELECT 'customer_orders_clean' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customer_orders
UNION ALL SELECT 'runner_orders_clean', count(*) FROM runner_orders
UNION ALL SELECT 'pizza_toppings_junc', count(*) FROM ({BUILD_TOPPING_JUNCTION})
"""

ORDER_MODIFIER_TOPPINGS = f"""
WITH {lossless_lines_ctes()},
items AS (
  SELECT order_id, pizza_id, 'exclusion' AS kind, unnest({id_items_sql('exclusions')}) AS topping_id FROM lossless_co
  UNION ALL
  SELECT order_id, pizza_id, 'extra', unnest({id_items_sql('extras')}) FROM lossless_co
)
SELECT i.order_id, i.pizza_id, i.kind, i.topping_id, t.topping_name
FROM items i LEFT JOIN pizza_toppings t ON i.topping_id = t.topping_id
"""
