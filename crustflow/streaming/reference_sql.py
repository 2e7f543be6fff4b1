"""DuckDB reference SQL for the streaming jobs: once all input is processed, each
stream's target equals the batch answer over the same rows."""

from crustflow.plans.cleaning.reference_sql import CLEAN_RUNNER_ORDERS
from crustflow.plans.sql_fragments import clean_deliveries_ctes, missing

STREAM_INGEST_ORDER_LINES = "SELECT * FROM customer_orders"

STREAM_CLEAN_RUNNER_ORDERS = CLEAN_RUNNER_ORDERS

STREAM_HOURLY_VOLUME = """
SELECT date_trunc('hour', order_time) AS window_start,
  date_trunc('hour', order_time) + INTERVAL 1 HOUR AS window_end,
  CAST(count(*) AS BIGINT) AS order_volume
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1, 2
"""

STREAM_RUNNER_SUCCESS_COUNTS = f"""
SELECT runner_id, CAST(count(order_id) AS BIGINT) AS total_orders_assigned,
  CAST(count(order_id) FILTER (WHERE {missing('cancellation')}) AS BIGINT) AS total_orders_delivered
FROM runner_orders GROUP BY runner_id
"""

STREAM_ORDERS_AWAITING_PICKUP = f"""
WITH {clean_deliveries_ctes()},
o AS (SELECT order_id, min(order_time) AS order_time FROM customer_orders WHERE order_id IS NOT NULL GROUP BY 1)
SELECT order_id, order_time FROM o
WHERE order_time IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM clean_ro r WHERE r.order_id = o.order_id
    AND (r.cancellation IS NOT NULL OR r.pickup_time <= o.order_time + INTERVAL 60 MINUTE)
)
"""
