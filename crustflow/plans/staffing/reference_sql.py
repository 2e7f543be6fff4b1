"""DuckDB reference SQL for the staffing jobs, over the raw tables."""

from __future__ import annotations

from crustflow.plans.sql_fragments import clean_deliveries_ctes

ACTIVE_CUSTOMERS_BY_DAY = """
WITH d AS (
  SELECT DISTINCT customer_id, CAST(order_time AS DATE) AS day FROM customer_orders
  WHERE customer_id IS NOT NULL AND order_time IS NOT NULL
),
c AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM d), (SELECT max(day) FROM d), INTERVAL 1 DAY)) AS DATE) AS order_date)
SELECT c.order_date,
  count(DISTINCT customer_id) FILTER (WHERE d.day = c.order_date) AS active_1d,
  count(DISTINCT customer_id) FILTER (WHERE d.day > c.order_date - 7) AS active_7d,
  count(DISTINCT customer_id) AS active_28d
FROM c LEFT JOIN d ON d.day BETWEEN c.order_date - 27 AND c.order_date
GROUP BY 1
"""

COURIER_SHIFTS = f"""
WITH {clean_deliveries_ctes()},
trip AS (
  SELECT runner_id, order_id, min(pickup_time) AS s, max(pickup_time + to_minutes(duration_min)) AS e
  FROM clean_ro
  WHERE cancellation IS NULL AND order_id IS NOT NULL AND runner_id IS NOT NULL
    AND pickup_time IS NOT NULL AND duration_min >= 0
  GROUP BY 1, 2
),
slot AS (SELECT runner_id, s, max(e) AS e, count(*) AS n FROM trip GROUP BY 1, 2),
seen AS (
  SELECT *, max(e) OVER (PARTITION BY runner_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_e
  FROM slot
),
numbered AS (
  SELECT *, sum(CASE WHEN s < last_e + INTERVAL 3 HOUR THEN 0 ELSE 1 END) OVER (PARTITION BY runner_id ORDER BY s) AS shift
  FROM seen
)
SELECT runner_id, min(s) AS shift_start, max(e) AS shift_end, CAST(sum(n) AS BIGINT) AS deliveries,
  CAST(floor(sum(greatest(0, epoch(e) - greatest(epoch(s), coalesce(epoch(last_e), 0)))) / 60) AS BIGINT) AS road_minutes
FROM numbered GROUP BY runner_id, shift
"""

SPEED_TREND_PER_RUNNER = f"""
WITH {clean_deliveries_ctes()},
d AS (SELECT DISTINCT order_id, runner_id, pickup_time, distance_km, duration_min, cancellation FROM clean_ro),
p AS (
  SELECT runner_id, epoch(pickup_time) / 86400.0 - 18262 AS x, distance_km * 60.0 / duration_min AS y FROM d
  WHERE cancellation IS NULL AND runner_id IS NOT NULL AND pickup_time IS NOT NULL
    AND distance_km IS NOT NULL AND duration_min > 0
)
SELECT runner_id, count(*) AS deliveries, avg(y) AS avg_speed,
  CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS kmh_per_day,
  CASE WHEN min(x) < max(x) AND count(*) > 2
    THEN sqrt(greatest(0, regr_syy(y, x) - regr_sxy(y, x) ** 2 / regr_sxx(y, x)) / ((count(*) - 2) * regr_sxx(y, x))) END AS std_error
FROM p GROUP BY runner_id
"""
