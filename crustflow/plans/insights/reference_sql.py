"""DuckDB reference SQL for the analytics jobs with exactly stated results."""

from crustflow.plans.sql_fragments import (
    clean_deliveries_ctes,
    exact_round2,
    id_items_sql,
    lossless_lines_ctes,
    minutes_between,
    missing,
)

_STATUS = f"""
status AS (
  SELECT order_id, bool_or({missing('cancellation')}) AS delivered
  FROM runner_orders WHERE order_id IS NOT NULL GROUP BY order_id
)"""

DAILY_ORDER_KPIS = f"""
WITH {_STATUS},
orders AS (
  SELECT order_id, CAST(min(order_time) AS DATE) AS order_date, count(pizza_id) AS pizzas
  FROM customer_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING min(order_time) IS NOT NULL
),
cust AS (
  SELECT o.order_date, count(DISTINCT c.customer_id) AS customers
  FROM customer_orders c JOIN orders o ON c.order_id = o.order_id GROUP BY o.order_date
)
SELECT o.order_date, CAST(count(*) AS BIGINT) AS orders,
  CAST(coalesce(any_value(cust.customers), 0) AS BIGINT) AS customers,
  CAST(sum(o.pizzas) AS BIGINT) AS pizzas,
  CAST(count(*) FILTER (WHERE s.delivered) AS BIGINT) AS delivered_orders,
  CAST(count(*) FILTER (WHERE NOT s.delivered) AS BIGINT) AS cancelled_orders,
  CAST(count(*) FILTER (WHERE s.delivered IS NULL) AS BIGINT) AS not_dispatched
FROM orders o LEFT JOIN status s ON o.order_id = s.order_id
LEFT JOIN cust ON o.order_date = cust.order_date
GROUP BY o.order_date
"""

HOURLY_WEEKDAY_HEATMAP = """
SELECT CAST(isodow(order_time) AS INTEGER) AS weekday, CAST(hour(order_time) AS INTEGER) AS hour_of_day,
  CAST(count(*) AS BIGINT) AS order_volume
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_ORDER_SUMMARY = f"""
WITH {lossless_lines_ctes()}, {_STATUS}
SELECT c.customer_id,
  CAST(count(DISTINCT c.order_id) AS BIGINT) AS orders,
  CAST(count(c.pizza_id) AS BIGINT) AS pizzas,
  min(c.order_time) AS first_order_time,
  max(c.order_time) AS last_order_time,
  CAST(count(DISTINCT CASE WHEN s.delivered THEN c.order_id END) AS BIGINT) AS delivered_orders,
  CAST(count(*) FILTER (WHERE c.exclusions IS NOT NULL OR c.extras IS NOT NULL) AS BIGINT) AS changed_pizzas
FROM lossless_co c LEFT JOIN status s ON c.order_id = s.order_id
WHERE c.customer_id IS NOT NULL
GROUP BY c.customer_id
"""

RUNNER_WEEKLY_ACTIVITY = f"""
WITH {clean_deliveries_ctes(lossless=True)},
rows AS (
  SELECT DISTINCT order_id, runner_id, pickup_time, distance_km, duration_min, cancellation FROM clean_ro
)
SELECT runner_id, CAST(date_trunc('week', pickup_time) AS DATE) AS week,
  CAST(count(*) AS BIGINT) AS deliveries,
  CAST(sum(distance_km) AS DECIMAL(18,2)) AS total_km,
  CAST(sum(duration_min) AS BIGINT) AS total_minutes
FROM rows
WHERE runner_id IS NOT NULL AND cancellation IS NULL AND pickup_time IS NOT NULL
GROUP BY 1, 2
"""

CANCELLATION_BREAKDOWN = f"""
WITH first_time AS (
  SELECT order_id, min(order_time) AS order_time FROM customer_orders WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT strftime(f.order_time, '%Y-%m') AS month, lower(trim(r.cancellation, ' ')) AS reason,
  CAST(count(DISTINCT r.order_id) AS BIGINT) AS cancelled_orders
FROM runner_orders r LEFT JOIN first_time f ON r.order_id = f.order_id
WHERE NOT {missing('r.cancellation')}
GROUP BY 1, 2
"""

ORDER_FULFILMENT_FACTS = f"""
WITH {lossless_lines_ctes()}, {clean_deliveries_ctes()},
l AS (
  SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time,
    count(pizza_id) AS pizzas,
    count(*) FILTER (WHERE exclusions IS NOT NULL OR extras IS NOT NULL) AS changed_pizzas
  FROM lossless_co WHERE order_id IS NOT NULL GROUP BY order_id
),
r AS (
  SELECT order_id, count(DISTINCT runner_id) AS runners, bool_or(cancellation IS NULL) AS delivered,
    min(pickup_time) FILTER (WHERE cancellation IS NULL) AS pickup_time
  FROM clean_ro WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT coalesce(l.order_id, r.order_id) AS order_id, l.customer_id, l.order_time,
  CAST(coalesce(l.pizzas, 0) AS BIGINT) AS pizzas,
  CAST(coalesce(l.changed_pizzas, 0) AS BIGINT) AS changed_pizzas,
  CAST(coalesce(r.runners, 0) AS BIGINT) AS runners,
  CASE WHEN r.delivered THEN 'delivered' WHEN NOT r.delivered THEN 'cancelled' ELSE 'not_dispatched' END AS status,
  CAST({minutes_between('l.order_time', 'r.pickup_time')} AS BIGINT) AS prep_minutes
FROM l FULL OUTER JOIN r ON l.order_id = r.order_id
"""

DELIVERY_TIME_PERCENTILES = f"""
WITH {clean_deliveries_ctes()},
kept AS (
  SELECT runner_id, duration_min,
    row_number() OVER (PARTITION BY runner_id ORDER BY duration_min) AS rn,
    count(*) OVER (PARTITION BY runner_id) AS n
  FROM clean_ro
  WHERE runner_id IS NOT NULL AND cancellation IS NULL AND duration_min IS NOT NULL
)
SELECT runner_id, CAST(any_value(n) AS BIGINT) AS deliveries,
  CAST(min(duration_min) FILTER (WHERE rn >= ceil(0.5 * n)) AS INTEGER) AS p50_minutes,
  CAST(min(duration_min) FILTER (WHERE rn >= ceil(0.9 * n)) AS INTEGER) AS p90_minutes,
  CAST(max(duration_min) AS INTEGER) AS max_minutes
FROM kept GROUP BY runner_id
"""

PREP_TIME_BY_HOUR = f"""
WITH {clean_deliveries_ctes()},
t0 AS (SELECT order_id, min(order_time) AS t0 FROM customer_orders WHERE order_id IS NOT NULL GROUP BY order_id),
t1 AS (SELECT order_id, min(pickup_time) AS t1 FROM clean_ro
       WHERE order_id IS NOT NULL AND pickup_time IS NOT NULL GROUP BY order_id),
prep AS (
  SELECT CAST(hour(t0) AS INTEGER) AS hour_of_day, {minutes_between('t0', 't1')} AS prep
  FROM t0 JOIN t1 ON t0.order_id = t1.order_id WHERE t0 IS NOT NULL
)
SELECT hour_of_day, CAST(count(*) AS BIGINT) AS orders, {exact_round2('sum(prep)', 'count(prep)')} AS avg_prep_minutes
FROM prep GROUP BY hour_of_day
"""

RECIPE_TOPPINGS_NAMED = f"""
WITH items AS (
  SELECT DISTINCT pizza_id, unnest({id_items_sql('toppings')}) AS topping_id
  FROM pizza_recipes WHERE pizza_id IS NOT NULL
),
names AS (SELECT topping_id, min(topping_name) AS topping_name FROM pizza_toppings
          WHERE topping_id IS NOT NULL GROUP BY topping_id),
menu AS (SELECT pizza_id, min(pizza_name) AS pizza_name FROM pizza_names WHERE pizza_id IS NOT NULL GROUP BY pizza_id),
pizzas AS (SELECT DISTINCT pizza_id FROM pizza_recipes WHERE pizza_id IS NOT NULL),
per AS (
  SELECT i.pizza_id,
    coalesce(string_agg(n.topping_name, ', ' ORDER BY i.topping_id) FILTER (WHERE n.topping_id IS NOT NULL), '') AS toppings,
    count(*) FILTER (WHERE n.topping_id IS NULL) AS unknown_ids
  FROM items i LEFT JOIN names n ON i.topping_id = n.topping_id
  GROUP BY i.pizza_id
)
SELECT p.pizza_id, m.pizza_name, coalesce(per.toppings, '') AS toppings,
  CAST(coalesce(per.unknown_ids, 0) AS BIGINT) AS unknown_ids
FROM pizzas p LEFT JOIN per ON p.pizza_id = per.pizza_id LEFT JOIN menu m ON p.pizza_id = m.pizza_id
"""

_PREP_FACTS = f"""
{clean_deliveries_ctes()},
facts AS (
  SELECT CAST(avg({minutes_between('c.order_time', 'r.pickup_time')}) AS DOUBLE) AS order_prep_time,
    count(c.pizza_id) AS pizza_count, c.order_id
  FROM clean_ro r JOIN customer_orders c ON c.order_id = r.order_id
  WHERE r.pickup_time IS NOT NULL
  GROUP BY c.order_id
)"""


def _fit(x: str, y: str, source: str, names: tuple[str, str, str, str], where: str = "TRUE") -> str:
    slope, intercept, r2, n = names
    return f"""
SELECT
  CASE WHEN count(*) < 2 OR max(x) = min(x) THEN NULL ELSE regr_slope(y, x) END AS {slope},
  CASE WHEN count(*) < 2 OR max(x) = min(x) THEN NULL ELSE regr_intercept(y, x) END AS {intercept},
  CASE WHEN count(*) < 2 OR max(x) = min(x) OR max(y) = min(y) THEN NULL ELSE regr_r2(y, x) END AS {r2},
  CAST(count(*) AS BIGINT) AS {n}
FROM (SELECT CAST({x} AS DOUBLE) AS x, CAST({y} AS DOUBLE) AS y FROM {source}
      WHERE {where} AND {x} IS NOT NULL AND {y} IS NOT NULL)
"""


PREP_TIME_TREND = f"WITH {_PREP_FACTS} " + _fit(
    "pizza_count", "order_prep_time", "facts", ("slope", "intercept", "r_squared", "n")
)

DURATION_DISTANCE_FIT = (
    f"WITH {clean_deliveries_ctes(lossless=True)}, "
    "pts AS (SELECT DISTINCT order_id, runner_id, pickup_time, distance_km, duration_min, cancellation "
    "FROM clean_ro) "
    + _fit(
        "distance_km",
        "duration_min",
        "pts",
        ("slope_min_per_km", "intercept_min", "r_squared", "n"),
        where="cancellation IS NULL",
    )
)

COURIER_UTILISATION_BY_HOUR = f"""
WITH {clean_deliveries_ctes(lossless=True)},
rows AS (
  SELECT DISTINCT order_id, runner_id, pickup_time, distance_km, duration_min, cancellation FROM clean_ro
)
SELECT runner_id, CAST(hour(pickup_time) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS deliveries,
  CAST(sum(duration_min) AS BIGINT) AS total_minutes,
  {exact_round2('sum(duration_min)', 'count(duration_min)')} AS avg_duration_minutes
FROM rows
WHERE runner_id IS NOT NULL AND cancellation IS NULL AND pickup_time IS NOT NULL
GROUP BY 1, 2
"""

CUSTOMER_RETENTION_COHORTS = """
WITH months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_time) AS DATE) AS month
  FROM customer_orders WHERE customer_id IS NOT NULL AND order_time IS NOT NULL
),
first AS (SELECT customer_id, min(month) AS cohort FROM months GROUP BY customer_id)
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month,
  CAST(date_diff('month', f.cohort, m.month) AS INTEGER) AS months_since_first,
  CAST(count(*) AS BIGINT) AS customers
FROM months m JOIN first f ON m.customer_id = f.customer_id
GROUP BY 1, 2
"""

CUSTOMER_RETURN_CURVE = """
WITH visit AS (
  SELECT customer_id, CAST(order_time AS DATE) AS day FROM customer_orders
  WHERE customer_id IS NOT NULL AND order_time IS NOT NULL GROUP BY ALL
),
begun AS (SELECT customer_id, min(day) AS day FROM visit GROUP BY customer_id),
wait AS (
  SELECT b.customer_id, coalesce(min(v.day), (SELECT max(day) FROM visit)) - b.day AS days, min(v.day) IS NOT NULL AS back
  FROM begun b LEFT JOIN visit v ON v.customer_id = b.customer_id AND v.day > b.day GROUP BY b.customer_id, b.day
),
step AS (
  SELECT r.days, (SELECT count(*) FROM wait w WHERE w.days >= r.days) AS at_risk, count(*) AS returned
  FROM wait r WHERE back GROUP BY r.days
)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned,
  1 - product(1 - returned / at_risk) OVER (ORDER BY days) AS share_back
FROM step
"""

ORDER_VOLUME_TOTALS = """
WITH line AS (SELECT pizza_id, isodow(order_time) AS weekday, hour(order_time) AS hour_of_day FROM customer_orders)
SELECT pizza_id, CAST(weekday AS INTEGER) AS weekday, CAST(hour_of_day AS INTEGER) AS hour_of_day,
  grouping(pizza_id) = 1 AS all_pizzas, grouping(line.weekday) = 1 AS all_weekdays,
  grouping(line.hour_of_day) = 1 AS all_hours, count(*) AS pizzas
FROM line GROUP BY CUBE (pizza_id, line.weekday, line.hour_of_day)
"""
