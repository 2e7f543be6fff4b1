"""DuckDB reference SQL for the kitchen jobs, written from their definitions."""

from crustflow.plans.sql_fragments import id_items_sql, lossless_lines_ctes, missing

# Order lines numbered by position, with one row per topping that gets a portion.
_PORTIONS = f"""
{lossless_lines_ctes()},
numbered AS (SELECT *, row_number() OVER () AS line FROM lossless_co),
recipe AS (SELECT DISTINCT pizza_id, unnest({id_items_sql('toppings')}) AS topping_id FROM pizza_recipes),
excluded AS (SELECT DISTINCT line, unnest({id_items_sql('exclusions')}) AS topping_id FROM numbered),
extra AS (SELECT DISTINCT line, unnest({id_items_sql('extras')}) AS topping_id FROM numbered),
portion AS (
  SELECT line, topping_id FROM (
    SELECT n.line, r.topping_id FROM numbered n JOIN recipe r USING (pizza_id)
    EXCEPT SELECT line, topping_id FROM excluded
  )
  UNION ALL SELECT line, topping_id FROM extra
),
portions AS (SELECT line, topping_id, count(*) AS portions FROM portion GROUP BY line, topping_id),
topping AS (SELECT topping_id, min(topping_name) AS topping_name FROM pizza_toppings GROUP BY topping_id)"""

KITCHEN_TICKETS = f"""
WITH {_PORTIONS},
listed AS (
  SELECT line,
    string_agg(CASE WHEN portions = 2 THEN '2x ' ELSE '' END || topping_name, ', ' ORDER BY topping_id) AS toppings,
    count(*) FILTER (WHERE topping_name IS NULL) AS unknown_ids
  FROM portions LEFT JOIN topping USING (topping_id) GROUP BY line
),
menu AS (SELECT pizza_id, min(pizza_name) AS pizza_name FROM pizza_names GROUP BY pizza_id)
SELECT n.order_id, n.pizza_id, m.pizza_name, coalesce(l.toppings, '') AS toppings,
  CAST(coalesce(l.unknown_ids, 0) AS BIGINT) AS unknown_ids
FROM numbered n LEFT JOIN listed l USING (line) LEFT JOIN menu m ON n.pizza_id = m.pizza_id
"""

TOPPING_USAGE_BY_WEEK = f"""
WITH {_PORTIONS}
SELECT CAST(date_trunc('week', n.order_time) AS DATE) AS week, p.topping_id, t.topping_name,
  CAST(sum(p.portions) AS BIGINT) AS portions
FROM numbered n JOIN portions p USING (line) LEFT JOIN topping t ON p.topping_id = t.topping_id
WHERE n.order_id IN (SELECT order_id FROM runner_orders WHERE order_id IS NOT NULL AND {missing('cancellation')})
GROUP BY 1, 2, 3
"""

PIZZAS_ORDERED_TOGETHER = """
WITH held AS (
  SELECT DISTINCT order_id, pizza_id FROM customer_orders WHERE order_id IS NOT NULL AND pizza_id IS NOT NULL
),
single AS (SELECT pizza_id, count(*) AS orders FROM held GROUP BY pizza_id),
pair AS (
  SELECT a.pizza_id AS pizza_a, b.pizza_id AS pizza_b, count(*) AS orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.pizza_id < b.pizza_id GROUP BY 1, 2
)
SELECT pizza_a, pizza_b, p.orders AS orders_together, a.orders AS orders_a, b.orders AS orders_b,
  CAST(p.orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pair p JOIN single a ON a.pizza_id = pizza_a JOIN single b ON b.pizza_id = pizza_b
"""
