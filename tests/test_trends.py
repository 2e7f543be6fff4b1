"""Customer returns, demand totals, customer sketches, level changes and kitchen tickets on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from crustflow.plans.insights.trends import (
    customer_return_curve,
    distinct_customers_any_range,
    order_volume_totals,
    volume_change_points,
)
from crustflow.plans.kitchen.jobs import kitchen_tickets, pizzas_ordered_together, topping_usage_by_week
from tests.conftest import ts, write_tables

FIRST = dt.datetime(2021, 3, 1)


def line(customer: int | None, day: int | None, pizza: int | None = 1) -> tuple:
    return (1, customer, pizza, None, None, None if day is None else FIRST + dt.timedelta(days=day, hours=12))


def orders(spark, tmp_path, rows: list[tuple]) -> str:
    return write_tables(spark, tmp_path, {"customer_orders": rows})


def test_recent_customers_leave_the_return_curve_undecided(spark, tmp_path):
    rows = [line(1, 0), line(1, 0), line(1, 2), line(1, 9)]  # back after 2 days; a third visit changes nothing
    rows += [line(2, 0), line(2, 5), line(3, 6), line(4, 10), line(None, 1), line(5, None)]  # 3 is known for 4 days only
    found = sorted(map(tuple, customer_return_curve(spark, orders(spark, tmp_path, rows)).collect()))
    assert found == [(2, 3, 1, pytest.approx(1 / 3)), (5, 1, 1, 1.0)]


def test_totals_tell_unknown_from_all(spark, tmp_path):
    rows = [line(1, 0), line(1, 7), line(1, 1, None), line(1, None)]
    found = [tuple(r) for r in order_volume_totals(spark, orders(spark, tmp_path, rows)).collect()]
    assert (None, None, None, True, True, True, 4) in found
    assert (1, 1, 12, False, False, False, 2) in found
    assert (1, None, None, False, True, True, 3) in found and (None, None, None, False, True, True, 1) in found
    assert (1, None, None, False, False, False, 1) in found
    assert sum(r[-1] for r in found if not any(r[3:6])) == 4


def test_sketches_count_any_ranges(spark, tmp_path):
    draw = random.Random(5)
    rows = [line(draw.randrange(60), draw.randrange(40)) for _ in range(300)] + [line(None, 3), line(3, None)]
    held = {(c, t.date()) for _, c, _, _, _, t in rows if c is not None and t is not None}
    spans = [(0, 9), (5, 20), (21, 21), (300, 301)]
    spans = [tuple((FIRST + dt.timedelta(days=d)).date() for d in span) for span in spans]
    folder = orders(spark, tmp_path, rows)
    ranges = spark.createDataFrame(spans + spans[:1], "first_day date, last_day date")
    found = sorted(distinct_customers_any_range(spark, folder, ranges, "sketch_tests").collect())
    sets = [{c for c, d in held if a <= d <= b} for a, b in spans]
    assert [r.customers for r in found] == [len(s) for s in sets[:3]]
    assert [r.also_in_range_before for r in found] == [None, len(sets[0] & sets[1]), len(sets[1] & sets[2])]
    months = sorted(distinct_customers_any_range(spark, folder, namespace="sketch_tests").collect())
    assert [r.first_day for r in months] == [dt.date(2021, 3, 1), dt.date(2021, 4, 1)]
    assert months[0].customers == len({c for c, d in held if d.month == 3})


def test_a_lasting_step_is_a_change_and_a_busy_weekend_is_not(spark, tmp_path):
    def pizzas(day: int) -> int:
        return (6 if day < 60 else 18) + 4 * (day % 7 in (5, 6))

    folder = orders(spark, tmp_path, [line(1, day) for day in range(150) for _ in range(pizzas(day))])
    (change,) = volume_change_points(spark, folder).collect()
    assert change.change_date == (FIRST + dt.timedelta(days=60)).date()
    assert change.before_per_day == pytest.approx(6 + 8 / 7) and change.after_per_day == pytest.approx(18 + 8 / 7)


def test_tickets_worked_out_by_hand(spark, tmp_path):
    def pizza(order, kind, exclusions=None, extras=None):
        return (order, 9, kind, exclusions, extras, ts("2021-03-03 12:00:00"))

    folder = write_tables(
        spark,
        tmp_path,
        {
            "customer_orders": [
                pizza(1, 1), pizza(1, 1), pizza(2, 1, "2", "3, 5"), pizza(3, 1, "1,2,3", "null"),
                pizza(4, 2, None, "9, 1, 1"), pizza(None, None, "", "4"), pizza(5, 3),
            ],
            "runner_orders": [(2, 1, "2021-03-03 12:10:00", "5km", "9", None), (4, 1, None, None, None, "Customer Cancellation")],
            "pizza_names": [(1, "Round"), (1, "Square"), (2, None)],
            "pizza_recipes": [(1, "1, 2"), (1, "2, 3"), (None, "4")],
            "pizza_toppings": [(1, "Ham"), (2, "Corn"), (3, "Leek"), (4, "Basil"), (5, "Egg"), (5, "Zest"), (9, None)],
        },
    )
    found = sorted(map(tuple, kitchen_tickets(spark, folder, "ticket_tests").collect()), key=str)
    assert found == sorted(
        [
            (1, 1, "Round", "Ham, Corn, Leek", 0),
            (1, 1, "Round", "Ham, Corn, Leek", 0),
            (2, 1, "Round", "Ham, 2x Leek, Egg", 0),
            (3, 1, "Round", "", 0),
            (4, 2, None, "Ham", 1),
            (None, None, None, "Basil", 0),
            (5, 3, None, "", 0),
        ],
        key=str,
    )
    used = sorted(map(tuple, topping_usage_by_week(spark, folder).collect()))
    week = dt.date(2021, 3, 1)
    assert used == [(week, 1, "Ham", 1), (week, 3, "Leek", 2), (week, 5, "Egg", 1)]


def test_pizzas_ordered_together_by_hand(spark, tmp_path):
    rows = [(order, 1, pizza, None, None, None) for order, pizza in [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 1), (4, 3), (None, 1)]]
    found = pizzas_ordered_together(spark, orders(spark, tmp_path, rows), "pair_tests").collect()
    assert [tuple(r) for r in found] == [(1, 2, 2, 3, 2, pytest.approx(2 * 4 / (3 * 2)))]


def test_trend_jobs_on_empty_tables(spark, tmp_path):
    folder = orders(spark, tmp_path, [])
    for job in (customer_return_curve, volume_change_points, distinct_customers_any_range):
        assert job(spark, folder).collect() == []
    assert [r.pizzas for r in order_volume_totals(spark, folder).collect()] in ([], [None])
