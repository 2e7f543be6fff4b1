"""Quality and analytics jobs on small hand-built tables (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from crustflow.plans.insights import analytics as insights
from crustflow.plans.quality import reports as quality
from tests.conftest import ts, write_tables

LINES = [
    # order 1: two lines of customer 7, one repeated
    (1, 7, 1, "4", "", ts("2021-01-04 10:00:00")),
    (1, 7, 1, "4", "", ts("2021-01-04 10:00:00")),
    # order 2: a line added later to the open order, and a pizza id off the menu
    (2, 8, 99, "null", "1, 77", ts("2021-01-04 23:50:00")),
    (2, 8, 2, None, None, ts("2021-01-05 00:10:00")),
    # order 3: never dispatched
    (3, 7, 2, " ", "5,, 5", ts("2021-01-05 12:00:00")),
    # order 4: cancelled twice for one reason spelled two ways
    (4, None, 1, None, None, ts("2021-02-01 09:00:00")),
    # a line without an order id
    (None, 9, 1, None, None, ts("2021-02-01 09:30:00")),
]
ROWS = [
    (1, 100, "2021-01-04 10:15:00", "12.4km", "20 mins", None),
    (1, 100, "2021-01-04 10:15:00", "12.4 km", "20 minutes", "null"),  # re-export, same after cleaning
    (2, 101, "2021-01-04 23:40:00", "3.5", "0", ""),  # picked up before the first line was placed
    (4, None, "null", "null", "null", "Customer Cancellation"),
    (4, None, "null", "null", "null", " customer cancellation "),
    (5, 100, "2021-01-06 11:00:00", "unknown", "12,5", None),  # no lines for order 5
]
MENU = [(1, "Margherita"), (2, "Diavola"), (2, "Diavola ")]
RECIPES = [(1, "3, 1, 1,"), (2, "2,99"), (3, ""), (1, "2")]
TOPPINGS = [(1, "Basil"), (2, "Mozzarella"), (2, "Burrata"), (3, "Tomato")]
RUNNERS = [(100, dt.date(2020, 12, 1)), (101, dt.date(2021, 1, 1)), (102, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("hand"), {
        "customer_orders": LINES, "runner_orders": ROWS, "pizza_names": MENU,
        "pizza_recipes": RECIPES, "pizza_toppings": TOPPINGS, "runners": RUNNERS,
    })


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_orphans(spark, folder):
    assert rows_of(quality.orphan_orders_report(spark, folder), "order_id", "side", "row_count") == [
        (3, "no_delivery_row", 1), (5, "no_order_lines", 1)]


def test_unknown_references(spark, folder):
    assert rows_of(quality.unknown_pizza_references(spark, folder), "source", "pizza_id", "row_count") == [
        ("order_line", 99, 1), ("recipe", 3, 1)]
    got = rows_of(quality.unknown_topping_references(spark, folder), "source", "topping_id", "item_count")
    assert got == [("exclusion", 4, 2), ("extra", 5, 2), ("extra", 77, 1), ("recipe", 99, 1)]


def test_repeated_rows(spark, folder):
    got = rows_of(quality.repeated_runner_orders(spark, folder), "order_id", "raw_rows", "distinct_raw", "distinct_clean")
    assert got == [(1, 2, 2, 1), (4, 2, 2, 2)]


def test_early_pickup(spark, folder):
    got = quality.early_pickup_report(spark, folder).collect()
    assert [(r.order_id, r.minutes_early) for r in got] == [(2, 10)]
    assert got[0].order_time == ts("2021-01-04 23:50:00")


def test_measure_parse_report(spark, folder):
    got = {r.column_name: (r.present_rows, r.unreadable_rows, r.distinct_unreadable)
           for r in quality.measure_parse_report(spark, folder).collect()}
    assert got == {"pickup_time": (4, 0, 0), "distance": (4, 1, 1), "duration": (4, 1, 1)}


def test_cancellation_breakdown(spark, folder):
    got = rows_of(insights.cancellation_breakdown(spark, folder), "month", "reason", "cancelled_orders")
    assert got == [("2021-02", "customer cancellation", 1)]


def test_daily_kpis(spark, folder):
    got = {r.order_date: (r.orders, r.customers, r.pizzas, r.delivered_orders, r.cancelled_orders, r.not_dispatched)
           for r in insights.daily_order_kpis(spark, folder).collect()}
    assert got == {
        dt.date(2021, 1, 4): (2, 2, 4, 2, 0, 0),
        dt.date(2021, 1, 5): (1, 1, 1, 0, 0, 1),
        dt.date(2021, 2, 1): (1, 0, 1, 0, 1, 0),
    }


def test_customer_summary(spark, folder):
    got = {r.customer_id: (r.orders, r.pizzas, r.delivered_orders, r.changed_pizzas)
           for r in insights.customer_order_summary(spark, folder).collect()}
    assert got == {7: (2, 3, 1, 3), 8: (1, 2, 1, 1), 9: (0, 1, 0, 0)}


def test_fulfilment_facts(spark, folder):
    got = {r.order_id: (r.pizzas, r.changed_pizzas, r.runners, r.status, r.prep_minutes)
           for r in insights.order_fulfilment_frame_for(spark, folder).collect()}
    assert got == {
        1: (2, 2, 1, "delivered", 15),
        2: (2, 1, 1, "delivered", -10),
        3: (1, 1, 0, "not_dispatched", None),
        4: (1, 0, 0, "cancelled", None),
        5: (0, 0, 1, "delivered", None),
    }


def test_prep_time_by_hour(spark, folder):
    got = rows_of(insights.prep_time_by_hour(spark, folder), "hour_of_day", "orders", "avg_prep_minutes")
    assert got == [(10, 1, 15.0), (23, 1, -10.0)]


def test_recipe_toppings(spark, folder):
    got = rows_of(insights.recipe_toppings_named(spark, folder), "pizza_id", "pizza_name", "toppings", "unknown_ids")
    assert got == [(1, "Margherita", "Basil, Burrata, Tomato", 0), (2, "Diavola", "Burrata", 1), (3, None, "", 0)]


def test_weekly_activity_counts_copies_once(spark, folder):
    got = rows_of(insights.runner_weekly_activity(spark, folder), "runner_id", "week", "deliveries", "total_minutes")
    assert got == [(100, dt.date(2021, 1, 4), 2, 20), (101, dt.date(2021, 1, 4), 1, 0)]


def test_percentiles_nearest_rank(spark, tmp_path):
    durations = [5, 1, 3, 3, 9, 7, 2, 8, 4, 6]  # sorted: 1..9 with 3 twice
    rows = [(i, 1, "2021-01-01 10:00:00", "1", str(d), None) for i, d in enumerate(durations)]
    folder = write_tables(spark, tmp_path, {"runner_orders": rows})
    r = insights.delivery_time_percentiles(spark, folder).first()
    ordered = sorted(durations)
    assert (r.deliveries, r.p50_minutes, r.p90_minutes, r.max_minutes) == (10, ordered[4], ordered[8], 9)
