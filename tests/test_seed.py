"""Golden answers on a ten-order sample worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from crustflow.plans.cleaning import jobs as cleaning
from crustflow.plans.deliveries import metrics as deliveries
from crustflow.plans.orders import metrics as orders


def kv(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_order_line_counts(spark, seed_dir):
    assert orders.pizzas_ordered(spark, seed_dir).first()[0] == 14
    assert kv(orders.orders_per_customer(spark, seed_dir), "customer_id", "unique_orders") == {
        101: 3, 102: 2, 103: 2, 104: 2, 105: 1}
    assert orders.orders_delivered(spark, seed_dir).first()[0] == 8
    assert kv(orders.lines_per_customer(spark, seed_dir), "customer_id", "total_orders") == {
        101: 3, 102: 3, 103: 4, 104: 3, 105: 1}


def test_delivered_by_pizza(spark, seed_dir):
    assert kv(orders.delivered_by_pizza(spark, seed_dir), "pizza_name", "num_pizzas_delivered") == {
        "Meatlovers": 9, "Vegetarian": 3}


def test_pizza_mix_per_customer(spark, seed_dir):
    rows = {(r.customer_id, r.pizza_name): r.pizzas_ordered
            for r in orders.pizza_mix_per_customer(spark, seed_dir).collect()}
    assert rows == {
        (101, "Meatlovers"): 2, (101, "Vegetarian"): 1,
        (102, "Meatlovers"): 2, (102, "Vegetarian"): 1,
        (103, "Meatlovers"): 3, (103, "Vegetarian"): 1,
        (104, "Meatlovers"): 3,
        (105, "Vegetarian"): 1,
    }


def test_order_sizes_sorted(spark, seed_dir):
    sizes = [r.pizzas_ordered for r in orders.order_sizes(spark, seed_dir).collect()]
    assert sorted(sizes, reverse=True) == sizes == [3, 2, 2, 1, 1, 1, 1, 1, 1, 1]
    delivered = orders.delivered_order_sizes(spark, seed_dir).collect()
    assert len(delivered) == 8
    assert delivered[0].order_time == dt.datetime(2020, 1, 4, 13, 23, 46)
    assert delivered[0].pizzas_ordered_successfully == 3


def test_change_counts(spark, seed_dir):
    assert kv(orders.changed_per_customer(spark, seed_dir), "customer_id", "changes_count") == {
        101: 0, 102: 0, 103: 0, 104: 2, 105: 1}
    split = {r.customer_id: (r.changes_count, r.not_changed_count)
             for r in orders.change_split_per_customer(spark, seed_dir).collect()}
    assert split == {101: (0, 3), 102: (0, 3), 103: (0, 4), 104: (2, 1), 105: (1, 0)}
    assert orders.delivered_with_changes(spark, seed_dir).first()[0] == 3


def test_corrected_change_counts(spark, seed_dir):
    split = {r.customer_id: (r.changes_count, r.not_changed_count)
             for r in orders.delivered_change_split(spark, seed_dir).collect()}
    assert split == {101: (0, 2), 102: (0, 3), 103: (3, 0), 104: (2, 1), 105: (1, 0)}
    assert orders.delivered_with_both_changes(spark, seed_dir).first()[0] == 1
    largest = orders.largest_delivered_order(spark, seed_dir).collect()
    assert [(r.order_id, r.pizzas) for r in largest] == [(4, 3)]


def test_volumes(spark, seed_dir):
    hours = orders.volume_by_hour(spark, seed_dir).collect()
    assert [(r.hour_of_day, r.order_volume) for r in hours] == [
        (11, 1), (13, 3), (18, 3), (19, 1), (21, 3), (23, 3)]
    days = orders.volume_by_weekday(spark, seed_dir).collect()
    assert [(r.day_of_week, r.order_volume) for r in days] == [
        ("Friday", 1), ("Saturday", 5), ("Thursday", 3), ("Wednesday", 5)]


def test_signups(spark, seed_dir):
    assert kv(deliveries.signups_by_week(spark, seed_dir), "week", "signup_count") == {
        "2020-12-28": 2, "2021-01-04": 1, "2021-01-11": 1}
    assert kv(deliveries.signups_by_anchored_week(spark, seed_dir), "week", "signup_count") == {
        dt.date(2021, 1, 1): 2, dt.date(2021, 1, 8): 1, dt.date(2021, 1, 15): 1}


def test_pickup_and_distance(spark, seed_dir):
    assert kv(deliveries.avg_pickup_minutes(spark, seed_dir), "runner_id", "avg_time_to_pickup") == {
        1: 15.33, 2: 23.40, 3: 10.00}
    assert kv(deliveries.avg_distance_per_customer(spark, seed_dir), "customer_id", "avg_distance") == {
        101: 20.00, 102: 16.33, 103: 23.00, 104: 10.00, 105: 25.00}
    assert kv(deliveries.avg_trip_distance_per_customer(spark, seed_dir), "customer_id", "avg_distance") == {
        101: 20.00, 102: 18.40, 103: 23.40, 104: 10.00, 105: 25.00}
    assert deliveries.duration_range(spark, seed_dir).first().diff == 30


def test_preparation_statistics(spark, seed_dir):
    facts = {r.order_id: (r.order_prep_time, r.pizza_count)
             for r in deliveries.order_prep_facts(spark, seed_dir).collect()}
    assert facts == {1: (10, 1), 2: (10, 1), 3: (21, 2), 4: (29, 3), 5: (10, 1), 7: (10, 1),
                     8: (20, 1), 10: (15, 2)}
    assert kv(deliveries.prep_time_by_order_size(spark, seed_dir), "pizzas_in_order", "avg_prep_minutes") == {
        1: 12.00, 2: 18.00, 3: 29.00}
    m = deliveries.prep_moments(spark, seed_dir).first()
    assert (m.avg_prep_tim, m.avg_pizzas_ordered, m.stdev) == (15.63, 1.50, 5.37)
    assert deliveries.prep_size_correlation(spark, seed_dir).first().pearson_r == 0.84
    assert deliveries.pearson_exact(spark, seed_dir).first().pearson_r == pytest.approx(
        31.5 / (353.875 * 4) ** 0.5, abs=1e-12)


def test_speeds_and_success(spark, seed_dir):
    assert kv(deliveries.delivery_speed(spark, seed_dir), "order_id", "speed") == {
        1: 37.50, 2: 44.44, 3: 39.00, 4: 34.50, 5: 40.00, 7: 60.00, 8: 92.00, 10: 60.00}
    by_customer = deliveries.delivery_speed_by_customer(spark, seed_dir).collect()
    assert [r.runner_id for r in by_customer] == sorted(r.runner_id for r in by_customer)
    assert {r.order_id: r.speed for r in by_customer} == {
        1: 37.50, 2: 44.44, 3: 39.00, 4: 34.50, 5: 40.00, 7: 60.00, 8: 92.00, 10: 60.00}
    assert kv(deliveries.assigned_per_runner(spark, seed_dir), "runner_id", "total_orders_assigned") == {
        1: 4, 2: 4, 3: 2}
    assert kv(deliveries.delivered_per_runner(spark, seed_dir), "runner_id", "total_orders_delivered") == {
        1: 4, 2: 3, 3: 1}
    assert kv(deliveries.delivery_success_rate(spark, seed_dir), "runner_id", "successful_delivery_perc") == {
        1: 100.00, 2: 75.00, 3: 50.00}


def test_runner_scorecard(spark, seed_dir):
    card = {r.runner_id: (r.assigned, r.delivered, r.success_perc, r.avg_pickup_minutes)
            for r in deliveries.runner_scorecard(spark, seed_dir).collect()}
    assert card == {1: (4, 4, 100.00, 14.00), 2: (4, 3, 75.00, 19.67), 3: (2, 1, 50.00, 10.00),
                    4: (0, 0, None, None)}


def test_cleaning(spark, seed_dir):
    lines = cleaning.clean_customer_orders(spark, seed_dir).collect()
    assert len(lines) == 14
    assert sum(r.exclusions is not None for r in lines) == 2
    assert sum(r.extras is not None for r in lines) == 4
    lossless = cleaning.clean_customer_orders_lossless(spark, seed_dir).collect()
    assert sum(r.exclusions is not None for r in lossless) == 5
    assert sum(r.extras is not None for r in lossless) == 4
    rows = sorted(cleaning.clean_runner_orders(spark, seed_dir).collect(), key=lambda r: r.order_id)
    assert [r.distance_km for r in rows] == [20, 20, 13, 23, 10, None, 25, 23, None, 10]
    assert [r.duration_min for r in rows] == [32, 27, 20, 40, 15, None, 25, 15, None, 10]
    assert [r.cancellation for r in rows].count(None) == 8
    exact = {r.order_id: r.distance_km for r in cleaning.clean_runner_orders_lossless(spark, seed_dir).collect()}
    assert [float(exact[k]) for k in (3, 4, 8)] == [13.40, 23.40, 23.40]
    assert len(cleaning.find_blank_rows(spark, seed_dir).collect()) == 6


def test_junction_and_modifiers(spark, seed_dir):
    junction = cleaning.build_topping_junction(spark, seed_dir).collect()
    assert sorted((r.pizza_id, r.topping_id) for r in junction) == sorted(
        [(1, t) for t in (1, 2, 3, 4, 5, 6, 8, 10)] + [(2, t) for t in (4, 6, 7, 9, 11, 12)])
    mods = cleaning.order_modifier_toppings(spark, seed_dir).collect()
    assert len(mods) == 12
    from collections import Counter
    assert Counter((r.kind, r.topping_name) for r in mods) == Counter({
        ("exclusion", "Cheese"): 4, ("exclusion", "BBQ Sauce"): 1, ("exclusion", "Mushrooms"): 1,
        ("extra", "Bacon"): 4, ("extra", "Chicken"): 1, ("extra", "Cheese"): 1})
