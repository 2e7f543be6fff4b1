"""Staffing figures, delivery history and refreshed order facts on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from crustflow.plans.cleaning.history import delivery_states, known_at, record_export, start_history
from crustflow.plans.cleaning.rules import clean_deliveries
from crustflow.plans.insights.analytics import FULFILMENT_TABLE, order_fulfilment_frame
from crustflow.plans.insights.model import cancellation_model
from crustflow.plans.insights.refresh import refresh_order_facts
from crustflow.plans.reports.jobs import data_quality_report
from crustflow.plans.staffing.jobs import (
    active_customers_by_day,
    courier_shifts,
    hourly_demand_forecast,
    speed_trend_per_runner,
)
from crustflow.sources.catalog import replace_table
from crustflow.sources.schemas import RAW_SCHEMAS
from tests.conftest import SEED_TABLES, ts, write_tables


def line(order: int, customer: int | None, time: str | None) -> tuple:
    return (order, customer, 1, None, None, time and ts(time))


def delivery(order: int, runner: int | None, pickup: str | None, km: str = "10km", minutes: str = "30", reason=None) -> tuple:
    return (order, runner, pickup, km, minutes, reason)


def test_active_customers_count_once_per_span(spark, tmp_path):
    rows = [line(1, 7, "2021-03-01 23:59:59"), line(2, 7, "2021-03-01 10:00:00"), line(3, 7, "2021-03-05 09:00:00")]
    rows += [line(4, 8, "2021-03-09 12:00:00"), line(5, None, "2021-04-09 12:00:00"), line(6, 9, None)]
    found = active_customers_by_day(spark, write_tables(spark, tmp_path, {"customer_orders": rows})).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == [(1, 1, 1), *[(0, 1, 1)] * 3, (1, 1, 1), *[(0, 1, 1)] * 3, (1, 2, 2)]


def test_a_shift_ends_after_three_idle_hours(spark, tmp_path):
    rows = [
        delivery(1, 5, "2021-03-01 22:00:00", minutes="60"),
        delivery(1, 5, "2021-03-01 22:00:00", minutes="60 minutes"),
        delivery(2, 5, "2021-03-01 22:30:00", minutes="60"),  # half of it overlaps the first trip
        delivery(3, 5, "2021-03-02 02:29:59", minutes="10"),  # one second less than three hours idle
        delivery(4, 5, "2021-03-02 05:39:59", minutes="0"),  # exactly three hours idle
        delivery(5, 5, "2021-03-02 05:39:59", minutes="5"),
        delivery(6, 6, "2021-03-02 05:00:00", reason="Customer Cancellation"),
    ]
    found = courier_shifts(spark, write_tables(spark, tmp_path, {"runner_orders": rows}), namespace="shift_tests").collect()
    assert sorted(map(tuple, found)) == [
        (5, ts("2021-03-01 22:00:00"), ts("2021-03-02 02:39:59"), 3, 100),
        (5, ts("2021-03-02 05:39:59"), ts("2021-03-02 05:44:59"), 2, 5),
    ]


def test_speed_trend_of_a_courier_who_speeds_up(spark, tmp_path):
    speeds = {1: 20, 2: 22, 3: 21, 4: 25}
    rows = [delivery(d, 1, f"2021-03-0{d} 12:00:00", f"{v}km", "60") for d, v in speeds.items()]
    rows += [rows[0], delivery(9, 2, "2021-03-01 12:00:00"), delivery(10, 2, "2021-03-01 12:00:00", "5", "30")]
    found = {r.runner_id: r for r in speed_trend_per_runner(spark, write_tables(spark, tmp_path, {"runner_orders": rows})).collect()}
    # mean 22 on day 2.5; slope 7 / 5; squared distances to the line sum up to 14 - 9.8
    assert found[1].deliveries == 4 and found[1].avg_speed == 22
    assert found[1].kmh_per_day == pytest.approx(1.4) and found[1].std_error == pytest.approx(math.sqrt(4.2 / (2 * 5)))
    assert tuple(found[2]) == (2, 2, 15.0, None, None)


def test_forecast_equals_a_plain_search_for_the_weight(spark, tmp_path):
    first, counts = dt.datetime(2021, 3, 1), {}
    for day in range(24):  # the last slots have one count less
        for hour in (0, 12):
            counts[first + dt.timedelta(days=day, hours=hour)] = (day * 7 + hour) % 5 + day // 6
    rows = [(1, 1, 1, None, None, at + dt.timedelta(minutes=n)) for at, n_lines in counts.items() for n in range(n_lines)]
    found = hourly_demand_forecast(spark, write_tables(spark, tmp_path, {"customer_orders": rows})).collect()
    last = max(r[-1] for r in rows).date()
    series: dict = {}
    for hours in range(((last - first.date()).days + 1) * 24):
        at = first + dt.timedelta(hours=hours)
        series.setdefault((at.weekday(), at.hour), []).append(counts.get(at, 0))

    def followed(weight: float) -> dict:
        out = {}
        for slot, values in series.items():
            level, missed = values[0], 0.0
            for x in values[1:]:
                missed += (x - level) ** 2
                level = weight * x + (1 - weight) * level
            out[slot] = (level, missed)
        return out

    best = min((followed(w / 20) for w in range(1, 20)), key=lambda f: sum(m for _, m in f.values()))
    assert len(found) == 168 and min(r.hour_start for r in found).date() == last + dt.timedelta(days=1)
    for row in found:
        slot = (row.hour_start.weekday(), row.hour_start.hour)
        level, missed = best[slot]
        assert row.expected_pizzas == pytest.approx(level)
        assert row.typical_miss == pytest.approx(math.sqrt(missed / (len(series[slot]) - 1)))


def test_an_export_is_read_once_for_the_history(spark):
    read = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(k, 1, "2021-01-01 10:00:00", "5km", "10 mins", None) for k in range(20)]
    export = spark.createDataFrame(rows, RAW_SCHEMAS["runner_orders"])
    start_history(spark, "history_read_tests")
    record_export(export.mapInArrow(watched, export.schema), 1, "history_read_tests")
    assert read.value == 20


def test_history_gives_back_every_export(spark):
    base = [delivery(1, 1, None, "null", ""), delivery(2, 1, "2021-03-01 12:00:00"), delivery(2, 1, "2021-03-01 12:00:00")]
    later = [delivery(1, 1, "2021-03-01 13:00:00"), base[1], delivery(3, None, None)]
    exports = [spark.createDataFrame(rows, RAW_SCHEMAS["runner_orders"]) for rows in (base, later, [], base, base)]
    start_history(spark, "history_tests")
    for number, export in enumerate(exports, 1):
        record_export(export, number, "history_tests")
        before = sorted(map(str, delivery_states(spark, "history_tests").collect()))
        record_export(export, number, "history_tests")
        assert sorted(map(str, delivery_states(spark, "history_tests").collect())) == before
    history = delivery_states(spark, "history_tests")
    for number, export in enumerate(exports, 1):
        wanted = clean_deliveries(export, lossless=True).distinct()
        assert sorted(map(str, known_at(history, number).collect())) == sorted(map(str, wanted.collect()))
    spans = {(r.valid_from, r.valid_to) for r in history.collect() if r.order_id == 2}
    assert spans == {(1, 3), (4, None)}


def test_refreshed_facts_equal_facts_of_all_rows(spark):
    old_lines = [line(1, 1, "2021-03-01 12:00:00"), line(2, 1, "2021-03-01 13:00:00"), line(3, 2, "2021-03-01 14:00:00")]
    new_lines = [line(3, 2, "2021-03-01 14:00:00"), line(4, 2, "2021-03-02 14:00:00"), line(None, 5, None)]
    old_rows = [delivery(1, 1, "2021-03-01 12:10:00")]
    new_rows = [delivery(1, 1, "2021-03-01 12:10:00"), delivery(2, 1, None, reason="Customer Cancellation")]
    lines, added_lines = (spark.createDataFrame(r, RAW_SCHEMAS["customer_orders"]) for r in (old_lines, new_lines))
    rows, added_rows = (spark.createDataFrame(r, RAW_SCHEMAS["runner_orders"]) for r in (old_rows, new_rows))
    replace_table(order_fulfilment_frame(lines, rows), FULFILMENT_TABLE, "refresh_tests")
    changes = refresh_order_facts(lines, rows, added_lines, added_rows, "refresh_tests").collect()
    assert sorted(map(tuple, changes)) == [
        (2, "changed", "not_dispatched", "cancelled", 1, 1),
        (3, "changed", "not_dispatched", "not_dispatched", 1, 2),
        (4, "added", None, "not_dispatched", None, 1),
    ]
    whole = order_fulfilment_frame(lines.union(added_lines), rows.union(added_rows))
    stored = spark.table(f"refresh_tests.{FULFILMENT_TABLE}")
    assert sorted(map(str, stored.collect())) == sorted(map(str, whole.collect()))


def test_data_quality_report_counts_what_it_writes(spark, tmp_path):
    folder = write_tables(spark, tmp_path, SEED_TABLES)
    counts = {r.report: r.row_count for r in data_quality_report(spark, folder, "quality_tests").collect()}
    assert len(counts) == 9 and counts["stacked_deliveries"] == 0
    assert all(spark.table(f"quality_tests.{name}").count() == n for name, n in counts.items())


def test_jobs_on_empty_tables(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {name: [] for name in ("customer_orders", "runner_orders")})
    for job in (active_customers_by_day, hourly_demand_forecast, speed_trend_per_runner, cancellation_model):
        assert job(spark, folder).collect() == []
    assert courier_shifts(spark, folder, namespace="shift_tests").collect() == []
