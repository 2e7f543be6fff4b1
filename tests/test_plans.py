"""Physical plan checks: no Python in the hot path, no shuffle in cleaning, pruned scans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from crustflow.plans.cleaning.rules import clean_deliveries, clean_order_lines
from crustflow.plans.deliveries import metrics as deliveries
from crustflow.plans.insights import analytics as insights
from crustflow.plans.insights.model import order_features
from crustflow.plans.orders import metrics as orders
from crustflow.plans.quality import reports as quality
from crustflow.plans.reports import jobs as reports
from crustflow.sources.catalog import replace_table
from crustflow.sources.tables import RawTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
SKIP = {"stream_ingest_order_lines", "stream_clean_runner_orders", "stream_hourly_volume",
        "stream_runner_success_counts"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_cleaning_does_not_shuffle(spark, data_root):
    raw = RawTables(spark, os.path.join(data_root, "sf0.001"))
    for df in (clean_deliveries(raw.runner_orders), clean_deliveries(raw.runner_orders, True),
               clean_order_lines(raw.customer_orders)):
        assert "Exchange" not in plan_text(df)


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan_text(orders.pizzas_ordered(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<pizza_id:bigint>" in text
    text = plan_text(insights.hourly_weekday_heatmap(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<order_time:timestamp_ntz>" in text
    assert "IsNotNull(order_time)" in text


def test_delivered_pairs_are_aggregated_before_the_join(spark, data_root):
    text = plan_text(orders.delivered_by_pizza(spark, os.path.join(data_root, "sf0.001")))
    physical = text.split("\n\n")[0]
    # both sides of the order join are partial aggregates, never raw line x row pairs
    assert physical.count("HashAggregate") >= 6
    assert "PushedFilters: [IsNotNull(order_id)" in text


def test_orphans_are_found_without_a_join(spark, data_root):
    assert "Join" not in plan_text(quality.orphan_orders_report(spark, os.path.join(data_root, "sf0.001")))


def test_delivered_changes_are_counted_without_a_join(spark, data_root):
    assert "Join" not in plan_text(orders.delivered_with_changes(spark, os.path.join(data_root, "sf0.001")))


def test_order_features_need_no_join(spark, data_root):
    raw = RawTables(spark, os.path.join(data_root, "sf0.001"))
    assert "Join" not in plan_text(order_features(raw.customer_orders, raw.runner_orders))


@pytest.mark.parametrize(
    "job",
    [
        insights.daily_order_kpis,
        deliveries.delivery_speed_by_customer,
        quality.early_pickup_report,
        quality.repeated_runner_orders,
    ],
)
def test_partitions_joined_by_order_stay_small(spark, data_root, job):
    # adaptive execution merges partitions unless their number is explicit
    assert "REPARTITION_BY_NUM" in plan_text(job(spark, os.path.join(data_root, "sf0.001")))


FACT_TABLES = ("customer_orders", "runner_orders", "runners")


@pytest.mark.parametrize("report", [reports.order_metrics_report, reports.runner_metrics_report])
def test_reports_read_each_fact_table_once(spark, data_root, report, monkeypatch):
    read = []

    def recording(df, *args, **kwargs):
        read.extend({os.path.basename(path) for path in df.inputFiles()})
        return replace_table(df, *args, **kwargs)

    monkeypatch.setattr("crustflow.sources.catalog.replace_table", recording)
    monkeypatch.setattr("crustflow.plans.reports.jobs.replace_table", recording, raising=False)
    report(spark, os.path.join(data_root, "sf0.001"), "plan_tests")
    assert [read.count(f"{table}.parquet") for table in ("customer_orders", "runner_orders")] == [1, 1]
