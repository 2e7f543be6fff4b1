"""Whole-script report jobs: compute every metric of a question set and store each as a table.

Each metric is written as a table named after it, replacing the previous
run's table, and the job returns (metric, row_count) per table written.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crustflow.plans.deliveries.metrics import (
    DeliveryMetrics,
    prep_moments_from,
    prep_size_correlation_from,
    prep_time_by_order_size_from,
)
from crustflow.plans.orders.metrics import ORDER_METRIC_NAMES, OrderMetrics
from crustflow.plans.quality import reports as quality
from crustflow.plans.quality import times as quality_times
from crustflow.sources.catalog import DEFAULT_NAMESPACE, replace_table, replace_tables, row_count_frame

# Cleaned delivery rows shared by the courier metrics of one report run.
STAGED_DELIVERIES = "report_clean_deliveries"

# Delivery rows per order, shared by the order metrics of one report run.
STAGED_DELIVERY_COUNTS = "report_delivery_counts"

# Order lines counted once for all metrics of one report run.
STAGED_ORDER_LINES = "report_order_lines"
STAGED_LINE_COUNTS = "report_line_counts"

# The courier and delivery questions, in the order the report computes them.
RUNNER_METRIC_NAMES = (
    "signups_by_week",
    "avg_pickup_minutes",
    "order_prep_facts",
    "prep_time_by_order_size",
    "prep_moments",
    "prep_size_correlation",
    "avg_distance_per_customer",
    "duration_range",
    "delivery_speed",
    "delivery_speed_by_customer",
    "assigned_per_runner",
    "delivered_per_runner",
    "delivery_success_rate",
)


def order_metrics_report(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Write the thirteen order metrics as tables; return (metric, row_count).

    Both raw fact tables are read once. The delivery rows are counted per order
    and joined to the counted order lines in a staging table. The metrics are
    sums over it, so none of them joins the two tables again.
    """
    metrics = OrderMetrics.from_dir(spark, data_dir)
    counts = replace_table(metrics.delivery_counts(), STAGED_DELIVERY_COUNTS, namespace)
    metrics = replace(metrics, counted_deliveries=counts)
    metrics = replace(metrics, facts=replace_table(metrics.line_facts(), STAGED_ORDER_LINES, namespace))
    written = replace_tables({name: getattr(metrics, name) for name in ORDER_METRIC_NAMES}, namespace)
    return row_count_frame(written, label="metric")


def runner_metrics_report(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Write the thirteen courier and delivery metrics as tables; return (metric, row_count).

    Both raw fact tables are read once: the cleaned delivery rows and the order
    lines, counted per order, customer and time, are stored as staging tables
    that the metrics read. The per-order preparation facts are written next and
    the three statistics that follow read that stored table, so their plans
    start from it instead of recomputing the join. Stored tables also bound
    what a lost executor has to recompute.
    """
    metrics = DeliveryMetrics.from_dir(spark, data_dir)
    staged = replace_tables(
        {STAGED_DELIVERIES: metrics.clean, STAGED_LINE_COUNTS: metrics.line_counts}, namespace
    )
    metrics = replace(metrics, cleaned=staged[STAGED_DELIVERIES], counted_lines=staged[STAGED_LINE_COUNTS])
    facts = replace_table(metrics.order_prep_facts(), "order_prep_facts", namespace)
    frames = {
        "signups_by_week": metrics.signups_by_week,
        "avg_pickup_minutes": metrics.avg_pickup_minutes,
        "prep_time_by_order_size": lambda: prep_time_by_order_size_from(facts),
        "prep_moments": lambda: prep_moments_from(facts),
        "prep_size_correlation": lambda: prep_size_correlation_from(facts),
        "avg_distance_per_customer": metrics.avg_distance_per_customer,
        "duration_range": metrics.duration_range,
        "delivery_speed": metrics.delivery_speed,
        "delivery_speed_by_customer": metrics.delivery_speed_by_customer,
        "assigned_per_runner": metrics.assigned_per_runner,
        "delivered_per_runner": metrics.delivered_per_runner,
        "delivery_success_rate": metrics.delivery_success_rate,
    }
    written = {"order_prep_facts": facts}
    written.update(replace_tables(frames, namespace))
    return row_count_frame({name: written[name] for name in RUNNER_METRIC_NAMES}, label="metric")


def data_quality_report(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Write the findings of all nine data checks as tables, empty ones included; return (report, row_count)."""
    checks = {
        "profile_placeholders": quality.profile_placeholders,
        "measure_parse_report": quality.measure_parse_report,
        "orphan_orders_report": quality.orphan_orders_report,
        "unknown_pizza_references": quality.unknown_pizza_references,
        "unknown_topping_references": quality.unknown_topping_references,
        "repeated_runner_orders": quality.repeated_runner_orders,
        "early_pickup_report": quality.early_pickup_report,
        "late_backfill_report": partial(quality_times.late_backfill_report, namespace=namespace),
        "stacked_deliveries": partial(quality_times.stacked_deliveries, namespace=namespace),
    }
    written = replace_tables({name: partial(check, spark, data_dir) for name, check in checks.items()}, namespace)
    return row_count_frame(written, label="report")
