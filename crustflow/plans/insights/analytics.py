"""Operational analytics over orders and deliveries.

Daily KPIs, demand grids, customer and courier summaries, cancellation
trends, per-order fact rows, delivery-time percentiles, sketches for cheap
approximate answers and least-squares fits. All are DataFrame plans over the
raw tables; per-order work is pre-aggregated before any join so that large
orders and a hot catering account shrink map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crustflow.functions.numeric import exact_ratio
from crustflow.functions.text import space_trim
from crustflow.functions.time import iso_weekday, monday_week_start, whole_minutes_between
from crustflow.operators.cleaning import explode_ids
from crustflow.operators.pairs import dealt_by, left_join_nonnull
from crustflow.operators.stats import linear_fit, top_k_counts
from crustflow.plans.cleaning.rules import (
    clean_deliveries,
    clean_order_lines_lossless,
    has_change,
    is_delivered,
)
from crustflow.plans.deliveries.metrics import order_prep_facts
from crustflow.sources.catalog import DEFAULT_NAMESPACE, replace_table
from crustflow.sources.tables import RawTables

FULFILMENT_TABLE = "order_fulfilment_facts"


def _delivery_status(ro: DataFrame) -> DataFrame:
    """(order_id, delivered): whether any of an order's delivery rows succeeded."""
    return (
        ro.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(is_delivered()).alias("delivered"))
    )


def daily_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, customers, pizzas and delivery outcomes per day of ordering.

    Lines are collapsed per (order, customer) map-side first. A window over
    each order's collapsed rows then gives the order's day and marks one row
    per order, so one aggregation per day counts orders and outcomes on the
    marked rows and distinct customers over all rows. The window's order_id
    partitioning also serves the join to delivery status, and the line table
    is scanned once.
    """
    raw = RawTables(spark, data_dir)
    lines = raw.customer_orders.filter(F.col("order_id").isNotNull())
    per_customer = lines.groupBy("order_id", "customer_id").agg(
        F.min("order_time").alias("t"), F.count("pizza_id").alias("p")
    )
    order = Window.partitionBy("order_id")
    rows = (
        dealt_by(per_customer, "order_id")
        .select(
            "order_id",
            "customer_id",
            "p",
            F.to_date(F.min("t").over(order)).alias("order_date"),
            F.col("customer_id").eqNullSafe(F.min("customer_id").over(order)).alias("first"),
        )
        .filter(F.col("order_date").isNotNull())
        .join(_delivery_status(raw.runner_orders), "order_id", "left")
    )
    first, delivered = F.col("first"), F.col("delivered")
    return rows.groupBy("order_date").agg(
        F.count_if(first).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("p").alias("pizzas"),
        F.count_if(first & delivered).alias("delivered_orders"),
        F.count_if(first & ~delivered).alias("cancelled_orders"),
        F.count_if(first & delivered.isNull()).alias("not_dispatched"),
    )


def hourly_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas ordered per (weekday 1-7 from Monday, hour 0-23) cell."""
    co = RawTables(spark, data_dir).customer_orders.filter(F.col("order_time").isNotNull())
    return co.groupBy(
        iso_weekday("order_time").alias("weekday"), F.hour("order_time").alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("order_volume"))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, pizzas, first and last order, delivered orders, changed pizzas."""
    raw = RawTables(spark, data_dir)
    lines = clean_order_lines_lossless(raw.customer_orders.filter(F.col("customer_id").isNotNull()))
    per_order = lines.groupBy("customer_id", "order_id").agg(
        F.count("pizza_id").alias("pizzas"),
        F.min("order_time").alias("first_order_time"),
        F.max("order_time").alias("last_order_time"),
        F.count_if(has_change()).alias("changed_pizzas"),
    )
    delivered = _delivery_status(raw.runner_orders).filter("delivered")
    return (
        left_join_nonnull(per_order, delivered, "order_id")
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("pizzas").alias("pizzas"),
            F.min("first_order_time").alias("first_order_time"),
            F.max("last_order_time").alias("last_order_time"),
            F.count_if(F.coalesce(F.col("delivered"), F.lit(False))).alias("delivered_orders"),
            F.sum("changed_pizzas").alias("changed_pizzas"),
        )
    )


def runner_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per courier and Monday week of pickup: deliveries, kilometres and minutes."""
    rows = clean_deliveries(RawTables(spark, data_dir).runner_orders, lossless=True).distinct()
    kept = rows.filter(F.col("runner_id").isNotNull() & F.col("cancellation").isNull())
    return kept.groupBy("runner_id", monday_week_start("pickup_time").alias("week")).agg(
        F.count("pickup_time").alias("deliveries"),
        F.sum("distance_km").cast("decimal(18,2)").alias("total_km"),
        F.sum("duration_min").cast("bigint").alias("total_minutes"),
    ).filter("deliveries > 0")  # rows without a pickup; a filter on its time would repeat the parsing


def cancellation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled orders per month of ordering and normalised reason."""
    raw = RawTables(spark, data_dir)
    cancelled = raw.runner_orders.filter(~is_delivered()).select(
        "order_id", F.lower(space_trim("cancellation")).alias("reason")
    ).distinct()
    first_time = (
        raw.customer_orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("order_time").alias("order_time"))
    )
    return (
        left_join_nonnull(cancelled, first_time, "order_id")
        .groupBy(F.date_format("order_time", "yyyy-MM").alias("month"), "reason")
        .agg(F.count_distinct("order_id").alias("cancelled_orders"))
    )


def order_fulfilment_frame(co: DataFrame, ro: DataFrame) -> DataFrame:
    """One fact row per order id seen in either table: size, changes, couriers, status, prep time."""
    lines = clean_order_lines_lossless(co.filter(F.col("order_id").isNotNull())).groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
        F.count("pizza_id").alias("pizzas"),
        F.count_if(has_change()).alias("changed_pizzas"),
    )
    rows = (
        clean_deliveries(ro.filter(F.col("order_id").isNotNull()))
        .withColumn("ok", F.col("cancellation").isNull())
        .groupBy("order_id")
        .agg(
            F.count_distinct("runner_id").alias("runners"),
            F.max("ok").alias("delivered"),
            F.min(F.when(F.col("ok"), F.col("pickup_time"))).alias("pickup_time"),
        )
    )
    status = (
        F.when(F.col("delivered"), F.lit("delivered"))
        .when(~F.col("delivered"), F.lit("cancelled"))
        .otherwise(F.lit("not_dispatched"))
    )
    return lines.join(rows, "order_id", "full_outer").select(
        "order_id",
        "customer_id",
        "order_time",
        F.coalesce("pizzas", F.lit(0)).alias("pizzas"),
        F.coalesce("changed_pizzas", F.lit(0)).alias("changed_pizzas"),
        F.coalesce("runners", F.lit(0)).alias("runners"),
        status.alias("status"),
        whole_minutes_between("order_time", "pickup_time").alias("prep_minutes"),
    )


def order_fulfilment_frame_for(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-order fact rows of a data folder, without storing them."""
    raw = RawTables(spark, data_dir)
    return order_fulfilment_frame(raw.customer_orders, raw.runner_orders)


def order_fulfilment_facts(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Write the per-order fact table (replacing any earlier one) and return it."""
    raw = RawTables(spark, data_dir)
    return replace_table(order_fulfilment_frame(raw.customer_orders, raw.runner_orders), FULFILMENT_TABLE, namespace)


def _kept_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_deliveries(RawTables(spark, data_dir).runner_orders).filter(
        F.col("runner_id").isNotNull() & F.col("cancellation").isNull() & F.col("duration_min").isNotNull()
    )


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of delivery minutes per courier.

    ``percentile_disc`` keeps a value-to-count map per group, so memory grows
    with the number of distinct durations, not with the number of deliveries.
    """
    return _kept_durations(spark, data_dir).groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_min)").cast("int").alias("p50_minutes"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY duration_min)").cast("int").alias("p90_minutes"),
        F.max("duration_min").alias("max_minutes"),
    )


def approx_duration_quantiles_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per courier (rank error 1e-4)."""
    q = F.percentile_approx("duration_min", [0.5, 0.9], 10000)
    return (
        _kept_durations(spark, data_dir)
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("q"))
        .select(
            "runner_id",
            "deliveries",
            F.col("q")[0].cast("int").alias("p50_minutes"),
            F.col("q")[1].cast("int").alias("p90_minutes"),
        )
    )


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per month (1% standard error)."""
    co = RawTables(spark, data_dir).customer_orders.filter(
        F.col("customer_id").isNotNull() & F.col("order_time").isNotNull()
    )
    return co.groupBy(F.date_format("order_time", "yyyy-MM").alias("month")).agg(
        F.approx_count_distinct("customer_id", 0.01).cast("double").alias("approx_customers")
    )


def approx_top_customers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` customers ordering the most pizzas, largest first.

    Pizzas are lines with a customer and a pizza. Counts per
    hash bucket of customers show which buckets can hold a top customer, and
    only the customers of those are counted (``top_k_counts``).
    """
    co = RawTables(spark, data_dir).customer_orders.filter(
        F.col("customer_id").isNotNull() & F.col("pizza_id").isNotNull()
    )
    return top_k_counts(co, "customer_id", k, alias="approx_pizzas")


def prep_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean preparation minutes per hour of ordering, each picked-up order once."""
    raw = RawTables(spark, data_dir)
    first_time = (
        raw.customer_orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("order_time").alias("t0"))
        .filter(F.col("t0").isNotNull())
    )
    first_pickup = (
        clean_deliveries(raw.runner_orders)
        .filter(F.col("order_id").isNotNull() & F.col("pickup_time").isNotNull())
        .groupBy("order_id")
        .agg(F.min("pickup_time").alias("t1"))
    )
    prep = first_time.join(first_pickup, "order_id").select(
        F.hour("t0").alias("hour_of_day"), whole_minutes_between("t0", "t1").alias("prep")
    )
    return prep.groupBy("hour_of_day").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_ratio(F.sum("prep"), F.count("prep")).alias("avg_prep_minutes"),
    )


def recipe_toppings_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recipe's distinct toppings by name (ordered by id) and its count of unknown ids."""
    raw = RawTables(spark, data_dir)
    recipes = raw.pizza_recipes.filter(F.col("pizza_id").isNotNull())
    items = explode_ids(recipes, "toppings", "topping_id", ["pizza_id"]).distinct()
    names = raw.pizza_toppings.filter(F.col("topping_id").isNotNull()).groupBy("topping_id").agg(
        F.min("topping_name").alias("topping_name"), F.lit(True).alias("known")
    )
    menu = raw.pizza_names.filter(F.col("pizza_id").isNotNull()).groupBy("pizza_id").agg(
        F.min("pizza_name").alias("pizza_name")
    )
    known = F.coalesce(F.col("known"), F.lit(False))
    per_pizza = (
        items.join(names, "topping_id", "left")
        .groupBy("pizza_id")
        .agg(
            F.array_sort(
                F.collect_list(F.when(known, F.struct("topping_id", "topping_name")))
            ).alias("named"),
            F.count_if(F.col("topping_id").isNotNull() & ~known).alias("unknown_ids"),
        )
    )
    pizzas = recipes.select("pizza_id").distinct()
    return (
        pizzas.join(per_pizza, "pizza_id", "left")
        .join(menu, "pizza_id", "left")
        .select(
            "pizza_id",
            "pizza_name",
            F.coalesce(F.array_join("named.topping_name", ", "), F.lit("")).alias("toppings"),
            F.coalesce("unknown_ids", F.lit(0)).alias("unknown_ids"),
        )
    )


def prep_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of preparation minutes against pizzas per order."""
    return linear_fit(order_prep_facts(spark, data_dir), "pizza_count", "order_prep_time")


def duration_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of delivery minutes against kilometres over distinct delivered rows."""
    rows = clean_deliveries(RawTables(spark, data_dir).runner_orders, lossless=True).distinct()
    points = rows.filter(F.col("cancellation").isNull())
    return linear_fit(
        points, "distance_km", "duration_min", ("slope_min_per_km", "intercept_min", "r_squared", "n")
    )


def courier_utilisation_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and minutes on the road per courier and clock hour of pickup, for shift planning.

    Delivered rows (cleaned keeping fractional kilometres) that are equal in
    every cleaned column count once, so re-exports do not inflate a courier's
    hours. One row per (courier, hour 0-23) with at least one delivery.
    """
    rows = clean_deliveries(RawTables(spark, data_dir).runner_orders, lossless=True).distinct()
    kept = rows.filter(F.col("runner_id").isNotNull() & F.col("cancellation").isNull())
    return kept.groupBy("runner_id", F.hour("pickup_time").alias("hour_of_day")).agg(
        F.count("pickup_time").alias("deliveries"),
        F.sum("duration_min").cast("bigint").alias("total_minutes"),
        exact_ratio(F.sum("duration_min"), F.count("duration_min")).alias("avg_duration_minutes"),
    ).filter("deliveries > 0")  # as in the weekly activity


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of first order, and how many of them order in each later month.

    Lines are reduced to distinct (customer, calendar month) pairs first, so a
    customer, however many lines, contributes one row per month it ordered in;
    a window over those few rows per customer gives its first month without a
    second read. months_since_first is 0 for the first month.
    """
    co = RawTables(spark, data_dir).customer_orders.filter(
        F.col("customer_id").isNotNull() & F.col("order_time").isNotNull()
    )
    months = co.select("customer_id", F.trunc(F.to_date("order_time"), "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    return (
        months.select("month", cohort.alias("cohort"))
        .groupBy(
            F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
            F.months_between("month", "cohort").cast("int").alias("months_since_first"),
        )
        .agg(F.count(F.lit(1)).alias("customers"))
    )
