"""Order metrics: volumes, product mix, order sizes and customisation counts.

``OrderMetrics`` holds the raw order lines, delivery rows and menu of one
run and exposes each metric as a method returning a lazy DataFrame. The
module-level functions are the jobs: they read a data folder and return one
metric.

Metrics that pair delivery rows with order lines of the same order count
every pair, as an inner join of the raw rows would. They never build the
pairs: each side is collapsed per order first (see ``operators.pairs``), so a
join shuffles at most one row per order and attribute combination, and an
order exported twice counts its lines twice exactly as the join would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crustflow.functions.time import weekday_name
from crustflow.operators.pairs import counted, dealt_by, left_join_nonnull, pair_join, pair_total
from crustflow.plans.cleaning.rules import (
    clean_order_lines,
    clean_order_lines_lossless,
    has_change,
    is_delivered,
)
from crustflow.sources.tables import RawTables


def _lines_with(column: str) -> Column:
    """Number of order lines whose ``column`` is present."""
    return F.coalesce(F.sum(F.when(F.col(column).isNotNull(), F.col("lines"))), F.lit(0))


@dataclass
class OrderMetrics:
    customer_orders: DataFrame
    runner_orders: DataFrame
    pizza_names: DataFrame
    #: Stored result of ``delivery_counts``, when a job has written it once for several metrics.
    counted_deliveries: DataFrame | None = None
    #: Stored result of ``line_facts``, likewise.
    facts: DataFrame | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> OrderMetrics:
        raw = RawTables(spark, data_dir)
        return cls(raw.customer_orders, raw.runner_orders, raw.pizza_names)

    # ---- shared building blocks -------------------------------------------------

    def _lines(self) -> DataFrame:
        """Order lines that can join a delivery row (non-null order id)."""
        return self.customer_orders.filter(F.col("order_id").isNotNull())

    def delivery_counts(self) -> DataFrame:
        """(order_id, dispatched, delivered): delivery rows of each order, and those not cancelled."""
        return counted(self.runner_orders, ["order_id"], "dispatched", F.count_if(is_delivered()).alias("delivered"))

    def line_facts(self) -> DataFrame:
        """Order lines counted by order, customer, time and pizza, with the order's delivery rows.

        Every metric that pairs lines with delivery rows is a plain sum over these rows.
        """
        lines = (
            self._counted_lines()
            .groupBy("order_id", "customer_id", "order_time", "pizza_id")
            .agg(F.sum("lines").alias("lines"), F.sum("changed").alias("changed"))
        )
        counts = self.delivery_counts() if self.counted_deliveries is None else self.counted_deliveries
        return left_join_nonnull(lines, counts.filter(F.col("order_id").isNotNull()), "order_id")

    def _counted_lines(self) -> DataFrame:
        """Rows that stand for ``lines`` equal order lines, ``changed`` of which carry a change."""
        if self.facts is not None:
            return self.facts
        return clean_order_lines(self.customer_orders).select(
            "order_id",
            "customer_id",
            "order_time",
            "pizza_id",
            F.lit(1).cast("bigint").alias("lines"),
            has_change().cast("bigint").alias("changed"),
        )

    def _delivery_rows_per_order(self, kind: str) -> DataFrame:
        """(order_id, m): delivery rows of each order that has any; ``kind`` is ``dispatched`` or ``delivered``."""
        return counted(self._delivery_rows(kind), ["order_id"], "m")

    def _delivery_rows(self, kind: str) -> DataFrame:
        known = F.col("order_id").isNotNull()
        return self.runner_orders.filter(known & is_delivered() if kind == "delivered" else known)

    def _pairs(self, kind: str, amount: Column, *by: str) -> DataFrame:
        """Sum of ``amount`` over all pairs of a line and a delivery row of its order, per ``by``."""
        lines = self._counted_lines().filter(F.col("order_id").isNotNull())
        if self.facts is not None:
            pairs = lines.filter(F.col(kind) > 0).withColumn("pairs", amount * F.col(kind))
        elif not by:
            return pair_total(lines, self._delivery_rows(kind), "order_id", amount)
        else:
            per_order = lines.groupBy("order_id", *by).agg(F.sum(amount).alias("n"))
            pairs = pair_join(per_order, self._delivery_rows_per_order(kind), "order_id")
        return pairs.groupBy(*by).agg(F.sum("pairs").alias("pairs"))

    def _delivered_orders(self) -> DataFrame:
        """Distinct order ids with at least one delivered row."""
        return dealt_by(self._delivery_rows_per_order("delivered").select("order_id"), "order_id")

    def _menu(self) -> DataFrame:
        return self.pizza_names.select("pizza_id", "pizza_name")

    # ---- metrics ------------------------------------------------------------------

    def pizzas_ordered(self) -> DataFrame:
        """Every ordered pizza, cancelled and undispatched orders included."""
        return self._counted_lines().agg(_lines_with("pizza_id").alias("total_pizzas_ordered"))

    def orders_per_customer(self) -> DataFrame:
        """Orders per customer counted as distinct order times."""
        return self._counted_lines().groupBy("customer_id").agg(
            F.count_distinct("order_time").alias("unique_orders")
        )

    def orders_delivered(self) -> DataFrame:
        """Delivery rows that were not cancelled, over all couriers."""
        if self.counted_deliveries is not None:
            return self.counted_deliveries.agg(F.coalesce(F.sum("delivered"), F.lit(0)).alias("orders_delivered"))
        return self.runner_orders.agg(F.count_if(is_delivered()).alias("orders_delivered"))

    def delivered_by_pizza(self) -> DataFrame:
        """Delivered pizzas per menu name (pairs of delivered rows and lines)."""
        return (
            self._pairs("delivered", F.col("lines"), "pizza_id")
            .join(self._menu(), "pizza_id")
            .groupBy("pizza_name")
            .agg(F.sum("pairs").alias("num_pizzas_delivered"))
        )

    def pizza_mix_per_customer(self) -> DataFrame:
        """Pizzas of each menu name per customer over dispatched orders, cancellations included."""
        return (
            self._pairs("dispatched", F.col("lines"), "customer_id", "pizza_id")
            .join(self._menu(), "pizza_id")
            .groupBy("customer_id", "pizza_name")
            .agg(F.sum("pairs").alias("pizzas_ordered"))
        )

    def order_sizes(self) -> DataFrame:
        """Pizzas per order time, largest first; simultaneous orders merge."""
        return (
            self._counted_lines()
            .groupBy("order_time")
            .agg(_lines_with("pizza_id").alias("pizzas_ordered"))
            .orderBy(F.desc("pizzas_ordered"), "order_time")
        )

    def delivered_order_sizes(self) -> DataFrame:
        """Delivered pizzas per order time, largest first."""
        pizzas = F.when(F.col("pizza_id").isNotNull(), F.col("lines")).otherwise(0)
        return (
            self._pairs("delivered", pizzas, "order_time")
            .withColumnRenamed("pairs", "pizzas_ordered_successfully")
            .orderBy(F.desc("pizzas_ordered_successfully"), "order_time")
        )

    def lines_per_customer(self) -> DataFrame:
        """Pizza lines per customer (named total_orders, although it counts pizzas)."""
        return self._counted_lines().groupBy("customer_id").agg(_lines_with("order_id").alias("total_orders"))

    def changed_per_customer(self) -> DataFrame:
        """Delivered pizzas carrying a change per customer, with the legacy modifier cleaning."""
        return self._pairs("delivered", F.col("changed"), "customer_id").withColumnRenamed("pairs", "changes_count")

    def change_split_per_customer(self) -> DataFrame:
        """Changed delivered pizzas and, by the legacy definition, all other lines as unchanged.

        One pass over the lines: each (order, customer) carries its line count
        and changed-line count, a left join adds the order's delivered rows, and
        one aggregation per customer yields both figures.
        """
        lines = self._counted_lines().filter(F.col("order_id").isNotNull())
        if self.facts is None:
            lines = lines.groupBy("order_id", "customer_id").agg(
                F.sum("lines").alias("lines"), F.sum("changed").alias("changed")
            )
            delivered = self._delivery_rows_per_order("delivered").withColumnRenamed("m", "delivered")
            lines = dealt_by(lines, "order_id").join(delivered, "order_id", "left")
        rows = F.coalesce(F.col("delivered"), F.lit(0))
        per_customer = lines.groupBy("customer_id").agg(
            F.sum(F.col("changed") * rows).alias("changes_count"),
            F.sum("lines").alias("total_orders"),
            F.max(rows > 0).alias("has_pairs"),
        )
        return per_customer.filter(F.col("customer_id").isNotNull() & F.col("has_pairs")).select(
            "customer_id",
            "changes_count",
            (F.col("total_orders") - F.col("changes_count")).alias("not_changed_count"),
        )

    def delivered_with_changes(self) -> DataFrame:
        """Delivered pizzas with exclusions or extras (pairs counted)."""
        return self._pairs("delivered", F.col("changed")).select(
            F.coalesce("pairs", F.lit(0)).cast("bigint").alias("excl_and_extras")
        )

    def volume_by_hour(self) -> DataFrame:
        """Lines per hour of the day, hours ascending with the NULL hour first."""
        return (
            self._counted_lines()
            .groupBy(F.hour("order_time").alias("hour_of_day"))
            .agg(_lines_with("order_id").alias("order_volume"))
            .orderBy(F.asc_nulls_first("hour_of_day"))
        )

    def volume_by_weekday(self) -> DataFrame:
        """Lines per weekday name, names sorted alphabetically with NULL first."""
        return (
            self._counted_lines()
            .groupBy(weekday_name("order_time").alias("day_of_week"))
            .agg(_lines_with("order_id").alias("order_volume"))
            .orderBy(F.asc_nulls_first("day_of_week"))
        )

    # ---- corrected questions --------------------------------------------------------

    def largest_delivered_order(self) -> DataFrame:
        """The delivered order with the most pizzas, by order id; the smallest id wins a tie."""
        sizes = self._lines().groupBy("order_id").agg(F.count("pizza_id").alias("pizzas"))
        delivered = sizes.join(self._delivered_orders(), "order_id", "left_semi")
        return delivered.orderBy(F.desc("pizzas"), F.asc("order_id")).limit(1)

    def delivered_change_split(self) -> DataFrame:
        """Per customer, delivered lines with and without a change, each line once."""
        lines = clean_order_lines_lossless(self._lines())
        per_order = lines.groupBy("order_id", "customer_id").agg(
            F.count_if(has_change()).alias("changed"),
            F.count_if(~has_change()).alias("unchanged"),
        )
        delivered = per_order.join(self._delivered_orders(), "order_id", "left_semi")
        return delivered.groupBy("customer_id").agg(
            F.sum("changed").alias("changes_count"),
            F.sum("unchanged").alias("not_changed_count"),
        )

    def delivered_with_both_changes(self) -> DataFrame:
        """Delivered lines carrying both exclusions and extras, each line once."""
        both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
        per_order = clean_order_lines_lossless(self._lines()).groupBy("order_id").agg(
            F.count_if(both).alias("both")
        )
        delivered = per_order.join(self._delivered_orders(), "order_id", "left_semi")
        return delivered.agg(F.coalesce(F.sum("both"), F.lit(0)).cast("bigint").alias("excl_and_extras"))


# ---- jobs: (spark, data_dir) -> DataFrame ---------------------------------------------


def pizzas_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pizza, cancelled and undispatched orders included."""
    return OrderMetrics.from_dir(spark, data_dir).pizzas_ordered()


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer counted as distinct order times."""
    return OrderMetrics.from_dir(spark, data_dir).orders_per_customer()


def orders_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery rows that were not cancelled, over all couriers."""
    return OrderMetrics.from_dir(spark, data_dir).orders_delivered()


def delivered_by_pizza(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered pizzas per menu name (pairs of delivered rows and lines)."""
    return OrderMetrics.from_dir(spark, data_dir).delivered_by_pizza()


def pizza_mix_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas of each menu name per customer over dispatched orders, cancellations included."""
    return OrderMetrics.from_dir(spark, data_dir).pizza_mix_per_customer()


def order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas per order time, largest first; simultaneous orders merge."""
    return OrderMetrics.from_dir(spark, data_dir).order_sizes()


def delivered_order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered pizzas per order time, largest first."""
    return OrderMetrics.from_dir(spark, data_dir).delivered_order_sizes()


def lines_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizza lines per customer (named total_orders, although it counts pizzas)."""
    return OrderMetrics.from_dir(spark, data_dir).lines_per_customer()


def changed_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered pizzas carrying a change per customer, with the legacy modifier cleaning."""
    return OrderMetrics.from_dir(spark, data_dir).changed_per_customer()


def change_split_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed delivered pizzas and, by the legacy definition, all other lines as unchanged."""
    return OrderMetrics.from_dir(spark, data_dir).change_split_per_customer()


def delivered_with_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered pizzas with exclusions or extras (pairs counted)."""
    return OrderMetrics.from_dir(spark, data_dir).delivered_with_changes()


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per hour of the day, hours ascending with the NULL hour first."""
    return OrderMetrics.from_dir(spark, data_dir).volume_by_hour()


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per weekday name, names sorted alphabetically with NULL first."""
    return OrderMetrics.from_dir(spark, data_dir).volume_by_weekday()


def largest_delivered_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered order with the most pizzas, by order id; the smallest id wins a tie."""
    return OrderMetrics.from_dir(spark, data_dir).largest_delivered_order()


def delivered_change_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, delivered lines with and without a change, each line once."""
    return OrderMetrics.from_dir(spark, data_dir).delivered_change_split()


def delivered_with_both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines carrying both exclusions and extras, each line once."""
    return OrderMetrics.from_dir(spark, data_dir).delivered_with_both_changes()


# The legacy order questions, in their usual order; the report job writes each.
ORDER_METRIC_NAMES = (
    "pizzas_ordered",
    "orders_per_customer",
    "orders_delivered",
    "delivered_by_pizza",
    "pizza_mix_per_customer",
    "order_sizes",
    "delivered_order_sizes",
    "lines_per_customer",
    "changed_per_customer",
    "change_split_per_customer",
    "delivered_with_changes",
    "volume_by_hour",
    "volume_by_weekday",
)
