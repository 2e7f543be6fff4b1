"""Courier and delivery metrics: sign-ups, pickup and preparation times, distances,
speeds and success rates.

``DeliveryMetrics`` holds the raw courier, delivery and order-line tables of
one run. Delivery rows are cleaned in the same plan (a projection next to the
scan), or read from ``cleaned`` when a job has stored them once for several
metrics. Averages that the legacy definitions take over joined pairs are
computed from pre-aggregated sides and rounded exactly from integer sums.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crustflow.functions.numeric import decimal_mean, exact_ratio, round_half_away
from crustflow.functions.time import anchored_week_start, monday_week_start, whole_minutes_between
from crustflow.operators.pairs import counted, dealt_by, pair_join
from crustflow.operators.stats import pearson
from crustflow.plans.cleaning.rules import clean_deliveries, is_delivered
from crustflow.sources.tables import RawTables

DEFAULT_ANCHOR = dt.date(2021, 1, 1)


def _sum_where(value: Column, condition: Column) -> Column:
    return F.sum(F.when(condition, value))


@dataclass
class DeliveryMetrics:
    runners: DataFrame
    runner_orders: DataFrame
    customer_orders: DataFrame
    #: Stored result of ``clean``, when a job has written it once for several metrics.
    cleaned: DataFrame | None = None
    #: Stored result of ``line_counts``, likewise.
    counted_lines: DataFrame | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> DeliveryMetrics:
        raw = RawTables(spark, data_dir)
        return cls(raw.runners, raw.runner_orders, raw.customer_orders)

    # ---- shared building blocks -------------------------------------------------

    def clean(self, lossless: bool = False) -> DataFrame:
        """Delivery rows under the default (or lossless) rules; the stored ``cleaned`` rows when given."""
        if self.cleaned is not None and not lossless:
            return self.cleaned
        return clean_deliveries(self.runner_orders, lossless)

    def _lines(self) -> DataFrame:
        return self.customer_orders.filter(F.col("order_id").isNotNull())

    def line_counts(self) -> DataFrame:
        """(order_id, customer_id, order_time, n lines, k lines with a pizza)."""
        return self._lines_by("customer_id", "order_time")

    def _lines_by(self, *columns: str) -> DataFrame:
        """(order_id, columns, n lines, k lines with a pizza)."""
        if self.counted_lines is not None:
            return self.counted_lines.groupBy("order_id", *columns).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        return counted(self._lines(), ["order_id", *columns], "n", F.count("pizza_id").alias("k"))

    def _dispatched(self) -> DataFrame:
        """Delivery rows for counting: the stored cleaned ones when given, else the raw ones."""
        return self.runner_orders if self.cleaned is None else self.cleaned

    def _first_order_time(self) -> DataFrame:
        """(order_id, order_time): the earliest order time among an order's lines."""
        return self._lines().groupBy("order_id").agg(F.min("order_time").alias("order_time"))

    # ---- metrics ------------------------------------------------------------------

    def signups_by_week(self) -> DataFrame:
        """Distinct couriers signing up per Monday-based week, the week as 'yyyy-MM-dd' text."""
        week = F.date_format(monday_week_start("registration_date"), "yyyy-MM-dd")
        return self.runners.groupBy(week.alias("week")).agg(
            F.count_distinct("runner_id").alias("signup_count")
        )

    def signups_by_anchored_week(self, anchor: dt.date | str = DEFAULT_ANCHOR) -> DataFrame:
        """Distinct couriers signing up per 7-day bucket counted from ``anchor``."""
        return (
            self.runners.filter(F.col("registration_date").isNotNull())
            .groupBy(anchored_week_start("registration_date", anchor).alias("week"))
            .agg(F.count_distinct("runner_id").alias("signup_count"))
        )

    def avg_pickup_minutes(self) -> DataFrame:
        """Mean minutes from order to pickup per courier, over (delivery row, line) pairs."""
        rows = counted(
            self.clean().filter(F.col("order_id").isNotNull()),
            ["order_id", "runner_id", "pickup_time"],
            "m",
        )
        pairs = pair_join(self._lines_by("order_time"), rows, "order_id").withColumn(
            "minutes", whole_minutes_between("order_time", "pickup_time")
        )
        known = F.col("minutes").isNotNull()
        return pairs.groupBy("runner_id").agg(
            exact_ratio(
                _sum_where(F.col("minutes") * F.col("pairs"), known),
                _sum_where(F.col("pairs"), known),
            ).alias("avg_time_to_pickup")
        )

    def order_prep_facts(self) -> DataFrame:
        """Per picked-up order: mean order-to-pickup minutes over pairs, and pizzas over pairs."""
        rows = counted(self.clean().filter(F.col("order_id").isNotNull()), ["order_id", "pickup_time"], "m")
        pairs = pair_join(self._lines_by("order_time"), rows, "order_id").withColumn(
            "minutes", whole_minutes_between("order_time", "pickup_time")
        )
        known = F.col("minutes").isNotNull()
        return pairs.groupBy("order_id").agg(
            F.try_divide(
                _sum_where(F.col("minutes") * F.col("pairs"), known).cast("double"),
                _sum_where(F.col("pairs"), known).cast("double"),
            ).alias("order_prep_time"),
            # a filter on the pickup time would move below its parsing and repeat it
            _sum_where(F.col("k") * F.col("m"), F.col("pickup_time").isNotNull()).alias("pizza_count"),
        ).filter(F.col("pizza_count").isNotNull()).select("order_prep_time", "pizza_count", "order_id")

    def avg_distance_per_customer(self) -> DataFrame:
        """Mean whole-km distance per customer over (delivery row, line) pairs."""
        rows = counted(
            self.clean().filter(F.col("order_id").isNotNull()),
            ["order_id"],
            "m",
            F.sum("distance_km").alias("km_sum"),
            F.count("distance_km").alias("km_n"),
        )
        lines = self._lines_by("customer_id").drop("k")
        joined = dealt_by(lines, "order_id").join(rows, "order_id")
        return joined.groupBy("customer_id").agg(
            exact_ratio(
                F.sum(F.col("km_sum") * F.col("n")), F.sum(F.col("km_n") * F.col("n"))
            ).alias("avg_distance")
        )

    def duration_range(self) -> DataFrame:
        """Longest minus shortest delivery duration over all rows."""
        return self.clean().agg((F.max("duration_min") - F.min("duration_min")).alias("diff"))

    @staticmethod
    def _speed(distance: Column, duration: Column) -> Column:
        """km/h rounded half away from zero; NULL for a zero or missing duration."""
        return exact_ratio(distance.cast("bigint") * F.lit(60), duration)

    def delivery_speed(self) -> DataFrame:
        """Speed in km/h of every delivered row."""
        return (
            self.clean()
            .filter(F.col("cancellation").isNull())
            .select("runner_id", "order_id", self._speed(F.col("distance_km"), F.col("duration_min")).alias("speed"))
        )

    def delivery_speed_by_customer(self) -> DataFrame:
        """Mean speed per (courier, order, customer) over delivered pairs, sorted by courier."""
        delivered = self.clean().filter(F.col("cancellation").isNull() & F.col("order_id").isNotNull())
        rows = counted(delivered, ["order_id", "runner_id", "distance_km", "duration_min"], "m")
        lines = self._lines_by("customer_id").drop("k")
        pairs = pair_join(lines, rows, "order_id")
        d, t, w = F.col("distance_km"), F.col("duration_min"), F.col("pairs")
        defined = d.isNotNull() & t.isNotNull() & (t != 0)
        # Exact when the group's pairs share one distance and duration (the usual case);
        # a mean of different speeds is formed in double precision.
        single = (F.min(F.when(defined, d)) == F.max(F.when(defined, d))) & (
            F.min(F.when(defined, t)) == F.max(F.when(defined, t))
        )
        exact = self._speed(F.min(F.when(defined, d)), F.min(F.when(defined, t)))
        mixed = round_half_away(
            F.sum(F.when(defined, d.cast("double") * 60 / t * w)) / F.sum(F.when(defined, w))
        )
        return (
            pairs.groupBy("runner_id", "order_id", "customer_id")
            .agg(F.when(single, exact).otherwise(mixed).alias("speed"))
            .orderBy(F.asc_nulls_first("runner_id"), "order_id", "customer_id")
        )

    def _runner_counts(self) -> DataFrame:
        return self._dispatched().groupBy("runner_id").agg(
            F.count("order_id").alias("total_orders_assigned"),
            F.count_if(F.col("order_id").isNotNull() & is_delivered()).alias("total_orders_delivered"),
        )

    def assigned_per_runner(self) -> DataFrame:
        """Delivery rows per courier, cancelled and repeated rows included."""
        return self._dispatched().groupBy("runner_id").agg(F.count("order_id").alias("total_orders_assigned"))

    def delivered_per_runner(self) -> DataFrame:
        """Delivered rows per courier; couriers with only cancellations are absent."""
        return (
            self._dispatched()
            .filter(F.col("order_id").isNotNull() & is_delivered())
            .groupBy("runner_id")
            .agg(F.count(F.lit(1)).alias("total_orders_delivered"))
        )

    def delivery_success_rate(self) -> DataFrame:
        """Percentage of a courier's rows that were delivered, for couriers with a delivery."""
        return (
            self._runner_counts()
            .filter(F.col("runner_id").isNotNull() & (F.col("total_orders_delivered") > 0))
            .select(
                "runner_id",
                exact_ratio(
                    F.col("total_orders_delivered") * F.lit(100), F.col("total_orders_assigned")
                ).alias("successful_delivery_perc"),
            )
        )

    def runner_scorecard(self) -> DataFrame:
        """Every registered courier's orders, deliveries, success rate and pickup minutes."""
        per_order = (
            self.clean()
            .filter(F.col("runner_id").isNotNull() & F.col("order_id").isNotNull())
            .groupBy("runner_id", "order_id")
            .agg(
                F.max(F.col("cancellation").isNull()).alias("delivered"),
                F.min(F.when(F.col("cancellation").isNull(), F.col("pickup_time"))).alias("pickup_time"),
            )
        )
        timed = dealt_by(per_order, "order_id").join(self._first_order_time(), "order_id", "left").withColumn(
            "minutes",
            F.when(F.col("delivered"), whole_minutes_between("order_time", "pickup_time")),
        )
        stats = timed.groupBy("runner_id").agg(
            F.count(F.lit(1)).alias("assigned"),
            F.count_if("delivered").alias("delivered"),
            exact_ratio(F.sum("minutes"), F.count("minutes")).alias("avg_pickup_minutes"),
        )
        registered = self.runners.filter(F.col("runner_id").isNotNull()).select("runner_id").distinct()
        return registered.join(stats, "runner_id", "left").select(
            "runner_id",
            F.coalesce("assigned", F.lit(0)).alias("assigned"),
            F.coalesce("delivered", F.lit(0)).alias("delivered"),
            exact_ratio(F.col("delivered") * F.lit(100), F.col("assigned")).alias("success_perc"),
            "avg_pickup_minutes",
        )

    def avg_trip_distance_per_customer(self) -> DataFrame:
        """Mean distance per customer with each order's distinct distance counted once."""
        distances = (
            self.clean(lossless=True)
            .filter(F.col("order_id").isNotNull())
            .select("order_id", "distance_km")
            .distinct()
        )
        orders = self._lines().select("order_id", "customer_id").distinct()
        cents = (F.col("distance_km") * 100).cast("bigint")
        return (
            orders.join(distances, "order_id", "left")
            .groupBy("customer_id")
            .agg(exact_ratio(F.sum(cents), F.count(cents) * F.lit(100)).alias("avg_distance"))
        )


# ---- statistics over the per-order preparation facts ---------------------------------


def prep_time_by_order_size_from(facts: DataFrame) -> DataFrame:
    """Mean preparation minutes per pizza count, each order once."""
    return facts.groupBy(F.col("pizza_count").alias("pizzas_in_order")).agg(
        round_half_away(decimal_mean("order_prep_time")).alias("avg_prep_minutes")
    )


def prep_moments_from(facts: DataFrame) -> DataFrame:
    """Rounded means of both sides and the rounded product of their sample deviations."""
    x, y = F.col("order_prep_time"), F.col("pizza_count")
    return facts.agg(
        round_half_away(decimal_mean(x)).alias("avg_prep_tim"),
        exact_ratio(F.sum(y), F.count(y)).alias("avg_pizzas_ordered"),
        round_half_away(F.stddev_samp(x) * F.stddev_samp(y)).alias("stdev"),
    )


def prep_size_correlation_from(facts: DataFrame) -> DataFrame:
    """Correlation from rounded moments, as the legacy definition computes it.

    r = sum((x - ax) * (y - ay)) / ((n - 1) * stdev) with ax, ay and stdev the
    rounded values of ``prep_moments_from``. The sum over complete rows expands
    to sum(xy) - ay*sum(x) - ax*sum(y) + count*ax*ay, so one aggregation pass
    yields every term.
    """
    x, y = F.col("order_prep_time"), F.col("pizza_count").cast("double")
    both = x.isNotNull() & y.isNotNull()
    sums = facts.agg(
        round_half_away(decimal_mean(x)).alias("ax"),
        exact_ratio(F.sum("pizza_count"), F.count("pizza_count")).alias("ay"),
        round_half_away(F.stddev_samp(x) * F.stddev_samp(y)).alias("stdev"),
        F.count(x).alias("n"),
        F.coalesce(_sum_where(x * y, both), F.lit(0.0)).alias("sxy"),
        F.coalesce(_sum_where(x, both), F.lit(0.0)).alias("sx"),
        F.coalesce(_sum_where(y, both), F.lit(0.0)).alias("sy"),
        F.count_if(both).alias("nc"),
    )
    ax, ay, sd, n = F.col("ax"), F.col("ay"), F.col("stdev"), F.col("n")
    centred = F.col("sxy") - ay * F.col("sx") - ax * F.col("sy") + F.col("nc") * ax * ay
    r = F.when(sd.isNotNull() & (sd != 0) & (n >= 2), centred / ((n - 1) * sd))
    return sums.select(round_half_away(r).alias("pearson_r"))


def pearson_exact_from(facts: DataFrame) -> DataFrame:
    """Correlation of preparation minutes and pizza count with no intermediate rounding."""
    return pearson(facts, "order_prep_time", "pizza_count")


# ---- jobs: (spark, data_dir) -> DataFrame ---------------------------------------------


def signups_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct couriers signing up per Monday-based week, the week as 'yyyy-MM-dd' text."""
    return DeliveryMetrics.from_dir(spark, data_dir).signups_by_week()


def signups_by_anchored_week(spark: SparkSession, data_dir: str, anchor: dt.date | str = DEFAULT_ANCHOR) -> DataFrame:
    """Distinct couriers signing up per 7-day bucket counted from ``anchor``."""
    return DeliveryMetrics.from_dir(spark, data_dir).signups_by_anchored_week(anchor)


def avg_pickup_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes from order to pickup per courier, over (delivery row, line) pairs."""
    return DeliveryMetrics.from_dir(spark, data_dir).avg_pickup_minutes()


def order_prep_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per picked-up order: mean order-to-pickup minutes over pairs, and pizzas over pairs."""
    return DeliveryMetrics.from_dir(spark, data_dir).order_prep_facts()


def prep_time_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean preparation minutes per pizza count, each order once."""
    return prep_time_by_order_size_from(order_prep_facts(spark, data_dir))


def prep_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded means of both sides and the rounded product of their sample deviations."""
    return prep_moments_from(order_prep_facts(spark, data_dir))


def prep_size_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation from rounded moments, as the legacy definition computes it."""
    return prep_size_correlation_from(order_prep_facts(spark, data_dir))


def pearson_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of preparation minutes and pizza count with no intermediate rounding."""
    return pearson_exact_from(order_prep_facts(spark, data_dir))


def avg_distance_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole-km distance per customer over (delivery row, line) pairs."""
    return DeliveryMetrics.from_dir(spark, data_dir).avg_distance_per_customer()


def duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest minus shortest delivery duration over all rows."""
    return DeliveryMetrics.from_dir(spark, data_dir).duration_range()


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed in km/h of every delivered row."""
    return DeliveryMetrics.from_dir(spark, data_dir).delivery_speed()


def delivery_speed_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed per (courier, order, customer) over delivered pairs, sorted by courier."""
    return DeliveryMetrics.from_dir(spark, data_dir).delivery_speed_by_customer()


def assigned_per_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery rows per courier, cancelled and repeated rows included."""
    return DeliveryMetrics.from_dir(spark, data_dir).assigned_per_runner()


def delivered_per_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows per courier; couriers with only cancellations are absent."""
    return DeliveryMetrics.from_dir(spark, data_dir).delivered_per_runner()


def delivery_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of a courier's rows that were delivered, for couriers with a delivery."""
    return DeliveryMetrics.from_dir(spark, data_dir).delivery_success_rate()


def runner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered courier's orders, deliveries, success rate and pickup minutes."""
    return DeliveryMetrics.from_dir(spark, data_dir).runner_scorecard()


def avg_trip_distance_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance per customer with each order's distinct distance counted once."""
    return DeliveryMetrics.from_dir(spark, data_dir).avg_trip_distance_per_customer()
