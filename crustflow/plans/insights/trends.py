"""How customers come back, and how demand splits up and shifts.

Order lines are reduced to a row per customer and day, or to counts per day or
hour, before anything else happens. What follows is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crustflow.functions.time import iso_weekday
from crustflow.sources.catalog import DEFAULT_NAMESPACE, replace_table
from crustflow.sources.tables import RawTables

#: One mergeable sketch of the customers of each day.
CUSTOMER_SKETCHES_TABLE = "customer_day_sketches"
#: Sketches keep up to 2^14 customers exactly; beyond that, counts are within about 1.6% in 19 of 20 cases.
SKETCH_BITS = 14
#: Days compared on each side of a possible change; whole weeks, so that weekdays even out.
CHANGE_SPAN = 28
#: Standard errors that separate a change of level from chance.
LEAST_SHIFT = 5.0


def customer_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of new customers who order again within so many days of their first ordering day.

    Customers who have not come back count only for the days that the data
    cover since their first order (the Kaplan-Meier estimate), so recent
    customers do not pull the curve down. One row per number of days on which
    somebody came back.
    """
    lines = RawTables(spark, data_dir).customer_orders.filter("customer_id is not null and order_time is not null")
    days = lines.select("customer_id", F.to_date("order_time").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    starts = (
        days.withColumn("following", following)
        .groupBy("customer_id")
        .agg(F.min("day").alias("first"), F.min("following").alias("second"), F.max("day").alias("last"))
        .groupBy("first", "second")
        .agg(F.count(F.lit(1)).alias("customers"), F.max("last").alias("last"))
    )
    known_until = F.max("last").over(Window.partitionBy())
    waits = (
        starts.withColumn("until", F.coalesce("second", known_until))
        .groupBy(F.date_diff("until", "first").alias("days"))
        .agg(
            F.sum("customers").alias("customers"),
            F.sum(F.when(F.col("second").isNotNull(), F.col("customers")).otherwise(0)).alias("returned"),
        )
    )
    at_risk = F.sum("customers").over(Window.orderBy(F.desc("days")))
    stayed_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return (
        waits.withColumn("at_risk", at_risk)
        .withColumn("share_back", 1 - stayed_away)
        .filter("returned > 0")
        .select("days", "at_risk", "returned", "share_back")
    )


def order_volume_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas ordered by pizza, weekday and hour, with every subtotal and the grand total.

    ``all_pizzas``, ``all_weekdays`` and ``all_hours`` mark what a row sums
    over, which tells a subtotal from lines whose pizza or time is unknown.
    """
    keys = {"pizza_id": "all_pizzas", "weekday": "all_weekdays", "hour_of_day": "all_hours"}
    counted = (
        RawTables(spark, data_dir)
        .customer_orders.groupBy("pizza_id", iso_weekday("order_time").alias("weekday"), F.hour("order_time").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("pizzas"))
    )
    flags = [(F.grouping(key) == 1).alias(flag) for key, flag in keys.items()]
    return counted.cube(*keys).agg(*flags, F.sum("pizzas").alias("pizzas"))


def sketch_customers(lines: DataFrame) -> DataFrame:
    """(day, customers): a mergeable sketch of the customers who ordered on each day."""
    known = lines.filter("customer_id is not null and order_time is not null")
    return known.groupBy(F.to_date("order_time").alias("day")).agg(
        F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("customers")
    )


def customers_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct customers of each range (first_day, last_day), and how many also ordered in the range before it.

    Only daily sketches are read, whatever the ranges and however they
    overlap. Ranges without any order are left out.
    """
    listed = ranges.distinct().select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = listed.join(sketches, "day").groupBy("first_day", "last_day").agg(
        F.theta_union_agg("customers", SKETCH_BITS).alias("customers")
    )
    before = F.lag("customers").over(Window.orderBy("first_day", "last_day"))
    return merged.withColumn("before", before).select(
        "first_day",
        "last_day",
        F.theta_sketch_estimate("customers").alias("customers"),
        F.theta_sketch_estimate(F.theta_intersection("customers", "before")).alias("also_in_range_before"),
    )


def distinct_customers_any_range(
    spark: SparkSession, data_dir: str, ranges: DataFrame | None = None, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Store a sketch of each day's customers, and count distinct customers over any ranges of days from them.

    Without ``ranges`` these are the calendar months with orders.
    """
    sketches = replace_table(sketch_customers(RawTables(spark, data_dir).customer_orders), CUSTOMER_SKETCHES_TABLE, namespace)
    if ranges is None:
        month = F.trunc("day", "month")
        ranges = sketches.select(month.alias("first_day"), F.last_day("day").alias("last_day"))
    return customers_in_ranges(sketches, ranges)


def volume_change_points(
    spark: SparkSession, data_dir: str, span: int = CHANGE_SPAN, least_shift: float = LEAST_SHIFT
) -> DataFrame:
    """Days from which the number of pizzas a day settles on another level.

    The ``span`` days before each day are compared with the ``span`` days from
    it on. A change is the day with the greatest difference, in standard
    errors, among its neighbours. Days closer than ``span`` to either end
    of the data are not judged.
    """
    lines = RawTables(spark, data_dir).customer_orders.filter("order_time is not null")
    counts = lines.groupBy(F.to_date("order_time").alias("day")).agg(F.count(F.lit(1)).alias("pizzas"))
    calendar = counts.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(F.explode("days").alias("day"))
    daily = calendar.join(counts, "day", "left").withColumn("pizzas", F.coalesce("pizzas", F.lit(0)))
    by_day = Window.orderBy("day")  # one row per calendar day
    before, after = by_day.rowsBetween(-span, -1), by_day.rowsBetween(0, span - 1)
    # the spread of a calm stretch is at least that of orders arriving at random
    noise = [F.greatest(F.var_samp("pizzas").over(w), F.avg("pizzas").over(w)) for w in (before, after)]
    judged = daily.select(
        "day",
        F.avg("pizzas").over(before).alias("before_per_day"),
        F.avg("pizzas").over(after).alias("after_per_day"),
        F.sqrt((noise[0] + noise[1]) / span).alias("error"),
        ((F.count("day").over(before) == span) & (F.count("day").over(after) == span)).alias("whole"),
    ).withColumn("shift", F.when(F.col("whole"), F.try_divide(F.abs(F.col("after_per_day") - F.col("before_per_day")), "error")))
    earlier = F.coalesce(F.max("shift").over(by_day.rowsBetween(1 - span, -1)), F.lit(0.0))
    later = F.coalesce(F.max("shift").over(by_day.rowsBetween(1, span - 1)), F.lit(0.0))
    peaks = judged.withColumn("peak", (F.col("shift") > earlier) & (F.col("shift") >= later))
    return peaks.filter(F.col("peak") & (F.col("shift") >= least_shift)).select(
        F.col("day").alias("change_date"), "before_per_day", "after_per_day", "shift"
    )
