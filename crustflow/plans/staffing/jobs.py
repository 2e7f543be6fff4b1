"""Figures for planning staff: active customers, demand of the coming week, courier shifts and speed trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crustflow.functions.time import iso_weekday
from crustflow.plans.cleaning.rules import clean_deliveries
from crustflow.plans.quality.times import stored_trips
from crustflow.sources.catalog import DEFAULT_NAMESPACE, replace_table
from crustflow.sources.tables import RawTables

#: Speed and time of every delivery, by courier.
COURIER_SPEEDS_TABLE = "courier_speeds"
#: Hours without a delivery that end a courier's shift.
IDLE_HOURS = 3
#: Shares of the newest count that the forecast tries, in steps of one twentieth.
WEIGHTS = [step / 20 for step in range(1, 20)]


def active_customers_by_day(spark: SparkSession, data_dir: str, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct customers who ordered in the last 1, 7 and 28 days, for every calendar day.

    A customer is active from an ordering day until the next one, or until the
    span is over. So each ordering day adds one customer and takes one away
    later, and running sums over the days give exact distinct counts without
    comparing days with each other.
    """
    lines = RawTables(spark, data_dir).customer_orders.filter("customer_id is not null and order_time is not null")
    days = lines.select("customer_id", F.to_date("order_time").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))

    def change(at: Column, value: int, of: tuple[int, ...]) -> Column:
        return F.struct(at.alias("order_date"), *[F.lit(value if s in of else 0).alias(f"change_{s}") for s in spans])

    leaves = [change(F.least(F.date_add("day", span), F.col("following")), -1, (span,)) for span in spans]
    changes = (
        days.withColumn("following", following)
        .select(F.inline(F.array(change(F.col("day"), 1, spans), *leaves)))
        .groupBy("order_date")
        .agg(*[F.sum(f"change_{s}").alias(f"change_{s}") for s in spans], F.max(f"change_{max(spans)}").alias("arrives"))
    )
    by_date = Window.orderBy("order_date")  # one row per calendar day at most
    last = F.max(F.when(F.col("arrives") > 0, F.col("order_date"))).over(Window.partitionBy())
    until = F.least(F.date_sub(F.lead("order_date").over(by_date), 1), last)
    active = [F.sum(f"change_{s}").over(by_date).alias(f"active_{s}d") for s in spans]
    # the counts hold until the next change, which fills the days without any
    return (
        changes.select("order_date", until.alias("until"), last.alias("last"), *active)
        .filter("order_date <= last")
        .select(F.explode(F.sequence("order_date", "until")).alias("order_date"), *[f"active_{s}d" for s in spans])
    )


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas expected in each hour of the seven days after the last order, with the usual miss.

    Each weekday and hour has a level that moves towards every new count by a
    common weight, the one that would have missed least so far. Lines are
    counted per hour first; what follows has one row per calendar hour at most.
    """
    lines = RawTables(spark, data_dir).customer_orders.filter("order_time is not null")
    counts = lines.groupBy(F.to_date("order_time").alias("day"), F.hour("order_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("pizzas")
    )
    span = counts.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("last is not null")
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day")).select("day", hours)
    series = (
        calendar.join(counts, ["day", "hour"], "left")
        .groupBy(iso_weekday("day").alias("weekday"), "hour")
        .agg(F.array_sort(F.collect_list(F.struct("day", F.coalesce("pizzas", F.lit(0)).alias("pizzas")))).alias("days"))
    )
    weight, start = F.col("weight"), F.struct(F.lit(None).cast("double").alias("level"), F.lit(0.0).alias("missed"))

    def follow(state: Column, day: Column) -> Column:
        pizzas = day["pizzas"].cast("double")
        miss = pizzas - state["level"]
        return F.struct(
            F.coalesce(weight * pizzas + (1 - weight) * state["level"], pizzas).alias("level"),
            (state["missed"] + F.coalesce(miss * miss, F.lit(0.0))).alias("missed"),
        )

    tried = series.withColumn("weight", F.explode(F.array(*map(F.lit, WEIGHTS)))).select(
        "weekday", "hour", "weight", (F.size("days") - 1).alias("misses"), F.aggregate("days", start, follow).alias("end")
    )
    best = tried.groupBy("weight").agg(F.sum("end.missed").alias("missed")).agg(F.min_by("weight", F.struct("missed", "weight")))
    levels = tried.filter(F.col("weight") == best.scalar())
    coming = span.select(F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", 7))).alias("day")).select("day", hours)
    return coming.withColumn("weekday", iso_weekday("day")).join(levels, ["weekday", "hour"], "left").select(
        (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))).alias("hour_start"),
        F.col("end.level").alias("expected_pizzas"),
        F.sqrt(F.try_divide("end.missed", "misses")).alias("typical_miss"),
    )


def courier_shifts(
    spark: SparkSession, data_dir: str, idle_hours: int = IDLE_HOURS, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Working periods of each courier, with deliveries and minutes on the road.

    A trip begins a shift if it starts ``idle_hours`` after all earlier ones
    ended. The latest end so far and the start of the running shift are looked
    up within a courier's day and carried over from the days before, so a
    courier with very many trips is split.
    """
    trips = stored_trips(spark, data_dir, namespace).groupBy("runner_id", "start").agg(
        F.max("end").alias("end"), F.count(F.lit(1)).alias("trips")
    ).withColumn("day", F.to_date("start"))
    today = Window.partitionBy("runner_id", "day").orderBy("start")
    earlier_days = Window.partitionBy("runner_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def carried(rows: DataFrame, value: str) -> DataFrame:
        """``rows`` with ``carried``, the greatest ``value`` on the days before."""
        days = rows.groupBy("runner_id", "day").agg(F.max(value).alias("greatest"))
        return rows.join(days.select("runner_id", "day", F.max("greatest").over(earlier_days).alias("carried")), ["runner_id", "day"])

    latest = F.greatest("carried", F.max("end").over(today.rowsBetween(Window.unboundedPreceding, -1)))
    begins = F.col("latest").isNull() | (F.col("start") >= F.col("latest") + F.make_dt_interval(hours=F.lit(idle_hours)))
    known = carried(trips, "end").withColumn("latest", latest).drop("carried")
    marked = known.withColumn("begun", F.when(begins, F.col("start")))
    alone_from = F.greatest("start", "latest")
    return (
        carried(marked, "begun")
        .withColumn("shift_start", F.greatest("carried", F.max("begun").over(today)))
        .groupBy("runner_id", "shift_start")
        .agg(
            F.max("end").alias("shift_end"),
            F.sum("trips").alias("deliveries"),
            F.sum(F.when(F.col("end") > alone_from, F.col("end") - alone_from).otherwise(F.make_dt_interval())).alias("road"),
        )
        .select("runner_id", "shift_start", "shift_end", "deliveries", F.col("road").cast("interval minute").cast("bigint").alias("road_minutes"))
    )


def speed_trend_per_runner(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Average speed of each courier, its change in km/h per day and the standard error of the change.

    The error is summed from each delivery's distance to the line, as the
    difference of large sums would lose the small errors of a good fit. The
    speeds are stored, as the line is fitted before the distances are summed.
    """
    x, y = F.col("day"), F.col("speed")
    since = F.col("pickup_time") - F.lit("2020-01-01 00:00:00").cast("timestamp_ntz")
    kept = (
        clean_deliveries(RawTables(spark, data_dir).runner_orders)
        .distinct()
        .filter("cancellation is null and runner_id is not null and pickup_time is not null")
        .filter("distance_km is not null and duration_min > 0")
        .select(
            "runner_id",
            (since.cast("interval second").cast("bigint") / 86400.0).alias("day"),
            (F.col("distance_km") * 60 / F.col("duration_min")).alias("speed"),
        )
    )
    kept = replace_table(kept, COURIER_SPEEDS_TABLE, namespace)
    lines = kept.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg(y).alias("avg_speed"),
        F.avg(x).alias("avg_day"),
        F.when(F.min(x) < F.max(x), F.regr_slope(y, x)).alias("kmh_per_day"),
    )
    off = y - F.col("avg_speed") - F.col("kmh_per_day") * (x - F.col("avg_day"))
    errors = kept.join(lines, "runner_id").groupBy("runner_id", "deliveries", "avg_speed", "kmh_per_day").agg(
        F.sum(off * off).alias("missed"), F.sum((x - F.col("avg_day")) * (x - F.col("avg_day"))).alias("spread")
    )
    free = F.when(F.col("deliveries") > 2, F.col("deliveries") - 2)
    return errors.select(
        "runner_id", "deliveries", "avg_speed", "kmh_per_day", F.sqrt(F.try_divide("missed", free * F.col("spread"))).alias("std_error")
    )
