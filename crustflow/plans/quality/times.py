"""Audits of order and pickup times: back-filled orders and deliveries stacked on each other.

Both compare a row with its neighbours in a long sequence. Neither sequence is
sorted in one task: it is cut into pieces, and each piece is given what it
needs to know of the pieces before and after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crustflow.functions.time import whole_minutes_between
from crustflow.plans.cleaning.rules import clean_deliveries
from crustflow.sources.catalog import DEFAULT_NAMESPACE, replace_table
from crustflow.sources.tables import RawTables

#: Order ids and times in id order, kept while neighbours are looked up.
ORDER_SEQUENCE_TABLE = "order_time_sequence"
#: One row per courier and order with its first pickup and last arrival.
COURIER_TRIPS_TABLE = "courier_trips"
#: Orders whose neighbours one window looks up together.
BLOCK = 100_000


def _placed(orders: DataFrame, namespace: str) -> DataFrame:
    """Add ``place``, the position by order_id, counted from 0 over the whole table.

    Orders are dealt out by ranges of ids and stored with their range's number;
    a position is the size of all ranges before plus the rank within the range.
    """
    ranges = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = orders.repartitionByRange(ranges, "order_id").withColumn("range", F.spark_partition_id())
    stored = replace_table(dealt, ORDER_SEQUENCE_TABLE, namespace)
    sizes = stored.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("range", F.coalesce(before, F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy("range").orderBy("order_id"))
    return stored.withColumn("rank", rank).join(starts, "range").select(
        "order_id", "order_time", (F.col("start") + F.col("rank") - 1).alias("place")
    )


def _neighbour_times(placed: DataFrame, reach: int, block: int) -> DataFrame:
    """(order_id, neighbour_time): the earlier of the latest times among the ``reach`` orders on each side.

    An order near the edge of its block is also sent to the next one, so every
    block sees the neighbours of its own orders.
    """

    def block_of(place: Column) -> Column:
        return F.floor(place / block)

    place = F.col("place")
    spread = placed.withColumn(
        "block", F.explode(F.array_distinct(F.array(*[block_of(place + d) for d in (-reach, 0, reach)])))
    )
    along = Window.partitionBy("block").orderBy("place")
    lower = F.max("order_time").over(along.rowsBetween(-reach, -1))
    higher = F.max("order_time").over(along.rowsBetween(1, reach))
    return (
        spread.withColumns({"lower": lower, "higher": higher})
        .filter((F.col("block") == block_of(place)) & F.col("lower").isNotNull() & F.col("higher").isNotNull())
        .select("order_id", "order_time", F.least("lower", "higher").alias("neighbour_time"))
    )


def late_backfill_report(
    spark: SparkSession,
    data_dir: str,
    least_minutes: int = 60,
    reach: int = 5,
    block: int = BLOCK,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Order lines whose time is much earlier than that of neighbouring order ids, with the gap in minutes.

    Neighbours are the ``reach`` nearest order ids on each side. Only orders
    whose earliest line is early enough are joined back to the lines.
    """
    lines = RawTables(spark, data_dir).customer_orders.filter(
        F.col("order_id").isNotNull() & F.col("order_time").isNotNull()
    )
    orders = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    gap = F.make_dt_interval(mins=F.lit(least_minutes))
    early = _neighbour_times(_placed(orders, namespace), reach, block).filter(
        F.col("order_time") <= F.col("neighbour_time") - gap
    )
    return (
        lines.join(early.select("order_id", "neighbour_time"), "order_id")
        .filter(F.col("order_time") <= F.col("neighbour_time") - gap)
        .select(
            "order_id",
            "customer_id",
            "pizza_id",
            "order_time",
            "neighbour_time",
            whole_minutes_between("order_time", "neighbour_time").alias("gap_minutes"),
        )
    )


def stored_trips(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """One trip per courier and delivered order, from its first pickup to its last arrival.

    Repeated and re-exported rows are one trip. The trips are stored, as their
    readers use them more than once.
    """
    end = F.col("pickup_time") + F.make_dt_interval(mins=F.col("duration_min"))
    trips = (
        clean_deliveries(RawTables(spark, data_dir).runner_orders)
        .filter(
            F.col("cancellation").isNull()
            & F.col("order_id").isNotNull()
            & F.col("runner_id").isNotNull()
            & F.col("pickup_time").isNotNull()
            & (F.col("duration_min") >= 0)
        )
        .groupBy("runner_id", "order_id")
        .agg(F.min("pickup_time").alias("start"), F.max(end).alias("end"))
    )
    return replace_table(trips, COURIER_TRIPS_TABLE, namespace)


def stacked_deliveries(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Trips picked up while the same courier still had other orders out.

    Trips are not compared in pairs. Each adds one to its courier's orders out
    when it starts and takes one away when it ends, and a running sum gives the
    number out at any time. The sum runs within a courier's day and starts from
    the total of the days before, so a courier with very many trips is split.
    """
    trips = stored_trips(spark, data_dir, namespace).withColumn("own", (F.col("end") > F.col("start")).cast("bigint"))
    changes = trips.select(
        "runner_id",
        "order_id",
        "own",
        F.inline(
            F.array(
                F.struct(F.col("start").alias("at"), F.col("own").alias("change"), F.lit(True).alias("starts")),
                F.struct(F.col("end").alias("at"), (-F.col("own")).alias("change"), F.lit(False).alias("starts")),
            )
        ),
    ).withColumn("day", F.to_date("at"))
    days = changes.groupBy("runner_id", "day").agg(F.sum("change").alias("net"))
    earlier = Window.partitionBy("runner_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("runner_id", "day", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried"))
    today = Window.partitionBy("runner_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    others = F.col("carried") + F.col("out") - F.col("own")
    return (
        changes.withColumn("out", F.sum("change").over(today))
        .filter("starts")
        .join(carried, ["runner_id", "day"])
        .select("runner_id", "order_id", F.col("at").alias("pickup_time"), others.alias("others_out"))
        .filter("others_out > 0")
    )
