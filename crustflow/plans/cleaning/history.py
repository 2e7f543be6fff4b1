"""History of delivery states: every cleaned row with the exports from which to which it was known.

States that the latest export holds are open; they are compared with each new
export in one aggregation. States that it lacks are closed and moved to a
folder of the export that closed them, so an update never reads or rewrites
what was closed before.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crustflow.plans.cleaning.rules import clean_deliveries
from crustflow.sources.catalog import DEFAULT_NAMESPACE, publish_new_version, qualified, replace_table, table_location

OPEN_TABLE, CLOSED_STATES = "delivery_states_open", "delivery_states_closed"
STATE = "order_id bigint, runner_id bigint, pickup_time timestamp_ntz, distance_km decimal(9,2), duration_min int, cancellation string"


def start_history(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> None:
    """Begin without any state, replacing an earlier history."""
    replace_table(spark.createDataFrame([], f"{STATE}, valid_from int"), OPEN_TABLE, namespace)
    nothing = spark.createDataFrame([], f"{STATE}, valid_from int, valid_to int")
    nothing.write.mode("overwrite").partitionBy("valid_to").parquet(table_location(spark, CLOSED_STATES, namespace))


def record_export(export: DataFrame, number: int, namespace: str = DEFAULT_NAMESPACE) -> None:
    """Bring the history up to date with raw delivery export ``number``; numbers must ascend.

    Equal states count once, and NULL equals NULL. Closed states are written
    first. If the run stops before the open ones are published, a second run
    closes the same states again in place; taking the latest export twice
    changes nothing. The comparison is kept on the executors' disks for both writes.
    """
    spark = export.sparkSession
    states = clean_deliveries(export, lossless=True)
    none = F.lit(None).cast("int")
    known = spark.table(qualified(namespace, OPEN_TABLE)).withColumn("present", F.lit(False))
    both = known.unionByName(states.withColumns({"valid_from": none, "present": F.lit(True)}))
    compared = both.groupBy(*states.columns).agg(F.max("valid_from").alias("valid_from"), F.max("present").alias("present"))
    compared.persist(StorageLevel.DISK_ONLY)
    try:
        gone = compared.filter("not present").drop("present").withColumn("valid_to", F.lit(number))
        closed = gone.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("valid_to")
        closed.parquet(table_location(spark, CLOSED_STATES, namespace))
        here = compared.filter("present").withColumn("valid_from", F.coalesce("valid_from", F.lit(number))).drop("present")
        publish_new_version(here, OPEN_TABLE, namespace)
    finally:
        compared.unpersist()


def delivery_states(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """All states with ``valid_from`` and ``valid_to``, the first export without them, NULL while open."""
    still_open = spark.table(qualified(namespace, OPEN_TABLE)).withColumn("valid_to", F.lit(None).cast("int"))
    closed = spark.read.schema(f"{STATE}, valid_from int, valid_to int")
    return still_open.unionByName(closed.parquet(table_location(spark, CLOSED_STATES, namespace)))


def known_at(history: DataFrame, number: int) -> DataFrame:
    """The distinct delivery states of export ``number``."""
    held = (F.col("valid_from") <= number) & (F.col("valid_to").isNull() | (F.col("valid_to") > number))
    return history.filter(held).drop("valid_from", "valid_to")
