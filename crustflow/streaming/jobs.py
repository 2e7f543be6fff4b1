"""Structured Streaming jobs over landing folders of order lines and delivery rows.

Each job has two layers:

* a ``start_*`` function that starts the streaming query over a source
  folder, writing to a sink folder with a checkpoint folder, and returns the
  ``StreamingQuery``;
* a job of ``(spark, data_dir)`` that runs the stream over the raw table file
  of a data folder until all present input is processed (``availableNow``)
  and returns the sink's final contents.

Progress lives in the checkpoint, and sinks are written per micro-batch with
replace semantics (see ``sinks``), so a query stopped at any point and
restarted neither drops nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crustflow.plans.cleaning.rules import clean_deliveries, is_delivered, quarantined_deliveries
from crustflow.sources.catalog import DEFAULT_NAMESPACE
from crustflow.sources.schemas import CLEAN_RUNNER_ORDERS_SCHEMA, RAW_SCHEMAS
from crustflow.sources.tables import check_files, table_path
from crustflow.streaming.sinks import (
    read_batches,
    read_totals,
    stream_locations,
    write_batch,
    write_totals,
)


#: Files that one micro-batch takes if the caller sets no other number, so that a backlog is worked off in steps.
FILES_PER_BATCH = 200


def table_source(data_dir: str, table: str) -> str:
    """A stream source for one raw table of a data folder, stored as a single file or as a folder of part files.

    A stream does not accept the path of a single file. A pattern that only
    the table's own name matches stands for either.
    """
    path = table_path(data_dir, table)
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream new Parquet files of a raw table from ``source_dir`` with the declared schema."""
    schema = RAW_SCHEMAS[table]
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_BATCH))
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "30 seconds")


# ---- order-line ingestion --------------------------------------------------------


def start_ingest_order_lines(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    file_glob: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every arriving order line unchanged to the lines table at ``target``."""
    lines = read_stream(spark, source_dir, "customer_orders", file_glob, max_files_per_trigger)
    lines = lines.withColumn("_file", F.col("_metadata.file_path"))

    def append(batch: DataFrame, batch_id: int) -> None:
        # the trigger bounds the number of files; their names are all that the driver takes
        files = [path for (path,) in batch.select("_file").distinct().collect()]
        check_files(batch.sparkSession, files, "customer_orders", extra_allowed=False)
        write_batch(batch.drop("_file"), target, batch_id)

    writer = lines.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def read_ingested_lines(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, RAW_SCHEMAS["customer_orders"]).drop("batch_id")


def stream_ingest_order_lines(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Ingest the order-line file of a data folder as a stream; return the lines table."""
    checkpoint, root = stream_locations(spark, "ingest_order_lines", data_dir, namespace)
    query = start_ingest_order_lines(spark, table_source(data_dir, "customer_orders"), f"{root}/lines", checkpoint)
    query.awaitTermination()
    return read_ingested_lines(spark, f"{root}/lines")


# ---- delivery-row cleaning -------------------------------------------------------

QUARANTINE_SCHEMA = T.StructType(
    list(RAW_SCHEMAS["runner_orders"].fields)
    + [T.StructField("unreadable_columns", T.ArrayType(T.StringType()))]
)


def start_clean_runner_orders(
    spark: SparkSession,
    source_dir: str,
    clean_target: str,
    quarantine_target: str,
    checkpoint: str,
    file_glob: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clean arriving delivery rows, appending clean rows and quarantining unreadable ones."""
    rows = read_stream(spark, source_dir, "runner_orders", file_glob, max_files_per_trigger)

    def clean_batch(batch: DataFrame, batch_id: int) -> None:
        # Both sinks read the same micro-batch, whose size the trigger bounds.
        batch.persist()
        try:
            write_batch(quarantined_deliveries(batch), quarantine_target, batch_id)
            write_batch(clean_deliveries(batch), clean_target, batch_id)
        finally:
            batch.unpersist()

    writer = rows.writeStream.foreachBatch(clean_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def stream_clean_runner_orders(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Clean the delivery file of a data folder as a stream; return the clean rows."""
    checkpoint, root = stream_locations(spark, "clean_runner_orders", data_dir, namespace)
    query = start_clean_runner_orders(
        spark, table_source(data_dir, "runner_orders"), f"{root}/clean", f"{root}/quarantine", checkpoint
    )
    query.awaitTermination()
    return read_batches(spark, f"{root}/clean", CLEAN_RUNNER_ORDERS_SCHEMA).drop("batch_id")


# ---- running aggregates ------------------------------------------------------------

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("order_volume", T.LongType()),
    ]
)

RUNNER_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("runner_id", T.LongType()),
        T.StructField("total_orders_assigned", T.LongType()),
        T.StructField("total_orders_delivered", T.LongType()),
    ]
)


def start_hourly_volume(
    spark: SparkSession,
    source_dir: str,
    changes_target: str,
    checkpoint: str,
    file_glob: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep pizza counts per clock hour of ordering, updating old hours when late lines arrive.

    No watermark is set: a back-filled line days late still lands in its own
    hour. The state holds one counter per hour that has seen a line.
    """
    lines = read_stream(spark, source_dir, "customer_orders", file_glob, max_files_per_trigger)
    counts = (
        lines.filter(F.col("order_time").isNotNull())
        .groupBy(F.window("order_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("order_volume"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "order_volume",
        )
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_totals(batch, changes_target, batch_id, ["window_start"]))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def read_hourly_volume(spark: SparkSession, changes_target: str) -> DataFrame:
    return read_totals(spark, changes_target, HOURLY_SCHEMA, ["window_start"])


def stream_hourly_volume(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Hourly pizza counts maintained from the order-line stream of a data folder."""
    checkpoint, root = stream_locations(spark, "hourly_volume", data_dir, namespace)
    query = start_hourly_volume(spark, table_source(data_dir, "customer_orders"), f"{root}/changes", checkpoint)
    query.awaitTermination()
    return read_hourly_volume(spark, f"{root}/changes")


def start_runner_success_counts(
    spark: SparkSession,
    source_dir: str,
    changes_target: str,
    checkpoint: str,
    file_glob: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep running assigned and delivered row counts per courier."""
    rows = read_stream(spark, source_dir, "runner_orders", file_glob, max_files_per_trigger)
    counts = rows.groupBy("runner_id").agg(
        F.count("order_id").alias("total_orders_assigned"),
        F.count_if(F.col("order_id").isNotNull() & is_delivered()).alias("total_orders_delivered"),
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_totals(batch, changes_target, batch_id, ["runner_id"]))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def read_runner_success_counts(spark: SparkSession, changes_target: str) -> DataFrame:
    return read_totals(spark, changes_target, RUNNER_COUNTS_SCHEMA, ["runner_id"])


def stream_runner_success_counts(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Per-courier assigned and delivered counts maintained from the delivery-row stream."""
    checkpoint, root = stream_locations(spark, "runner_success_counts", data_dir, namespace)
    query = start_runner_success_counts(spark, table_source(data_dir, "runner_orders"), f"{root}/changes", checkpoint)
    query.awaitTermination()
    return read_runner_success_counts(spark, f"{root}/changes")


# ---- orders nobody picks up ------------------------------------------------------

ORDER_STATE_SCHEMA = "order_id bigint, order_time timestamp_ntz, pickup_time timestamp_ntz, cancelled boolean"


def start_orders_awaiting_pickup(
    spark: SparkSession,
    lines_source: str,
    deliveries_source: str,
    changes_target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the earliest order time, the earliest pickup and any cancellation of every order, from both streams.

    The three are minima and a maximum, so neither the order of arrival nor a
    repeated row changes them, and a line that arrives days late still counts.
    """
    lines = read_stream(spark, lines_source, "customer_orders", max_files_per_trigger=max_files_per_trigger)
    rows = read_stream(spark, deliveries_source, "runner_orders", max_files_per_trigger=max_files_per_trigger)
    outcome = clean_deliveries(rows).select(
        "order_id", "pickup_time", F.col("cancellation").isNotNull().alias("cancelled")
    )
    events = lines.select("order_id", "order_time").unionByName(outcome, allowMissingColumns=True)
    states = (
        events.filter("order_id is not null")
        .groupBy("order_id")
        .agg(*[f(c).alias(c) for c, f in (("order_time", F.min), ("pickup_time", F.min), ("cancelled", F.max))])
    )
    writer = (
        states.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_totals(batch, changes_target, batch_id, ["order_id"]))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def read_orders_awaiting_pickup(spark: SparkSession, changes_target: str, minutes: int = 60) -> DataFrame:
    """Orders that were neither cancelled nor picked up within ``minutes`` of ordering."""
    states = read_totals(spark, changes_target, T.StructType.fromDDL(ORDER_STATE_SCHEMA), ["order_id"])
    in_time = F.col("pickup_time") <= F.col("order_time") + F.make_dt_interval(mins=F.lit(minutes))
    waiting = ~F.coalesce("cancelled", F.lit(False)) & ~F.coalesce(in_time, F.lit(False))
    return states.filter(F.col("order_time").isNotNull() & waiting).select("order_id", "order_time")


def stream_orders_awaiting_pickup(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Alerts for orders without a pickup within an hour, from the streams of order lines and delivery rows."""
    checkpoint, root = stream_locations(spark, "orders_awaiting_pickup", data_dir, namespace)
    sources = [table_source(data_dir, table) for table in ("customer_orders", "runner_orders")]
    start_orders_awaiting_pickup(spark, *sources, f"{root}/changes", checkpoint).awaitTermination()
    return read_orders_awaiting_pickup(spark, f"{root}/changes")
