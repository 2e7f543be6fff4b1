"""Bringing new exports into the stored tables: appended order lines and merged deliveries.

A delivery export may repeat an order whose state changed (picked up,
cancelled, re-measured). Merging replaces every stored row of an order that
appears in the new export by the export's last row of that order; orders not
in the export keep their rows. Rows with no order id cannot be matched; those
that differ after cleaning are appended.

The merge is one aggregation, one anti-join and one union. The last row of an
order is found by partial aggregation, so an order exported many times costs
one row per task, and the result is published as a new table version, so a
failed run leaves the previous version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crustflow.plans.cleaning.jobs import CLEAN_DELIVERIES_TABLE
from crustflow.plans.cleaning.rules import DELIVERY_COLUMNS, clean_deliveries
from crustflow.sources.catalog import DEFAULT_NAMESPACE, append_rows, publish_new_version, qualified
from crustflow.sources.tables import read_raw

ORDER_LINES_TABLE = "order_lines"


def with_position(export: DataFrame) -> DataFrame:
    """Add ``position``, the place of each row in an export read from files: file name, then row number."""
    return export.select("*", F.struct("_metadata.file_name", "_metadata.row_index").alias("position"))


def last_states(export: DataFrame) -> DataFrame:
    """The row with the highest ``position`` of every order, and all rows without an order id."""
    unmatched = F.when(F.col("order_id").isNull(), F.col("position"))
    return (
        export.groupBy("order_id", unmatched.alias("_unmatched"))
        .agg(F.max_by(F.struct(*DELIVERY_COLUMNS), "position").alias("_row"))
        .select("_row.*")
    )


def merge_deliveries(current: DataFrame, export: DataFrame) -> DataFrame:
    """The clean deliveries after applying a raw export, with its ``position``, on top of ``current``.

    Rows without an order id are added unless ``current`` holds them, so a
    repeated merge changes nothing.
    """
    incoming = clean_deliveries(last_states(export)).distinct()
    replaced = export.filter(F.col("order_id").isNotNull()).select("order_id").distinct()
    kept = current.join(replaced, "order_id", "left_anti").select(*incoming.columns)
    unnamed = F.col("order_id").isNull()
    added = incoming.filter(unnamed).subtract(current.filter(unnamed).select(*incoming.columns))
    return kept.unionByName(incoming.filter(~unnamed)).unionByName(added)


def merge_delivery_export(
    export: DataFrame, namespace: str = DEFAULT_NAMESPACE, table: str = CLEAN_DELIVERIES_TABLE
) -> DataFrame:
    """Merge a raw delivery export with its ``position`` into the stored clean deliveries and publish the result."""
    current = export.sparkSession.table(qualified(namespace, table))
    return publish_new_version(merge_deliveries(current, export), table, namespace)


def upsert_deliveries(spark: SparkSession, export_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Merge the delivery export found in ``export_dir`` into the stored clean deliveries."""
    return merge_delivery_export(with_position(read_raw(spark, export_dir, "runner_orders")), namespace)


def append_order_lines(
    export: DataFrame, namespace: str = DEFAULT_NAMESPACE, table: str = ORDER_LINES_TABLE
) -> DataFrame:
    """Append an export of order lines, with values as text and columns in any order, to the stored lines."""
    return append_rows(export, table, namespace)
