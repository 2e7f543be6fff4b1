"""Cleaning jobs: load, inspect and clean the raw tables, writing catalog tables.

Each job takes a SparkSession and the folder holding the raw Parquet tables.
Jobs that persist results write into one catalog namespace and replace their
tables on every run; raw tables are only ever read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crustflow.operators.cleaning import find_blank_rows as blank_rows_of
from crustflow.operators.cleaning import list_positions as positions_of
from crustflow.operators.cleaning import explode_ids, list_to_junction
from crustflow.plans.cleaning.rules import (
    clean_deliveries,
    clean_order_lines,
    clean_order_lines_lossless,
    quarantined_deliveries,
)
from crustflow.sources.catalog import DEFAULT_NAMESPACE, replace_table, replace_tables, row_count_frame
from crustflow.sources.schemas import RAW_TABLE_NAMES
from crustflow.sources.tables import RawTables, read_raw, table_path

CLEAN_ORDER_LINES_TABLE = "customer_orders_clean"
CLEAN_ORDER_LINES_LOSSLESS_TABLE = "customer_orders_clean_lossless"
CLEAN_DELIVERIES_TABLE = "runner_orders_clean"
CLEAN_DELIVERIES_LOSSLESS_TABLE = "runner_orders_clean_lossless"
QUARANTINE_TABLE = "runner_orders_quarantine"
QUARANTINE_LOSSLESS_TABLE = "runner_orders_quarantine_lossless"
JUNCTION_TABLE = "pizza_toppings_junc"


def topping_junction(recipes: DataFrame) -> DataFrame:
    """One (pizza_id, topping_id) row per digit-only item of each recipe's topping list."""
    return list_to_junction(recipes, "pizza_id", "toppings", "topping_id")


def modifier_items(lines: DataFrame) -> DataFrame:
    """(order_id, pizza_id, kind, topping_id) for every id in a line's exclusions and extras.

    Each line first yields its two lists tagged with their kind, then the lists
    are split into ids, so the lines are scanned once.
    """
    lists = lines.select(
        "order_id",
        "pizza_id",
        F.inline(
            F.array(
                F.struct(F.lit("exclusion").alias("kind"), F.col("exclusions").alias("ids")),
                F.struct(F.lit("extra").alias("kind"), F.col("extras").alias("ids")),
            )
        ),
    )
    return explode_ids(lists, "ids", "topping_id", ["order_id", "pizza_id", "kind"])


def modifier_toppings(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per topping id named in a cleaned line's exclusions or extras, with its name.

    The lists are exploded next to the scan; the toppings table is a small
    fixed dimension, so the name lookup is a broadcast hash join and the plan
    has no shuffle. Ids missing from the toppings table keep a NULL name.
    """
    names = toppings.select("topping_id", "topping_name")
    return modifier_items(lines).join(names, "topping_id", "left").select(
        "order_id", "pizza_id", "kind", "topping_id", "topping_name"
    )


def order_modifier_toppings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusions and extras of every order line resolved to topping names (per-column cleaning)."""
    raw = RawTables(spark, data_dir)
    return modifier_toppings(clean_order_lines_lossless(raw.customer_orders), raw.pizza_toppings)


def load_raw_tables(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Copy the six raw tables unchanged into the catalog namespace.

    Every stored schema is validated before anything is written, so a file
    with a missing or retyped column fails the job without a partial load.
    A rerun replaces the tables. Returns (table_name, row_count) per table.
    """
    frames = {name: read_raw(spark, data_dir, name, validate=True) for name in RAW_TABLE_NAMES}
    written = replace_tables({name: (lambda df=df: df) for name, df in frames.items()}, namespace)
    return row_count_frame(written)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored column of the six raw tables with its 1-based position and Spark type."""
    rows = []
    for name in RAW_TABLE_NAMES:
        stored = spark.read.parquet(table_path(data_dir, name)).schema
        for pos, f in enumerate(stored.fields, start=1):
            rows.append((name, f.name, pos, f.dataType.simpleString()))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("ordinal", T.IntegerType()),
            T.StructField("data_type", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def find_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines whose extras is blank: the preview taken before blanks are nulled."""
    return blank_rows_of(RawTables(spark, data_dir).customer_orders, "extras")


def clean_customer_orders(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Write the clean order lines (a blank in either modifier nulls both) and return them."""
    lines = clean_order_lines(RawTables(spark, data_dir).customer_orders)
    return replace_table(lines, CLEAN_ORDER_LINES_TABLE, namespace)


def clean_customer_orders_lossless(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Write the order lines cleaned column by column and return them."""
    lines = clean_order_lines_lossless(RawTables(spark, data_dir).customer_orders)
    return replace_table(lines, CLEAN_ORDER_LINES_LOSSLESS_TABLE, namespace)


def _delivery_frames(ro: DataFrame, lossless: bool) -> dict:
    clean_name = CLEAN_DELIVERIES_LOSSLESS_TABLE if lossless else CLEAN_DELIVERIES_TABLE
    quarantine_name = QUARANTINE_LOSSLESS_TABLE if lossless else QUARANTINE_TABLE
    return {
        clean_name: lambda: clean_deliveries(ro, lossless),
        quarantine_name: lambda: quarantined_deliveries(ro, lossless),
    }


def _write_deliveries(ro: DataFrame, lossless: bool, namespace: str) -> DataFrame:
    frames = _delivery_frames(ro, lossless)
    return next(iter(replace_tables(frames, namespace).values()))


def clean_runner_orders(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Write clean delivery rows (whole km and minutes) plus the quarantine of unreadable rows."""
    return _write_deliveries(RawTables(spark, data_dir).runner_orders, False, namespace)


def clean_runner_orders_lossless(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Write clean delivery rows keeping kilometres to two decimals, plus the quarantine."""
    return _write_deliveries(RawTables(spark, data_dir).runner_orders, True, namespace)


def build_topping_junction(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Write the recipe junction table (one row per pizza and listed topping) and return it."""
    junction = topping_junction(RawTables(spark, data_dir).pizza_recipes)
    return replace_table(junction, JUNCTION_TABLE, namespace)


def list_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipe list items with their 1-based position, keeping only digit-only items."""
    return positions_of(RawTables(spark, data_dir).pizza_recipes, "pizza_id", "toppings", "topping_id")


def refresh_clean_tables(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Rebuild clean order lines, clean deliveries (with quarantine) and the junction in one pass.

    A pure function of the raw tables: each table is replaced whole, so a rerun,
    or a run restarted after a stop, leaves exactly one copy of each.
    Returns (table_name, row_count) for the three tables.
    """
    raw = RawTables(spark, data_dir)
    frames = {
        CLEAN_ORDER_LINES_TABLE: lambda: clean_order_lines(raw.customer_orders),
        **_delivery_frames(raw.runner_orders, False),
        JUNCTION_TABLE: lambda: topping_junction(raw.pizza_recipes),
    }
    written = replace_tables(frames, namespace)
    return row_count_frame({name: written[name] for name in (CLEAN_ORDER_LINES_TABLE, CLEAN_DELIVERIES_TABLE, JUNCTION_TABLE)})
