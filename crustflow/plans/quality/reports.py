"""Data-quality reports that size and locate the cleaning work.

Each report is one or two aggregations over the raw tables: placeholder
spellings, unreadable measures, orphaned ids, dangling menu and topping
references, repeated delivery rows and impossible pickup times.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crustflow.functions.text import is_blank, is_null_text
from crustflow.functions.time import whole_minutes_between
from crustflow.operators.cleaning import explode_ids
from crustflow.operators.pairs import dealt_by
from crustflow.plans.cleaning.jobs import modifier_items
from crustflow.plans.cleaning.rules import (
    clean_deliveries,
    clean_order_lines_lossless,
    parse_deliveries,
)
from crustflow.sources.tables import RawTables


def _profile(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One aggregation pass over ``df`` giving the placeholder profile of each column."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("total_rows")]
    for c in columns:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__real_nulls"),
            F.count_if(is_blank(col)).alias(f"{c}__blanks"),
            F.count_if(is_null_text(col)).alias(f"{c}__null_texts"),
        ]
    one_row = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("total_rows"),
                F.col(f"{c}__real_nulls").alias("real_nulls"),
                F.col(f"{c}__blanks").alias("blanks"),
                F.col(f"{c}__null_texts").alias("null_texts"),
                (
                    F.col("total_rows")
                    - F.col(f"{c}__real_nulls")
                    - F.col(f"{c}__blanks")
                    - F.col(f"{c}__null_texts")
                ).alias("present"),
            )
            for c in columns
        ]
    )
    return one_row.select(F.inline(rows))


def profile_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw text column spells missing values: NULL, blank, 'null' text or present."""
    raw = RawTables(spark, data_dir)
    return _profile(raw.customer_orders, "customer_orders", ["exclusions", "extras"]).unionByName(
        _profile(raw.runner_orders, "runner_orders", ["pickup_time", "distance", "duration", "cancellation"])
    )


def measure_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and unreadable values per delivery measure, sizing the quarantine."""
    parsed = parse_deliveries(RawTables(spark, data_dir).runner_orders)
    measures = {
        "pickup_time": "pickup_time",
        "distance": "distance",
        "duration": "duration",
    }
    aggs: list[Column] = []
    for name in measures:
        present = F.col(name).isNotNull() & ~is_blank(name) & ~is_null_text(name)
        bad = F.array_contains("unreadable_columns", name)
        aggs += [
            F.count_if(present).alias(f"{name}__present"),
            F.count_if(bad).alias(f"{name}__bad"),
            F.count_distinct(F.when(bad, F.col(name))).alias(f"{name}__distinct"),
        ]
    one_row = parsed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"{name}__present").alias("present_rows"),
                F.col(f"{name}__bad").alias("unreadable_rows"),
                F.col(f"{name}__distinct").alias("distinct_unreadable"),
            )
            for name in measures
        ]
    )
    return one_row.select(F.inline(rows))


def orphan_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids with lines but no delivery row, or a delivery row but no lines."""
    raw = RawTables(spark, data_dir)
    lines = raw.customer_orders.select("order_id", F.lit(1).alias("lines"), F.lit(0).alias("rows"))
    rows = raw.runner_orders.select("order_id", F.lit(0).alias("lines"), F.lit(1).alias("rows"))
    counts = (
        lines.unionByName(rows)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("lines").alias("lines"), F.sum("rows").alias("rows"))
    )
    return counts.filter((F.col("lines") == 0) | (F.col("rows") == 0)).select(
        "order_id",
        F.when(F.col("rows") == 0, "no_delivery_row").otherwise("no_order_lines").alias("side"),
        F.greatest("lines", "rows").alias("row_count"),
    )


def unknown_pizza_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizza ids on order lines or recipes that match no menu row."""
    raw = RawTables(spark, data_dir)
    menu = raw.pizza_names.select("pizza_id")
    sources = {"order_line": raw.customer_orders, "recipe": raw.pizza_recipes}
    parts = [
        df.filter(F.col("pizza_id").isNotNull())
        .groupBy("pizza_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .join(menu, "pizza_id", "left_anti")
        .select(F.lit(source).alias("source"), "pizza_id", "row_count")
        for source, df in sources.items()
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def unknown_topping_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topping ids in recipes, exclusions or extras that match no toppings row."""
    raw = RawTables(spark, data_dir)
    recipe_items = explode_ids(raw.pizza_recipes, "toppings").select(F.lit("recipe").alias("source"), "topping_id")
    line_items = modifier_items(clean_order_lines_lossless(raw.customer_orders)).select(
        F.col("kind").alias("source"), "topping_id"
    )
    known = raw.pizza_toppings.select("topping_id")
    return (
        recipe_items.unionByName(line_items)
        .groupBy("source", "topping_id")
        .agg(F.count(F.lit(1)).alias("item_count"))
        .join(known, "topping_id", "left_anti")
        .select("source", "topping_id", "item_count")
    )


def repeated_runner_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with several delivery rows: plain copies versus rows that disagree once cleaned.

    Rows are dealt out by order once, in partitions that stay small, and orders
    with a single row are dropped there. The rest are collapsed to distinct raw
    rows with their copy count; cleaning is a function of the raw row, so the
    distinct cleaned rows are counted from those, with one scan and one parse
    per distinct raw row.
    """
    ro = RawTables(spark, data_dir).runner_orders.filter(F.col("order_id").isNotNull())
    rows_of_order = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    repeated = dealt_by(ro, "order_id").withColumn("raw_rows", rows_of_order).filter(F.col("raw_rows") >= 2)
    distinct_raw = repeated.groupBy(*ro.columns).agg(F.count(F.lit(1)).alias("copies"))
    parsed = parse_deliveries(distinct_raw, lossless=True).select(
        "order_id",
        "copies",
        F.struct(
            "runner_id",
            F.col("pickup_time_clean").alias("pickup_time"),
            "distance_km",
            "duration_min",
            F.col("cancellation_clean").alias("cancellation"),
        ).alias("clean_row"),
    )
    # count_distinct skips NULL inputs, but a struct of NULL fields is itself
    # non-null, so rows that differ only in NULLs compare as equal.
    return parsed.groupBy("order_id").agg(
        F.sum("copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_raw"),
        F.count_distinct("clean_row").alias("distinct_clean"),
    )


def early_pickup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery rows picked up before their order was placed."""
    raw = RawTables(spark, data_dir)
    first_time = (
        raw.customer_orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("order_time").alias("order_time"))
    )
    rows = clean_deliveries(raw.runner_orders).filter(
        F.col("order_id").isNotNull() & F.col("pickup_time").isNotNull()
    )
    return (
        dealt_by(rows, "order_id")
        .join(first_time, "order_id")
        .filter(F.col("pickup_time") < F.col("order_time"))
        .select(
            "order_id",
            "runner_id",
            "order_time",
            "pickup_time",
            whole_minutes_between("pickup_time", "order_time").alias("minutes_early"),
        )
    )
