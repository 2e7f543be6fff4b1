"""Kitchen planning: the ticket of every pizza, topping purchases per week and pizzas ordered together.

Toppings are worked out from three short lists of ids per distinct pizza, so
order lines are never multiplied by their toppings. The recipe and topping
tables are the menu: a few dozen rows that do not grow with orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crustflow.functions.time import monday_week_start
from crustflow.operators.cleaning import DIGITS_ONLY, explode_ids
from crustflow.operators.stats import attach_global_stats
from crustflow.plans.cleaning.rules import clean_order_lines_lossless, is_delivered
from crustflow.sources.catalog import DEFAULT_NAMESPACE, replace_table
from crustflow.sources.tables import RawTables

KITCHEN_TICKETS_TABLE = "kitchen_tickets"
#: Distinct sets of pizzas with the number of orders that hold exactly them.
PIZZA_SETS_TABLE = "order_pizza_sets"
#: What decides a line's ticket.
ORDERED_AS = ("pizza_id", "exclusions", "extras")


def id_set(ids: str) -> Column:
    """The distinct ids of a comma list as an array; items that are not made only of digits are dropped."""

    def read(item: Column) -> Column:
        return F.when(F.trim(item).rlike(DIGITS_ONLY), F.trim(item).try_cast("bigint"))

    return F.coalesce(
        F.array_distinct(F.array_compact(F.transform(F.split(ids, ","), read))), F.array().cast("array<bigint>")
    )


def recipe_sets(recipes: DataFrame) -> DataFrame:
    """(pizza_id, recipe): the distinct topping ids over all recipe rows of each pizza."""
    items = explode_ids(recipes.filter(F.col("pizza_id").isNotNull()), "toppings", "topping_id", ["pizza_id"])
    return items.groupBy("pizza_id").agg(F.collect_set("topping_id").alias("recipe"))


def smallest_names(table: DataFrame, key: str, name: str) -> DataFrame:
    """One name per id: the smallest by code point where an id has several, NULL where it has none."""
    return table.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(name).alias(name))


def with_portions(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Add ``portions``, an array of (topping_id, portions) by id, to cleaned order lines.

    A topping of the recipe counts one portion unless excluded, and an extra counts one more.
    """
    base = F.array_except(F.coalesce("recipe", F.array().cast("array<bigint>")), id_set("exclusions"))
    sets = lines.join(recipe_sets(recipes), "pizza_id", "left").withColumns({"_base": base, "_extra": id_set("extras")})

    def counted(i: Column) -> Column:
        both = F.array_contains("_base", i) & F.array_contains("_extra", i)
        return F.struct(i.alias("topping_id"), F.when(both, 2).otherwise(1).cast("bigint").alias("portions"))

    portions = F.transform(F.array_sort(F.array_union("_base", "_extra")), counted)
    return sets.withColumn("portions", portions).drop("recipe", "_base", "_extra")


def ticket_frame(lines: DataFrame, names: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """One ticket per order line. Each distinct pizza, exclusions and extras are written out once and joined back."""
    cleaned = clean_order_lines_lossless(lines).select("order_id", *ORDERED_AS)
    kinds = with_portions(cleaned.select(*ORDERED_AS).distinct(), recipes)
    named = kinds.select(*ORDERED_AS, F.inline_outer("portions")).join(
        smallest_names(toppings, "topping_id", "topping_name"), "topping_id", "left"
    )
    label = F.concat(F.when(F.col("portions") == 2, "2x ").otherwise(""), "topping_name")
    known = F.when(F.col("topping_name").isNotNull(), F.struct("topping_id", label.alias("label")))
    unknown = F.col("topping_id").isNotNull() & F.col("topping_name").isNull()
    tickets = (
        named.groupBy(*ORDERED_AS)
        .agg(F.array_sort(F.collect_list(known)).alias("_labels"), F.count_if(unknown).alias("unknown_ids"))
        .join(smallest_names(names, "pizza_id", "pizza_name"), "pizza_id", "left")
        .select(
            *[F.col(c).alias(f"_{c}") for c in ORDERED_AS],
            "pizza_name",
            F.array_join("_labels.label", ", ").alias("toppings"),
            "unknown_ids",
        )
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ORDERED_AS]
    return cleaned.join(tickets, same).select("order_id", "pizza_id", "pizza_name", "toppings", "unknown_ids")


def kitchen_tickets(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Write the ticket of every ordered pizza: its recipe less exclusions plus extras, by topping name."""
    raw = RawTables(spark, data_dir)
    tickets = ticket_frame(raw.customer_orders, raw.pizza_names, raw.pizza_recipes, raw.pizza_toppings)
    return replace_table(tickets, KITCHEN_TICKETS_TABLE, namespace)


def topping_usage_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portions of each topping used on delivered pizzas per Monday-based week, to plan purchasing.

    Equal pizzas of a week are counted before their toppings are listed.
    """
    raw = RawTables(spark, data_dir)
    delivered = raw.runner_orders.filter(F.col("order_id").isNotNull() & is_delivered()).select("order_id").distinct()
    pizzas = (
        clean_order_lines_lossless(raw.customer_orders)
        .join(delivered, "order_id", "left_semi")
        .groupBy(monday_week_start("order_time").alias("week"), "pizza_id", "exclusions", "extras")
        .agg(F.count(F.lit(1)).alias("pizzas"))
    )
    used = (
        with_portions(pizzas, raw.pizza_recipes)
        .select("week", "pizzas", F.inline("portions"))
        .groupBy("week", "topping_id")
        .agg(F.sum(F.col("portions") * F.col("pizzas")).alias("portions"))
    )
    names = smallest_names(raw.pizza_toppings, "topping_id", "topping_name")
    return used.join(names, "topping_id", "left").select("week", "topping_id", "topping_name", "portions")


def pizzas_ordered_together(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Pairs of pizzas found in one order, with their lift over chance, to design combination offers.

    Orders are reduced to their set of pizzas and equal sets are counted, so
    pairs are listed once per distinct set, which the menu bounds, not per order.
    The counted sets are stored, and every count below reads them.
    """
    lines = RawTables(spark, data_dir).customer_orders.filter(
        F.col("order_id").isNotNull() & F.col("pizza_id").isNotNull()
    )
    baskets = (
        lines.groupBy("order_id")
        .agg(F.array_sort(F.collect_set("pizza_id")).alias("pizzas"))
        .groupBy("pizzas")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    baskets = replace_table(baskets, PIZZA_SETS_TABLE, namespace)
    first = baskets.select("pizzas", "orders", F.posexplode("pizzas").alias("at", "pizza_a"))
    rest = F.slice("pizzas", F.col("at") + 2, F.size("pizzas"))
    pairs = (
        first.select("pizza_a", "orders", F.explode(rest).alias("pizza_b"))
        .groupBy("pizza_a", "pizza_b")
        .agg(F.sum("orders").alias("orders_together"))
    )
    single = first.groupBy("pizza_a").agg(F.sum("orders").alias("orders_a"))
    joined = pairs.join(single, "pizza_a").join(single.toDF("pizza_b", "orders_b"), "pizza_b")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return attach_global_stats(joined, baskets.agg(F.sum("orders").alias("_all"))).select(
        "pizza_a",
        "pizza_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (F.col("orders_together").cast("double") * F.col("_all") / chance).alias("lift"),
    )
