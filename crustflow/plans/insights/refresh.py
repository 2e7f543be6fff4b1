"""Bringing the stored order facts up to date from a new export, order by order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crustflow.plans.insights.analytics import FULFILMENT_TABLE, order_fulfilment_frame
from crustflow.sources.catalog import DEFAULT_NAMESPACE, publish_new_version, qualified, replace_table

#: Facts of the orders that the last export touched, with their values before.
TOUCHED_TABLE = "order_facts_touched"


def refresh_order_facts(
    lines: DataFrame,
    deliveries: DataFrame,
    new_lines: DataFrame,
    new_deliveries: DataFrame,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Update the facts of all orders that the export names; return the orders whose facts are new or differ.

    ``lines`` and ``deliveries`` are the rows known before the export. Only
    rows of touched orders are aggregated. The others' facts are carried over
    as stored. The touched facts are stored with their former values before the
    facts are published, so the report does not depend on the older version.
    """
    touched = new_lines.select("order_id").union(new_deliveries.select("order_id")).dropna().distinct()
    facts = order_fulfilment_frame(
        lines.unionByName(new_lines).join(touched, "order_id", "left_semi"),
        deliveries.unionByName(new_deliveries).join(touched, "order_id", "left_semi"),
    )
    stored = lines.sparkSession.table(qualified(namespace, FULFILMENT_TABLE))
    before = stored.select("order_id", F.struct(*stored.columns).alias("before"))
    now = facts.select("order_id", F.struct(*stored.columns).alias("now"))
    pairs = replace_table(now.join(before, "order_id", "left"), TOUCHED_TABLE, namespace)
    kept = stored.join(pairs, "order_id", "left_anti")
    publish_new_version(kept.unionByName(pairs.select("now.*")), FULFILMENT_TABLE, namespace)
    return pairs.filter(~F.col("now").eqNullSafe(F.col("before"))).select(
        "order_id",
        F.when(F.col("before").isNull(), "added").otherwise("changed").alias("change"),
        F.col("before.status").alias("old_status"),
        F.col("now.status").alias("new_status"),
        F.col("before.pizzas").alias("old_pizzas"),
        F.col("now.pizzas").alias("new_pizzas"),
    )
