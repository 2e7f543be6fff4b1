"""Connected components of a link table, by alternating large-star and small-star steps.

Each step links every node to the smallest node it knows of, first its larger
neighbours and then its smaller ones, until every component is one star around
its smallest member. Steps are grouped minima and joins, so a hub with many
links is pre-aggregated and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crustflow.llm.support import Scratch


def _signature(edges: DataFrame) -> tuple:
    return tuple(
        edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    around = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    nearest = around.groupBy("high").agg(F.min("low").alias("low")).select(
        F.col("high").alias("node"), F.least("high", "low").alias("least")
    )
    larger = edges.select(F.col("low").alias("node"), F.col("high").alias("far"))
    return larger.join(nearest, "node").select(F.col("far").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    nearest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(nearest, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(nearest.withColumnRenamed("least", "low")).distinct()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of the two-column ``links``; component is the smallest node reachable.

    Links are undirected and may repeat; self-links and links with a NULL end are ignored.
    """
    a, b = links.columns
    edges = scratch.keep(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct(),
        "links-0",
    )
    seen, turn = _signature(edges), 0
    while seen[0]:
        turn += 1
        edges = scratch.keep(_small_star(_large_star(edges)), f"links-{turn}")
        now = _signature(edges)
        scratch.drop(f"links-{turn - 1}")
        if now == seen:
            break
        seen = now
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
