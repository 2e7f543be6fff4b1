"""Mix the sources of a corpus to target weights by systematic sampling.

Every document of a source is expected to appear ``target / source size``
times. Documents are put in one order per source, their expected copies are
summed along it, one random offset is added, and a document is emitted once
for each whole number that its own step crosses. The order runs by size, so
that every stretch of it holds documents alike and the words taken come close
to the target even when a few documents are very long.

No source is gathered in one task: documents fall into small cells (source,
size class, hash bucket), the cells' counts give each cell its start, and only
the rank within a cell is computed from rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crustflow.llm.support import Scratch, column, fresh

CLASSES_PER_DOUBLING = 16
BUCKETS = 32


def weights_in_turn(sources: DataFrame, source: str, weights: tuple[float, ...]) -> Column:
    """Weights dealt to the sources in turn, by code point of the name, NULL last."""
    place = F.row_number().over(Window.orderBy(column(sources, source).asc_nulls_last())) - 1
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    return F.element_at(dealt, (place % len(weights) + 1).cast("int"))


def targets(sources: DataFrame, cap: float) -> DataFrame:
    """Add ``target`` to (source key, source_size, weight) rows.

    The targets share the total size by weight. None exceeds ``cap`` times its
    source's size; what is cut off goes to the others by weight. Sources are
    taken in the order in which they reach their cap as the common level
    rises, which gives the final level in one pass. The windows run over one
    row per source.
    """
    by_need = Window.orderBy("_need", "_source_key")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_need", "_source_key").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    limit = F.lit(cap) * F.col("source_size")
    level = (
        (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    )
    levelled = (
        sources.withColumn("_need", limit / F.col("weight"))
        .withColumn("_level", level)
        .withColumn(
            "_final",
            F.first(F.when(F.col("_level") <= F.col("_need"), F.col("_level")), ignorenulls=True).over(everything),
        )
    )
    return levelled.withColumn(
        "target", F.coalesce(F.least(limit, F.col("_final") * F.col("weight")), limit)
    ).drop("_need", "_level", "_final")


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    cap: float = 3.0,
    seed: int = 17,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Every row of ``docs`` with the number of copies that the mix takes of it.

    Adds ``size``, ``source_size``, ``target`` (its source's) and ``copies``
    (0 to ``cap`` rounded up); columns of ``docs`` with these names are
    replaced. ``size`` must not be NULL. Rows without a source form a source
    of their own. Rows with equal ids and sizes are told apart only by their
    order within the cell, so repeated rows share their copies in any order.
    An empty table gives an empty result. Reruns give the same mix.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "mix")
    key, cls, bucket, order, n, start, rank, measured = fresh(
        docs, "_key", "_class", "_bucket", "_order", "_n", "_start", "_rank", "_measured"
    )
    outputs = {"size", "source_size", "target", "copies"}
    kept = [c for c in docs.columns if c.lower() not in outputs]
    rows = docs.select(
        *[column(docs, c) for c in kept],
        size.cast("long").alias(measured),
        F.coalesce(F.concat(F.lit("="), column(docs, source)), F.lit("")).alias(key),
        column(docs, source).alias(order + "_source"),
        F.xxhash64(column(docs, doc_id).cast("string"), F.lit(seed)).alias(order),
    ).withColumns(
        {
            cls: F.floor(F.log2(F.col(measured) + 1.0) * CLASSES_PER_DOUBLING).cast("int"),
            bucket: F.pmod(F.col(order), F.lit(BUCKETS)).cast("int"),
        }
    )
    cells = scratch.keep(
        rows.groupBy(key, cls, bucket).agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(measured).alias("words"),
            F.first(order + "_source").alias("source"),
        ),
        "cells",
    ).toDF("_source_key", "_class", "_bucket", "n", "words", "source")
    sources = cells.groupBy("_source_key").agg(
        F.first("source").alias("source"), F.sum("words").alias("source_size")
    )
    sources = targets(sources.withColumn("weight", weights_in_turn(sources, "source", weights)), cap)
    # an offset in steps of 2^-20 keeps sums with whole expectations exact
    offset = F.pmod(F.xxhash64("_source_key", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sources = sources.select(
        "_source_key",
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("expected"),
        offset.alias("offset"),
    )
    along = Window.partitionBy("_source_key").orderBy("_class", "_bucket")
    starts = (
        cells.withColumn(
            "start",
            F.coalesce(F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .join(sources, "_source_key")
        .select(
            F.col("_source_key").alias(key),
            F.col("_class").alias(cls),
            F.col("_bucket").alias(bucket),
            F.col("start").alias(start),
            F.struct("source_size", "target", "expected", "offset").alias(n),
        )
    )
    within = Window.partitionBy(key, cls, bucket).orderBy(measured, order)
    placed = rows.withColumn(rank, F.row_number().over(within)).join(starts, [key, cls, bucket])
    place = F.col(start) + F.col(rank)
    expected, shift = F.col(f"{n}.expected"), F.col(f"{n}.offset")
    crossed = F.floor(shift + expected * place) - F.floor(shift + expected * (place - 1))
    return placed.select(
        *[F.col("`" + c.replace("`", "``") + "`") for c in kept],
        F.col(measured).alias("size"),
        F.col(f"{n}.source_size").alias("source_size"),
        F.col(f"{n}.target").alias("target"),
        F.least(crossed, F.ceil(expected)).cast("int").alias("copies"),
    )


def emit_copies(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mixed corpus itself: each row as often as the mix takes it."""
    (number,) = fresh(mixed, "number")
    copies = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(number)
    taken = mixed.filter("copies > 0").select(*[column(mixed, c) for c in columns], copies)
    return taken.select(*[column(taken, c) for c in columns])
