"""Counting join pairs without materialising them.

Several metrics count the pairs of a one-to-many join (delivery rows x order
lines of the same order). Joining raw rows would shuffle every line and
multiply repeated delivery rows into every line. Instead each side is first
collapsed to one row per key and attribute combination with its multiplicity
(partial aggregation runs map-side, so a hot key shrinks to one row per task
before the shuffle), and the collapsed sides are joined. A joined row then
stands for ``left multiplicity x right multiplicity`` pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def counted(
    df: DataFrame, keys: Sequence[str | Column], count_name: str = "n", *aggs: Column
) -> DataFrame:
    """One row per distinct ``keys`` tuple with its row count (and any extra aggregates)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), *aggs)


def dealt_by(df: DataFrame, key: str | list[str]) -> DataFrame:
    """``df`` shuffled by ``key`` into ``spark.sql.shuffle.partitions`` partitions, which stay apart.

    Adaptive execution merges partitions up to a size in compressed bytes. Ids
    and counts take few of them, so a merged partition may hold millions of
    rows, whose hash tables and sort buffers take gigabytes in one task. An
    explicit number is kept, and the other side of a join by ``key`` follows it.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *([key] if isinstance(key, str) else key))


def pair_total(left: DataFrame, right: DataFrame, on: str, amount: Column, pairs: str = "pairs") -> DataFrame:
    """Sum of the left rows' ``amount`` over all pairs of a left and a right row with the same ``on``.

    Both sides are counted per key in one aggregation, without a join. NULL keys never match.
    """
    both = left.select(on, amount.alias("n")).unionByName(right.select(on, F.lit(1).alias("m")), allowMissingColumns=True)
    per_key = both.filter(F.col(on).isNotNull()).groupBy(on).agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    return per_key.agg(F.sum(F.col("n") * F.col("m")).alias(pairs))


def pair_join(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    left_count: str = "n",
    right_count: str = "m",
    pairs: str = "pairs",
) -> DataFrame:
    """Inner-join two collapsed sides and add the number of raw pairs each row stands for.

    NULL keys never match, as in an inner join of the raw rows.
    """
    joined = dealt_by(left, on).join(right, on, "inner")
    return joined.withColumn(pairs, F.col(left_count) * F.col(right_count))


def left_join_nonnull(left: DataFrame, right: DataFrame, key: str, spread: int = 64) -> DataFrame:
    """Left outer join that spreads rows with a NULL ``key`` over many partitions.

    A NULL key never matches, but hash partitioning would send every such row
    to one partition. Rows with a NULL key get a salt from a hash of the whole
    row (the right side always has salt 0), so they scatter over ``spread``
    partitions and still match nothing. Use it on a side whose NULL-key rows
    are distinct, such as an aggregate, so the hash tells them apart.
    """
    salt = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*left.columns), F.lit(spread))).otherwise(F.lit(0))
    salted = left.withColumn("_salt", salt)
    return salted.join(right.withColumn("_salt", F.lit(0).cast("bigint")), [key, "_salt"], "left").drop("_salt")
