"""Whole-table statistics as single-pass aggregations.

Correlation and least-squares fits reduce to a handful of sums, so each is
one aggregation with a partial (map-side) stage and a one-row final stage:
no sort, no collect and no join, whatever the input size. The top-k count
brings to the driver only its k rows and a total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _degenerate(x: Column) -> Column:
    """True when the column holds fewer than two values or all values are equal."""
    return (F.count(x) < 2) | (F.max(x) == F.min(x))


def pearson(df: DataFrame, x: str, y: str, alias: str = "pearson_r") -> DataFrame:
    """Sample Pearson correlation of ``x`` and ``y`` over rows where both are present.

    One row. NULL with fewer than two complete pairs or when either side is
    constant, instead of Spark's error or NaN.
    """
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    r = F.covar_samp("x", "y") / (F.stddev_samp("x") * F.stddev_samp("y"))
    return pairs.agg(
        F.when(_degenerate(F.col("x")) | _degenerate(F.col("y")), F.lit(None))
        .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
        .cast("double")
        .alias(alias)
    )


def linear_fit(
    df: DataFrame,
    x: str,
    y: str,
    names: tuple[str, str, str, str] = ("slope", "intercept", "r_squared", "n"),
) -> DataFrame:
    """Ordinary least squares of ``y`` on ``x`` with an intercept, over complete pairs.

    One row: slope, intercept, r_squared and the number of points. Fit values
    are NULL when there are fewer than two points or all ``x`` are equal;
    r_squared is also NULL when all ``y`` are equal.
    """
    slope_name, intercept_name, r2_name, n_name = names
    # incomplete pairs become NULL, which aggregates skip; a filter would repeat the work behind x and y
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    pts = df.select(F.when(both, F.col(x)).cast("double").alias("x"), F.when(both, F.col(y)).cast("double").alias("y"))
    flat_x = _degenerate(F.col("x"))
    flat_y = F.max("y") == F.min("y")
    slope = F.covar_samp("x", "y") / F.var_samp("x")
    intercept = F.avg("y") - slope * F.avg("x")
    # For least squares with an intercept, 1 - SSres/SStot equals the squared correlation.
    r2 = F.pow(F.covar_samp("x", "y"), 2) / (F.var_samp("x") * F.var_samp("y"))
    return pts.agg(
        F.when(flat_x, F.lit(None)).otherwise(slope).cast("double").alias(slope_name),
        F.when(flat_x, F.lit(None)).otherwise(intercept).cast("double").alias(intercept_name),
        F.when(flat_x | flat_y, F.lit(None))
        .otherwise(F.least(F.lit(1.0), r2))
        .cast("double")
        .alias(r2_name),
        F.count("x").alias(n_name),
    )


def attach_global_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add every column of a one-row aggregate to each row of ``df``.

    Each value becomes a scalar subquery that Spark evaluates once and inlines
    as a constant, so nothing is joined or shuffled.
    """
    return df.withColumns({c: stats.select(c).scalar() for c in stats.columns})


def top_k_counts(df: DataFrame, key: str, k: int, alias: str = "count", buckets: int = 1 << 20) -> DataFrame:
    """The ``k`` most frequent non-null values of ``key`` with their row counts, largest first.

    Rows are first counted per hash bucket of the value. A bucket that holds a
    single value gives that value's exact count, and the ``k``-th largest of
    these is a count that the answer must reach. Values are then counted one
    by one only in buckets with at least that many rows. ``buckets`` changes
    how much is left to count, never the answer; it should exceed the number
    of distinct values. Ties order by ``key``; ``alias`` is a DOUBLE column.
    """
    values = df.select(key).filter(F.col(key).isNotNull()).withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    sizes = values.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("_rows"), (F.min(key) == F.max(key)).alias("_single")
    )
    leaders = sizes.filter("_single").orderBy(F.desc("_rows")).limit(k)
    bound = leaders.agg(F.when(F.count(F.lit(1)) == k, F.min("_rows")).otherwise(F.lit(0)).alias("_bound"))
    full = sizes.filter(F.col("_rows") >= bound.select("_bound").scalar()).select("_bucket")
    counts = values.join(full, "_bucket", "left_semi").groupBy(key).agg(F.count(F.lit(1)).cast("double").alias(alias))
    return counts.orderBy(F.desc(alias), F.asc(key)).limit(k)
