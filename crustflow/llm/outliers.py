"""Quality rules for documents: plain limits, then robust outliers within each language and source.

The statistics of a text come from array functions inside its own row. Their
transformed values form a vector of three numbers. For every language and
source, a minimum-covariance-determinant estimate is found by concentration
steps: the mean and covariance of the more central half of the documents,
taken again and again around the last estimate. Each language has an estimate too,
and that of a source is drawn towards it, the less the larger the source is. A
document far from its group in Mahalanobis distance is rejected. Everything runs on
DataFrame functions; a 3 x 3 inverse is written out as columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crustflow.llm.support import WORD, Scratch, column

#: Half is the least share that has a majority of sound documents whenever the group has one.
CENTRAL_SHARE = 0.5
CONCENTRATION_STEPS = 3
#: Smallest standard deviation of each value, so that a group without any symbol does not reject the first one.
FLOORS = (0.04, 0.25, 0.25)
#: A group's estimate is drawn towards its language's as if so many documents of the language belonged to it.
BORROWED = 100
#: Squared distance beyond which a document is rejected; one in a million of normal vectors lies there.
CUTOFF = 30.7


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of whole texts; NULL counts as empty."""
    content = F.coalesce(column(docs, text), F.lit(""))
    worded = docs.select(
        column(docs, doc_id).alias("doc_id"),
        "lang",
        "source",
        F.regexp_extract_all(content, F.lit(WORD), F.lit(0)).alias("words"),
        F.length(F.regexp_replace(content, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    hashed = worded.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    windows = hashed.withColumn(
        "windows",
        F.when(
            F.size("hashes") >= 3,
            F.zip_with(
                F.zip_with("hashes", F.slice("hashes", F.lit(2), F.size("hashes")), lambda a, b: F.xxhash64(a, b)),
                F.slice("hashes", F.lit(3), F.size("hashes")),
                lambda ab, c: F.when(c.isNotNull(), F.xxhash64(ab, c)),
            ),
        ),
    ).drop("hashes")
    # equal windows stand side by side once sorted; most texts have none and stop here
    order = F.array_sort("windows")
    repeated = windows.withColumn("sorted", order).withColumn(
        "repeats", F.exists(F.zip_with("sorted", F.slice("sorted", 2, F.size("sorted")), lambda a, b: a == b), lambda x: x)
    )
    placed = repeated.withColumn(
        "placed",
        F.when(
            F.col("repeats"),
            F.array_sort(
                F.filter(
                    F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda p: p["w"].isNotNull()
                )
            ),
        ),
    )
    # a window is repeated if it equals its sorted neighbour on either side
    starts = F.array_sort(
        F.transform(
            F.filter(
                F.zip_with(
                    "placed",
                    F.zip_with(
                        F.concat(F.array(F.lit(None).cast("struct<w:bigint,i:int>")), F.slice("placed", F.lit(1), F.size("placed") - 1)),
                        F.slice("placed", F.lit(2), F.size("placed")),
                        lambda before, after: F.struct(before["w"].alias("before"), after["w"].alias("after")),
                    ),
                    lambda own, near: F.struct(
                        own["i"].alias("i"),
                        (own["w"].eqNullSafe(near["before"]) | own["w"].eqNullSafe(near["after"])).alias("again"),
                    ),
                ),
                lambda p: p["again"],
            ),
            lambda p: p["i"],
        )
    )
    # each repeated window adds the words that the one before it did not cover
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(3), i - acc["last"])).cast("long").alias("n"), i.alias("last")
        ),
        lambda acc: acc["n"],
    )
    return placed.select(
        "doc_id",
        "lang",
        "source",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.when(F.col("repeats"), covered).otherwise(F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _vector() -> list[Column]:
    """Word length on a log scale, and shares of symbols and repetition that grow like a logarithm when large."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log(F.greatest("word_chars", F.lit(1)) / words),
        F.asinh(20 * F.col("n_symbols") / words),
        F.asinh(4 * F.col("n_repeat_words") / words + 20 * F.col("n_dup_lines") / words),
    ]


def _distance(x: list[str], group: str) -> Column:
    """Squared Mahalanobis distance of the columns ``x`` from the struct ``group`` of means and covariances."""
    a, b, c = (F.col(v) - F.col(f"{group}.m{i}") for i, v in enumerate(x))
    s = {ij: F.col(f"{group}.s{ij}") for ij in ("00", "01", "02", "11", "12", "22")}
    minors = {
        "00": s["11"] * s["22"] - s["12"] * s["12"],
        "01": s["02"] * s["12"] - s["01"] * s["22"],
        "02": s["01"] * s["12"] - s["02"] * s["11"],
        "11": s["00"] * s["22"] - s["02"] * s["02"],
        "12": s["01"] * s["02"] - s["00"] * s["12"],
        "22": s["00"] * s["11"] - s["01"] * s["01"],
    }
    determinant = s["00"] * minors["00"] + s["01"] * minors["01"] + s["02"] * minors["02"]
    squares = a * a * minors["00"] + b * b * minors["11"] + c * c * minors["22"]
    crosses = a * b * minors["01"] + a * c * minors["02"] + b * c * minors["12"]
    return (squares + 2 * crosses) / determinant


def _consistency(share: float) -> float:
    """Factor by which the covariance of the central ``share`` of three-dimensional normal vectors is too small."""

    def within3(x: float) -> float:
        return math.erf(math.sqrt(x / 2)) - math.sqrt(2 * x / math.pi) * math.exp(-x / 2)

    low, high = 0.0, 100.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if within3(middle) < share else (low, middle)
    within5 = within3(low) - low**1.5 * math.exp(-low / 2) * math.sqrt(2 / math.pi) / 3
    return share / within5


def _moments(rows: DataFrame, x: list[str], factor: float) -> DataFrame:
    """(group, estimate) with the means and floored covariances of the rows."""
    pairs = [(i, j) for i in range(3) for j in range(i, 3)]
    sums = rows.groupBy("group").agg(
        *[F.avg(v).alias(f"m{i}") for i, v in enumerate(x)],
        *[F.covar_pop(x[i], x[j]).alias(f"s{i}{j}") for i, j in pairs],
    )
    fields = [F.col(f"m{i}") for i in range(3)]
    fields += [(factor * F.col(f"s{i}{j}") + (FLOORS[i] ** 2 if i == j else 0.0)).alias(f"s{i}{j}") for i, j in pairs]
    return sums.select("group", F.struct(*fields).alias("estimate"))


def reject_outliers(statistics: DataFrame, failed: Column, scratch: Scratch | None = None) -> DataFrame:
    """The rows of ``statistics`` with ``base_failed``, ``distance`` and ``kept``.

    ``failed`` marks rows that a plain rule rejects. They take no part in the
    estimates and are never kept. The others are kept up to ``CUTOFF``.
    NULL languages and sources form groups of their own.
    """
    scratch = scratch or Scratch(statistics.sparkSession, "outliers")
    x = ["x0", "x1", "x2"]
    language, of_source = (F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in ("lang", "source"))
    groups = {"language": language, "own_group": F.concat_ws("\u0001", language, of_source)}
    rows = scratch.keep(statistics.withColumns({"base_failed": failed, **groups, **dict(zip(x, _vector()))}), "statistics")
    sound = rows.filter("not base_failed").select(F.explode(F.array("own_group", "language")).alias("group"), *x)
    quartiles = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    spread = sound.groupBy("group").agg(*[F.percentile_approx(v, quartiles, 1000).alias(f"q{i}") for i, v in enumerate(x)])
    # the first estimate has the medians and the quartile ranges of each value, without correlation
    first = [F.col(f"q{i}")[1].alias(f"m{i}") for i in range(3)] + [
        (F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + FLOORS[i] ** 2 if i == j else F.lit(0.0)).alias(f"s{i}{j}")
        for i in range(3)
        for j in range(i, 3)
    ]
    estimate = scratch.keep(spread.select("group", F.struct(*first).alias("estimate")), "estimate-0")
    for step in range(1, CONCENTRATION_STEPS + 1):
        far = sound.join(estimate, "group").withColumn("d", _distance(x, "estimate"))
        limits = far.groupBy("group").agg(F.percentile_approx("d", CENTRAL_SHARE, 1000).alias("limit"))
        central = far.join(limits, "group").filter("d <= limit")
        factor = _consistency(CENTRAL_SHARE) if step == CONCENTRATION_STEPS else 1.0
        estimate = scratch.keep(_moments(central, x, factor), f"estimate-{step}")
    sizes = rows.filter("not base_failed").groupBy("own_group", "language").agg(F.count(F.lit(1)).alias("n"))
    both = sizes.join(estimate.toDF("own_group", "own"), "own_group").join(estimate.toDF("language", "common"), "language")
    drawn = F.struct(
        *[
            ((F.col("n") * F.col(f"own.{v}") + BORROWED * F.col(f"common.{v}")) / (F.col("n") + BORROWED)).alias(v)
            for v in estimate.schema["estimate"].dataType.names
        ]
    )
    estimates = both.select("own_group", drawn.alias("estimate"))
    judged = rows.join(estimates, "own_group", "left").withColumn("distance", _distance(x, "estimate"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= CUTOFF)).select(
        *statistics.columns, "base_failed", "distance", F.coalesce("kept", F.lit(False)).alias("kept")
    )
