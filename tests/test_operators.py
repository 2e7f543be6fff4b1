"""Generic operators on small frames built here, including odd rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crustflow.operators import (
    attach_global_stats,
    blank_to_null,
    counted,
    find_blank_rows,
    pair_join,
    pair_total,
    rename_columns,
    retype_datetime,
    retype_number,
    sentinel_to_null,
    strip_units,
    top_k_counts,
)
from crustflow.functions.numeric import decimal_mean, round_half_away
from crustflow.sources.catalog import append_rows, replace_table


def test_placeholder_operators(spark):
    df = spark.createDataFrame(
        [(1, "null", " "), (2, "NULL ", ""), (3, "x", "\t"), (4, None, "y"), (5, "nullx", "  z ")],
        "k int, a string, b string",
    )
    assert sorted(r.k for r in find_blank_rows(df, "b").collect()) == [1, 2]
    got = {r.k: (r.a, r.b) for r in blank_to_null(sentinel_to_null(df, ["a"]), ["b"]).collect()}
    assert got == {1: (None, None), 2: (None, None), 3: ("x", "\t"), 4: (None, "y"), 5: ("nullx", "  z ")}


def test_unit_and_type_operators(spark):
    df = spark.createDataFrame(
        [("10minutes", "2020-01-01 10:00:00"), ("15 minute", "bad"), ("7.5 mins", None), ("1e3", " 2021-12-31 23:59:59 ")],
        "duration string, pickup string",
    )
    out = rename_columns(
        retype_datetime(retype_number(strip_units(df, "duration", ["minutes", "mins", "minute"]), "duration"), "pickup"),
        {"duration": "duration_min"},
    )
    assert out.columns == ["duration_min", "pickup"]
    rows = out.collect()
    assert [r.duration_min for r in rows] == [10, 15, 8, None]
    assert [r.pickup for r in rows] == [dt.datetime(2020, 1, 1, 10), None, None, dt.datetime(2021, 12, 31, 23, 59, 59)]


def test_pair_counting_equals_raw_join(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d")], "k long, x string")
    right = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "k long")
    raw = left.join(right, "k").groupBy("x").count()
    pairs = pair_join(counted(left, ["k", "x"], "n"), counted(right, ["k"], "m"), "k").groupBy("x").agg(
        F.sum("pairs").alias("count"))
    assert sorted(raw.collect()) == sorted(pairs.collect())
    total = pair_total(left, right, "k", F.when(F.col("x") == "a", 10).otherwise(1))
    assert total.collect() == [(2 * 2 * 10 + 2 * 1 + 1,)]


def test_small_partitions_of_a_pair_join_stay_apart(spark):
    rows = spark.range(1000).withColumn("k", F.col("id") % 100)
    pairs = pair_join(counted(rows, ["k", "id"], "n"), counted(rows, ["k"], "m"), "k")
    assert pairs.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1


def test_attach_global_stats(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (6.0,)], "x double")
    stats = df.agg(F.avg("x").alias("mean_x"), F.max("x").alias("max_x"))
    out = attach_global_stats(df, stats).select((F.col("x") - F.col("mean_x")).alias("d"), "max_x").collect()
    assert [r.d for r in out] == [-2.0, -1.0, 3.0] and {r.max_x for r in out} == {6.0}


def test_append_rows_by_name_with_coercion(spark):
    base = spark.createDataFrame([(1, dt.date(2021, 1, 1))], "runner_id long, registration_date date")
    replace_table(base, "appended_runners", "operator_tests")
    extra = spark.createDataFrame([("2021-01-03", "2")], "registration_date string, runner_id string")
    table = append_rows(extra, "appended_runners", "operator_tests")
    assert sorted(table.collect()) == [(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 3))]


def test_append_rows_refuses_unreadable_values_before_writing(spark):
    base = spark.createDataFrame([(1, dt.date(2021, 1, 1))], "runner_id long, registration_date date")
    replace_table(base, "checked_runners", "operator_tests")
    extra = spark.createDataFrame([("2", "2021-01-03"), ("x3", None)], "runner_id string, registration_date string")
    with pytest.raises(ValueError, match="1 values of runner_id"):
        append_rows(extra, "checked_runners", "operator_tests")
    assert spark.table("operator_tests.checked_runners").collect() == base.collect()


def test_mean_on_a_rounding_tie_rounds_up(spark):
    # three thirds and 197 zeros: the mean is exactly 0.005
    df = spark.createDataFrame([(1 / 3,)] * 3 + [(0.0,)] * 197, "x double")
    assert df.agg(round_half_away(decimal_mean("x"))).first()[0] == 0.01


def _brute_top(keys, k):
    counts = Counter(x for x in keys if x is not None)
    return [(x, float(n)) for x, n in sorted(counts.items(), key=lambda t: (-t[1], t[0]))[:k]]


def test_top_k_counts_finds_heavy_keys_spread_over_partitions(spark):
    # one key holds a third of the rows, a few more are heavy, a long tail of
    # singletons, NULL keys and two heavy keys tied on their count
    keys = [7] * 3000 + [11] * 400 + [12] * 400 + [13] * 250 + list(range(1000, 5500)) + [None] * 300
    df = spark.createDataFrame([(x,) for x in keys], "c bigint").repartition(16)
    got = top_k_counts(df, "c", 4, alias="n", buckets=50)
    assert [(r.c, r.n) for r in got.collect()] == _brute_top(keys, 4)
    assert got.schema.simpleString() == "struct<c:bigint,n:double>"


def test_top_k_counts_without_frequent_keys_counts_every_key(spark):
    keys = [x % 700 for x in range(7000)] + [3, 3, None]
    df = spark.createDataFrame([(x,) for x in keys], "c bigint").repartition(8)
    got = top_k_counts(df, "c", 5, buckets=20)
    assert [(r.c, r["count"]) for r in got.collect()] == _brute_top(keys, 5)


def test_top_k_counts_with_fewer_keys_than_k(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "c string")
    assert [(r.c, r["count"]) for r in top_k_counts(df, "c", 20).collect()] == [("a", 2.0), ("b", 1.0)]
    empty = spark.createDataFrame([], "c string")
    assert top_k_counts(empty, "c", 3).collect() == []


def test_a_trailing_newline_makes_text_unreadable(spark):
    from crustflow.functions.numeric import parse_number
    from crustflow.functions.time import parse_local_timestamp

    row = spark.range(1).select(
        parse_number(F.lit("12\n")), parse_number(F.lit("12")), parse_local_timestamp(F.lit("2020-01-01 10:00:00\n"))
    ).first()
    assert row[0] is None and row[1] == 12 and row[2] is None
