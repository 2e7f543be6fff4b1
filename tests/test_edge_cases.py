"""Cases the sample lacks: placeholder spellings, unreadable measures, empty lists and tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crustflow.functions import exact_ratio, parse_local_timestamp, whole_minutes_between
from crustflow.operators import linear_fit, list_positions, list_to_junction, pearson, update_where
from crustflow.plans.cleaning import jobs as cleaning
from crustflow.plans.cleaning.rules import clean_deliveries, clean_order_lines, quarantined_deliveries
from crustflow.plans.deliveries import metrics as deliveries
from crustflow.plans.orders import metrics as orders
from crustflow.sources.schemas import RAW_SCHEMAS
from tests.conftest import SEED_TABLES, ts, write_tables


def _ro(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["runner_orders"])


def test_cancellation_spellings_and_units(spark):
    rows = [
        (1, 1, "2020-01-01 10:00:00", "6.5km", "0", "NULL"),
        (2, 1, "2020-01-01 10:00:00", " 20km ", "10minutes", "Null"),
        (3, 1, "2020-01-01 10:00:00", "far", "12,5", "   "),
        (4, 1, "not a time", "12,5km", "25mins", " Restaurant Cancellation "),
        (5, 1, "2020-02-30 10:00:00", "7 km", "15 minute", "\tnull"),
    ]
    clean = {r.order_id: r for r in clean_deliveries(_ro(spark, rows)).collect()}
    assert [clean[i].cancellation for i in (1, 2, 3)] == [None, None, None]
    assert clean[4].cancellation == " Restaurant Cancellation "
    assert clean[5].cancellation == "\tnull"  # a tab is data, not padding
    assert (clean[1].distance_km, clean[2].distance_km, clean[3].distance_km) == (7, 20, None)
    assert (clean[1].duration_min, clean[2].duration_min, clean[3].duration_min) == (0, 10, None)
    assert clean[4].pickup_time is None and clean[5].pickup_time is None
    lossless = {r.order_id: r for r in clean_deliveries(_ro(spark, rows), lossless=True).collect()}
    assert float(lossless[1].distance_km) == 6.5
    bad = {r.order_id: r.unreadable_columns for r in quarantined_deliveries(_ro(spark, rows)).collect()}
    assert bad == {3: ["distance", "duration"], 4: ["pickup_time", "distance"], 5: ["pickup_time"]}


def test_zero_duration_gives_no_speed(spark, tmp_path):
    tables = dict(SEED_TABLES)
    tables["runner_orders"] = [(1, 1, "2020-01-01 18:15:34", "20km", "0", None)]
    folder = write_tables(spark, tmp_path, tables)
    assert [r.speed for r in deliveries.delivery_speed(spark, folder).collect()] == [None]


def test_list_splitting(spark):
    df = spark.createDataFrame(
        [(1, None), (2, ""), (3, "7,"), (4, "7,,8"), (5, "7, 7"), (6, " 12 ,x, 3a,4 ")], "k long, s string"
    )
    counts = {r.k: r["count"] for r in list_to_junction(df, "k", "s").groupBy("k").count().collect()}
    assert counts == {3: 1, 4: 2, 5: 2, 6: 2}
    positions = sorted((r.k, r.pos, r.topping_id) for r in list_positions(df, "k", "s").collect())
    assert positions == [(3, 1, 7), (4, 1, 7), (4, 3, 8), (5, 1, 7), (5, 2, 7), (6, 1, 12), (6, 4, 4)]


def test_modifier_cleaning_rules(spark):
    co = spark.createDataFrame(
        [
            (1, 1, 1, "4", "", None),
            (2, 1, 1, "null", "1", None),
            (3, 1, 1, " ", "2, 6", None),
            (4, 1, 1, "2, 6", "1, 4", None),
            (5, 1, 1, "NULL", " Null ", None),
        ],
        RAW_SCHEMAS["customer_orders"],
    )
    once = clean_order_lines(co)
    got = {r.order_id: (r.exclusions, r.extras) for r in once.collect()}
    assert got == {1: (None, None), 2: (None, "1"), 3: (None, None), 4: ("2, 6", "1, 4"), 5: (None, None)}
    assert sorted(clean_order_lines(once).collect()) == sorted(once.collect())


def test_update_where_sees_old_row(spark):
    df = spark.createDataFrame([(1, "a", "b"), (2, None, "c")], "k int, x string, y string")
    out = update_where(df, F.col("x") == "a", {"x": F.col("y"), "y": F.col("x")})
    assert sorted(out.collect()) == sorted([(1, "b", "a"), (2, None, "c")])


def test_minutes_and_rounding(spark):
    row = spark.range(1).select(
        whole_minutes_between(F.lit(ts("2020-01-01 10:01:20")), F.lit(ts("2020-01-01 10:00:00"))).alias("early"),
        whole_minutes_between(F.lit(ts("2020-01-01 10:00:00")), F.lit(ts("2020-01-01 10:00:59"))).alias("short"),
        exact_ratio(F.lit(201), F.lit(200)).alias("tie"),
        exact_ratio(F.lit(-201), F.lit(200)).alias("negative_tie"),
        exact_ratio(F.lit(1), F.lit(0)).alias("zero"),
        parse_local_timestamp(F.lit(" 2020-03-08 02:30:00 ")).alias("gap"),
    ).first()
    assert (row.early, row.short) == (-1, 0)
    assert (row.tie, row.negative_tie, row.zero) == (1.01, -1.01, None)
    assert row.gap == dt.datetime(2020, 3, 8, 2, 30)


def test_statistics_degenerate_inputs(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    flat = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    assert pearson(one, "x", "y").first()[0] is None
    assert pearson(flat, "x", "y").first()[0] is None
    fit = linear_fit(flat, "x", "y").first()
    assert (fit.slope, fit.intercept, fit.r_squared, fit.n) == (0.0, 2.0, None, 3)
    line = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (4.0, 9.0)], "x double, y double")
    fit = linear_fit(line, "x", "y").first()
    assert abs(fit.slope - 2.0) < 1e-12 and abs(fit.intercept - 1.0) < 1e-12 and abs(fit.r_squared - 1) < 1e-12


def test_anchor_before_dates(spark, tmp_path):
    tables = dict(SEED_TABLES)
    tables["runners"] = [(1, dt.date(2020, 12, 31)), (1, dt.date(2020, 12, 31)), (2, None)]
    folder = write_tables(spark, tmp_path, tables)
    got = {r.week: r.signup_count for r in deliveries.signups_by_anchored_week(spark, folder).collect()}
    assert got == {dt.date(2020, 12, 25): 1}


def test_empty_tables(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {name: [] for name in RAW_SCHEMAS})
    assert orders.pizzas_ordered(spark, folder).first()[0] == 0
    assert orders.orders_delivered(spark, folder).first()[0] == 0
    assert orders.delivered_with_changes(spark, folder).first()[0] == 0
    assert deliveries.duration_range(spark, folder).first()[0] is None
    assert orders.delivered_by_pizza(spark, folder).count() == 0
    assert orders.largest_delivered_order(spark, folder).count() == 0
    assert deliveries.pearson_exact(spark, folder).first()[0] is None
    assert deliveries.prep_size_correlation(spark, folder).first()[0] is None


def test_same_instant_orders(spark, tmp_path):
    tables = dict(SEED_TABLES)
    t = ts("2020-01-01 12:00:00")
    tables["customer_orders"] = [(1, 1, 1, None, None, t), (2, 2, 1, None, None, t), (2, 2, 2, None, None, t)]
    tables["runner_orders"] = [(1, 1, "2020-01-01 12:10:00", "5", "10", None),
                               (2, 1, "2020-01-01 12:10:00", "5", "10", None)]
    folder = write_tables(spark, tmp_path, tables)
    assert [r.pizzas_ordered for r in orders.order_sizes(spark, folder).collect()] == [3]
    assert [(r.order_id, r.pizzas) for r in orders.largest_delivered_order(spark, folder).collect()] == [(2, 2)]


def test_load_rejects_retyped_column(spark, tmp_path):
    write_tables(spark, tmp_path, SEED_TABLES)
    spark.createDataFrame([(1, "2021-01-01")], "runner_id long, registration_date string").write.mode(
        "overwrite").parquet(f"{tmp_path}/runners.parquet")
    try:
        cleaning.load_raw_tables(spark, str(tmp_path), namespace="rejected_load")
    except ValueError as e:
        assert "registration_date" in str(e)
    else:
        raise AssertionError("a retyped column must fail the load")
    assert not spark.catalog.tableExists("rejected_load.customer_orders")


def test_rerun_replaces_tables(spark, seed_dir):
    first = cleaning.refresh_clean_tables(spark, seed_dir, namespace="rerun").collect()
    second = cleaning.refresh_clean_tables(spark, seed_dir, namespace="rerun").collect()
    assert sorted(first) == sorted(second)
    assert {r.table_name: r.row_count for r in second} == {
        "customer_orders_clean": 14, "runner_orders_clean": 10, "pizza_toppings_junc": 14}
    loaded = cleaning.load_raw_tables(spark, seed_dir, namespace="rerun")
    loaded = cleaning.load_raw_tables(spark, seed_dir, namespace="rerun")
    assert {r.table_name: r.row_count for r in loaded.collect()}["customer_orders"] == 14


def test_minutes_do_not_depend_on_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(
            whole_minutes_between(F.lit(ts("2021-03-14 02:41:28")), F.lit(ts("2021-03-14 03:02:00"))).alias("gap"),
            whole_minutes_between(F.lit(ts("2021-11-07 01:30:00")), F.lit(ts("2021-11-07 01:50:00"))).alias("fold"),
        ).first()
        assert (row.gap, row.fold) == (20, 20)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_describe_columns_lists_stored_schema(spark, seed_dir):
    rows = cleaning.describe_columns(spark, seed_dir).collect()
    assert len(rows) == 20
    got = {(r.table_name, r.column_name): (r.ordinal, r.data_type) for r in rows}
    assert got[("customer_orders", "order_time")] == (6, "timestamp_ntz")
    assert got[("runner_orders", "distance")] == (4, "string")
    assert got[("runners", "registration_date")] == (2, "date")
    assert {t for t, _ in got} == set(RAW_SCHEMAS)


def test_load_copies_rows_unchanged(spark, data_root):
    from collections import Counter

    from crustflow.sources.tables import read_raw

    folder = f"{data_root}/odd"
    cleaning.load_raw_tables(spark, folder, namespace="round_trip")
    for name in RAW_SCHEMAS:
        stored = spark.table(f"round_trip.{name}")
        assert stored.schema == RAW_SCHEMAS[name]
        assert Counter(stored.collect()) == Counter(read_raw(spark, folder, name).collect())
