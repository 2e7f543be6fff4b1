"""New exports: schema checks of every part file, and merging deliveries. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from crustflow.plans.cleaning.rules import clean_deliveries
from crustflow.plans.cleaning.upsert import append_order_lines, merge_deliveries, with_position
from crustflow.sources.catalog import replace_table
from crustflow.sources.schemas import RAW_SCHEMAS
from crustflow.sources.tables import SchemaMismatch, read_raw
from crustflow.streaming import jobs as streaming

RUNNERS = "runner_id long, registration_date date"


@pytest.mark.parametrize(
    ("columns", "problem"),
    [("runner_id long", "missing column registration_date"), ("runner_id string, registration_date date", "runner_id is string")],
)
def test_one_bad_part_file_among_several_is_found(spark, tmp_path, columns, problem):
    path = f"{tmp_path}/with space/runners.parquet"
    spark.createDataFrame([(i, None) for i in range(6)], RUNNERS).repartition(3).write.parquet(path)
    assert read_raw(spark, f"{tmp_path}/with space", "runners", validate=True).count() == 6
    spark.createDataFrame([], columns).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match=problem):
        read_raw(spark, f"{tmp_path}/with space", "runners", validate=True)


def test_ingest_rejects_one_part_file_with_an_undeclared_column(spark, tmp_path):
    source = f"{tmp_path}/landing"
    lines = spark.createDataFrame([(1, 2, 3, None, None, None)], RAW_SCHEMAS["customer_orders"])
    lines.write.parquet(source)
    lines.selectExpr("*", "1 AS tip").write.mode("append").parquet(source)
    query = streaming.start_ingest_order_lines(spark, source, f"{tmp_path}/target", f"{tmp_path}/checkpoint")
    with pytest.raises(Exception, match="undeclared column tip"):
        query.awaitTermination()


def test_merge_keeps_the_last_exported_state_of_an_order(spark, tmp_path):
    schema = RAW_SCHEMAS["runner_orders"]

    def row(order, minutes, reason=None):
        return (order, 7, "2021-01-01 10:00:00", "5km", minutes, reason)

    stored = clean_deliveries(spark.createDataFrame([row(1, "10"), row(2, "11"), row(2, "11"), row(None, "12")], schema))
    export = [row(2, "20 mins"), row(3, "30"), row(2, None, "Customer Cancellation"), row(None, "40"), row(None, "41")]
    spark.createDataFrame(export, schema).coalesce(1).write.parquet(f"{tmp_path}/runner_orders.parquet")
    merged = merge_deliveries(stored, with_position(read_raw(spark, str(tmp_path), "runner_orders")))
    got = sorted(((r.order_id or 0, r.duration_min or 0, r.cancellation) for r in merged.collect()), key=str)
    assert got == [(0, 12, None), (0, 40, None), (0, 41, None), (1, 10, None), (2, 0, "Customer Cancellation"), (3, 30, None)]


def test_exported_lines_are_appended_by_name(spark):
    schema = RAW_SCHEMAS["customer_orders"]
    replace_table(spark.createDataFrame([(1, 2, 3, " ", "4", None)], schema), "lines", "export_tests")
    names = [f"{c} string" for c in reversed(schema.names)]
    export = spark.createDataFrame([("2021-07-01 09:00:00.5", " null ", None, "3", None, "9")] * 2, ", ".join(names))
    table = append_order_lines(export, "export_tests", "lines")
    assert table.count() == 3 and table.filter("order_id = 9 AND exclusions IS NULL AND extras = ' null '").count() == 2


def test_merging_an_export_twice_changes_nothing(spark, tmp_path):
    rows = [(None, 7, "2021-01-01 10:00:00", "5km", "10", None), (4, 7, None, None, None, None), (None, None, None, None, None, None)]
    spark.createDataFrame(rows, RAW_SCHEMAS["runner_orders"]).write.parquet(f"{tmp_path}/runner_orders.parquet")
    export = with_position(read_raw(spark, str(tmp_path), "runner_orders"))
    once = merge_deliveries(clean_deliveries(export.limit(0)), export)
    assert sorted(map(str, merge_deliveries(once, export).collect())) == sorted(map(str, once.collect()))
    assert once.count() == 3
