"""Streams stopped midway, restarted and replayed end with exactly the batch answer."""

from __future__ import annotations

import os
import time
from collections import Counter

from pyspark.sql import functions as F

from crustflow.plans.cleaning.rules import clean_deliveries, quarantined_deliveries
from crustflow.sources.tables import read_raw
from crustflow.streaming import jobs as streaming


def _landing(spark, data_dir, table, folder, files=6):
    """Split a raw table into several files, as a landing folder receives them."""
    path = f"{folder}/{table}"
    read_raw(spark, data_dir, table).repartition(files).write.parquet(path)
    return path


def _stop_after_first_batch(query, timeout=60.0):
    deadline = time.time() + timeout
    while time.time() < deadline:
        if any(p["numInputRows"] > 0 for p in query.recentProgress):
            break
        time.sleep(0.2)
    query.stop()


def _replay_last_batch(checkpoint):
    """Forget the last commit so the restarted query runs that batch again."""
    commits = sorted(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    last = commits[-1]
    os.remove(f"{checkpoint}/commits/{last}")
    if os.path.exists(f"{checkpoint}/commits/.{last}.crc"):
        os.remove(f"{checkpoint}/commits/.{last}.crc")


def test_ingest_survives_stop_restart_and_replay(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    source = _landing(spark, data_dir, "customer_orders", tmp_path)
    target, checkpoint = f"{tmp_path}/lines", f"{tmp_path}/ck"
    first = streaming.start_ingest_order_lines(
        spark, source, target, checkpoint, available_now=False, processing_time="1 second", max_files_per_trigger=1
    )
    _stop_after_first_batch(first)
    partial = streaming.read_ingested_lines(spark, target).count()
    streaming.start_ingest_order_lines(spark, source, target, checkpoint, max_files_per_trigger=2).awaitTermination()
    _replay_last_batch(checkpoint)
    streaming.start_ingest_order_lines(spark, source, target, checkpoint).awaitTermination()
    expected = Counter(read_raw(spark, data_dir, "customer_orders").collect())
    got = Counter(streaming.read_ingested_lines(spark, target).collect())
    assert 0 < partial < sum(expected.values())
    assert got == expected


def test_ingest_rejects_retyped_file(spark, tmp_path):
    source = f"{tmp_path}/landing"
    spark.createDataFrame([(1, "x")], "order_id int, customer_id string").write.parquet(source)
    query = streaming.start_ingest_order_lines(spark, source, f"{tmp_path}/t", f"{tmp_path}/ck")
    try:
        query.awaitTermination()
    except Exception as e:
        assert "order_id" in str(e)
    else:
        raise AssertionError("a file with other column types must be rejected")


def test_running_counts_match_batch_after_restart(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    lines = _landing(spark, data_dir, "customer_orders", tmp_path)
    rows = _landing(spark, data_dir, "runner_orders", tmp_path)
    hourly, hourly_ck = f"{tmp_path}/hourly", f"{tmp_path}/hourly_ck"
    first = streaming.start_hourly_volume(
        spark, lines, hourly, hourly_ck, available_now=False, processing_time="1 second", max_files_per_trigger=1
    )
    _stop_after_first_batch(first)
    streaming.start_hourly_volume(spark, lines, hourly, hourly_ck, max_files_per_trigger=2).awaitTermination()
    _replay_last_batch(hourly_ck)
    streaming.start_hourly_volume(spark, lines, hourly, hourly_ck).awaitTermination()
    batch = (
        read_raw(spark, data_dir, "customer_orders")
        .filter(F.col("order_time").isNotNull())
        .groupBy(F.date_trunc("hour", "order_time").alias("h"))
        .count()
    )
    expected = {r.h: r["count"] for r in batch.collect()}
    got = {r.window_start: r.order_volume for r in streaming.read_hourly_volume(spark, hourly).collect()}
    assert got == expected

    counts, counts_ck = f"{tmp_path}/counts", f"{tmp_path}/counts_ck"
    streaming.start_runner_success_counts(spark, rows, counts, counts_ck, max_files_per_trigger=2).awaitTermination()
    got = {r.runner_id: (r.total_orders_assigned, r.total_orders_delivered)
           for r in streaming.read_runner_success_counts(spark, counts).collect()}
    raw = read_raw(spark, data_dir, "runner_orders")
    assigned = {r.runner_id: r.n for r in raw.groupBy("runner_id").agg(F.count("order_id").alias("n")).collect()}
    assert {k: v[0] for k, v in got.items()} == assigned


def test_totals_are_read_from_the_last_snapshot_on(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr("crustflow.streaming.sinks.SNAPSHOT_EVERY", 2)
    data_dir = f"{data_root}/sf0.001"
    rows = _landing(spark, data_dir, "runner_orders", tmp_path)
    target, checkpoint = f"{tmp_path}/counts", f"{tmp_path}/ck"
    streaming.start_runner_success_counts(spark, rows, target, checkpoint, max_files_per_trigger=1).awaitTermination()
    _replay_last_batch(checkpoint)
    streaming.start_runner_success_counts(spark, rows, target, checkpoint, max_files_per_trigger=1).awaitTermination()
    batches = spark.read.parquet(target)
    newest = batches.agg(F.max("batch_id")).first()[0]
    raw = read_raw(spark, data_dir, "runner_orders").groupBy("runner_id").agg(F.count("order_id").alias("n"))
    expected = {r.runner_id: r.n for r in raw.collect()}
    assert newest >= 4
    snapshot = batches.filter(F.col("batch_id") == newest - newest % 2)
    assert {r.runner_id for r in snapshot.collect()} == set(expected)
    got = streaming.read_runner_success_counts(spark, target).collect()
    assert {r.runner_id: r.total_orders_assigned for r in got} == expected


def test_stream_cleaning_equals_batch_cleaning(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    source = _landing(spark, data_dir, "runner_orders", tmp_path)
    clean, quarantine, ck = f"{tmp_path}/clean", f"{tmp_path}/q", f"{tmp_path}/ck"
    streaming.start_clean_runner_orders(spark, source, clean, quarantine, ck, max_files_per_trigger=2).awaitTermination()
    raw = read_raw(spark, data_dir, "runner_orders")
    got = Counter(spark.read.parquet(clean).drop("batch_id").collect())
    assert got == Counter(clean_deliveries(raw).collect())
    got_q = spark.read.parquet(quarantine).drop("batch_id")
    assert got_q.count() == quarantined_deliveries(raw).count() > 0


def test_registered_stream_jobs_are_rerunnable(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in (streaming.stream_ingest_order_lines, streaming.stream_hourly_volume,
                streaming.stream_runner_success_counts, streaming.stream_clean_runner_orders):
        first = Counter(job(spark, folder).collect())
        second = Counter(job(spark, folder).collect())
        assert first == second and sum(first.values()) > 0


def test_registered_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    for table in ("customer_orders", "runner_orders"):
        read_raw(spark, folder, table).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (streaming.stream_ingest_order_lines, streaming.stream_hourly_volume,
                streaming.stream_runner_success_counts, streaming.stream_clean_runner_orders):
        assert Counter(job(spark, str(tmp_path)).collect()) == Counter(job(spark, folder).collect())


def test_ingest_rejects_a_file_without_a_declared_column(spark, tmp_path):
    source = f"{tmp_path}/landing"
    spark.createDataFrame([(1, 2)], "order_id long, customer_id long").write.parquet(source)
    query = streaming.start_ingest_order_lines(spark, source, f"{tmp_path}/t", f"{tmp_path}/ck")
    try:
        query.awaitTermination()
    except Exception as e:
        assert "missing column" in str(e)
    else:
        raise AssertionError("a file that lacks a column must be rejected")
