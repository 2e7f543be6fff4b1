"""Approximate answers within their stated bounds, and the model on held-out orders."""

from __future__ import annotations

import math
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from crustflow.plans.cleaning.rules import clean_deliveries
from crustflow.plans.insights import analytics as insights
from crustflow.plans.insights import model
from crustflow.sources.tables import RawTables


def test_approx_distinct_customers_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    co = RawTables(spark, folder).customer_orders.filter(
        F.col("customer_id").isNotNull() & F.col("order_time").isNotNull())
    exact = {r.month: r.n for r in co.groupBy(F.date_format("order_time", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {r.month: r.approx_customers for r in insights.approx_distinct_customers_by_month(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_quantiles_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    kept = clean_deliveries(RawTables(spark, folder).runner_orders).filter(
        F.col("runner_id").isNotNull() & F.col("cancellation").isNull() & F.col("duration_min").isNotNull())
    values = {}
    for r in kept.select("runner_id", "duration_min").collect():
        values.setdefault(r.runner_id, []).append(r.duration_min)
    for r in insights.approx_duration_quantiles_by_runner(spark, folder).collect():
        v = sorted(values[r.runner_id])
        n = len(v)
        assert r.deliveries == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(rank - target) <= slack for rank in ranks), (r.runner_id, q, got)


def test_approx_top_customers_bounds(spark, data_root):
    folder = os.path.join(data_root, "odd")
    co = RawTables(spark, folder).customer_orders.filter(
        F.col("customer_id").isNotNull() & F.col("pizza_id").isNotNull())
    exact = {r.customer_id: r["count"] for r in co.groupBy("customer_id").count().collect()}
    top = insights.approx_top_customers(spark, folder).collect()
    c20 = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    got = {r.customer_id for r in top}
    assert len(top) <= 20
    assert [r.approx_pizzas for r in top] == sorted((r.approx_pizzas for r in top), reverse=True)
    assert all(abs(r.approx_pizzas - exact[r.customer_id]) <= 0.01 * exact[r.customer_id] for r in top)
    assert {c for c, n in exact.items() if n > 1.01 * c20} <= got
    assert not {c for c in got if exact[c] < 0.99 * c20}


def test_cancellation_model_beats_chance_on_held_out_orders(spark, data_root):
    raw = RawTables(spark, os.path.join(data_root, "sf0.01"))
    features = model.order_features(raw.customer_orders, raw.runner_orders)
    labelled = features.filter(F.col("cancelled").isNotNull())
    train, test = labelled.randomSplit([0.7, 0.3], seed=7)
    fitted = model.train_cancellation_model(train)
    scored = model.score_orders(fitted, test).withColumn("label", F.col("cancelled").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_score", labelCol="label").evaluate(scored)
    assert auc > 0.6, auc
    everything = model.score_orders(fitted, features)
    assert everything.count() == features.count()
