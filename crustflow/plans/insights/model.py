"""Cancellation model: predict from hour, weekday and size whether an order will be cancelled.

Orders are reduced to one feature row each (hour and weekday of the first
order time, pizzas on the order) and labelled from their delivery rows:
cancelled when rows exist and none succeeded, delivered when one did. Orders
never dispatched carry no label; they are scored but not trained on.

Training uses Spark ML's logistic regression, whose optimiser aggregates
gradients across partitions, on one-hot hour and weekday plus the log of
the order size. Classes are weighted inversely to their frequency because
cancellations are rare. Every order is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crustflow.functions.time import iso_weekday
from crustflow.plans.cleaning.rules import is_delivered
from crustflow.sources.tables import RawTables

FEATURE_COLUMNS = ("hour_of_day", "weekday", "pizzas")


def order_features(co: DataFrame, ro: DataFrame) -> DataFrame:
    """(order_id, hour_of_day, weekday, pizzas, cancelled) per order; hour and weekday are NULL without an order time."""
    lines = co.select("order_id", "order_time", "pizza_id", F.lit(True).alias("ordered"))
    rows = ro.select("order_id", is_delivered().alias("delivered"))
    orders = (
        lines.unionByName(rows, allowMissingColumns=True)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("order_time").alias("t0"),
            F.count("pizza_id").alias("pizzas"),
            F.max("ordered").alias("ordered"),
            F.max("delivered").alias("delivered"),
        )
    )
    return orders.filter("ordered").select(
        "order_id",
        F.hour("t0").alias("hour_of_day"),
        iso_weekday("t0").alias("weekday"),
        "pizzas",
        F.when(F.col("delivered").isNotNull(), (~F.col("delivered")).cast("int")).alias("cancelled"),
    )


def _estimator() -> Pipeline:
    encoder = OneHotEncoder(
        inputCols=["hour_slot", "weekday_slot"], outputCols=["hour_vec", "weekday_vec"], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=["hour_vec", "weekday_vec", "log_pizzas"], outputCol="features")
    model = LogisticRegression(
        featuresCol="features", labelCol="cancelled", weightCol="weight", maxIter=100, regParam=1e-4
    )
    return Pipeline(stages=[encoder, assembler, model])


def _prepared(features: DataFrame) -> DataFrame:
    """Add the model's inputs; a missing hour or weekday is a category of its own."""
    return features.withColumns(
        {
            "log_pizzas": F.log1p(F.col("pizzas").cast("double")),
            "hour_slot": F.coalesce("hour_of_day", F.lit(24)),
            "weekday_slot": F.coalesce("weekday", F.lit(0)),
        }
    )


def train_cancellation_model(features: DataFrame) -> PipelineModel:
    """Fit the pipeline on labelled orders with inverse-frequency class weights."""
    labelled = _prepared(features).filter(F.col("cancelled").isNotNull())
    rate = labelled.agg(F.avg("cancelled").alias("rate"))
    weighted = labelled.withColumn(
        "weight",
        F.when(F.col("cancelled") == 1, F.lit(0.5) / rate.select("rate").scalar()).otherwise(
            F.lit(0.5) / (F.lit(1.0) - rate.select("rate").scalar())
        ),
    ).persist()
    try:
        return _estimator().fit(weighted)
    finally:
        weighted.unpersist()


def score_orders(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Cancellation score (class-balanced probability) and 0/1 prediction per order."""
    scored = model.transform(_prepared(features).withColumn("weight", F.lit(1.0)))
    return scored.select(
        "order_id",
        "hour_of_day",
        "weekday",
        "pizzas",
        "cancelled",
        vector_to_array("probability")[1].alias("cancel_score"),
        F.col("prediction").cast("int").alias("predicted_cancelled"),
    )


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on every labelled order of a data folder and score every order; without labelled orders scores are NULL."""
    raw = RawTables(spark, data_dir)
    features = order_features(raw.customer_orders, raw.runner_orders)
    if features.filter("cancelled is not null").isEmpty():
        nothing = {"cancel_score": F.lit(None).cast("double"), "predicted_cancelled": F.lit(None).cast("int")}
        return features.select("order_id", "hour_of_day", "weekday", "pizzas", "cancelled").withColumns(nothing)
    return score_orders(train_cancellation_model(features), features)
