"""Declared schemas of the raw and clean tables.

Every column is nullable and no table declares a key: order lines may repeat,
delivery rows may be exported twice, and couriers may sign up twice.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BIGINT = T.LongType()
STRING = T.StringType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    # one row per ordered pizza; modifiers are comma lists of topping ids
    "customer_orders": _schema(
        ("order_id", BIGINT),
        ("customer_id", BIGINT),
        ("pizza_id", BIGINT),
        ("exclusions", STRING),
        ("extras", STRING),
        ("order_time", T.TimestampNTZType()),
    ),
    # one row per dispatched order; the three measures are exported as text
    "runner_orders": _schema(
        ("order_id", BIGINT),
        ("runner_id", BIGINT),
        ("pickup_time", STRING),
        ("distance", STRING),
        ("duration", STRING),
        ("cancellation", STRING),
    ),
    "runners": _schema(("runner_id", BIGINT), ("registration_date", T.DateType())),
    "pizza_names": _schema(("pizza_id", BIGINT), ("pizza_name", STRING)),
    "pizza_recipes": _schema(("pizza_id", BIGINT), ("toppings", STRING)),
    "pizza_toppings": _schema(("topping_id", BIGINT), ("topping_name", STRING)),
}

RAW_TABLE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

CLEAN_RUNNER_ORDERS_SCHEMA = _schema(
    ("order_id", BIGINT),
    ("runner_id", BIGINT),
    ("pickup_time", T.TimestampNTZType()),
    ("distance_km", T.IntegerType()),
    ("duration_min", T.IntegerType()),
    ("cancellation", STRING),
)

CLEAN_RUNNER_ORDERS_LOSSLESS_SCHEMA = _schema(
    ("order_id", BIGINT),
    ("runner_id", BIGINT),
    ("pickup_time", T.TimestampNTZType()),
    ("distance_km", T.DecimalType(9, 2)),
    ("duration_min", T.IntegerType()),
    ("cancellation", STRING),
)

JUNCTION_SCHEMA = _schema(("pizza_id", BIGINT), ("topping_id", BIGINT))
