from __future__ import annotations

import datetime as dt
import os

import pytest

from crustflow.session import local_session
from crustflow.sources.schemas import RAW_SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = local_session(
        cores=4,
        shuffle_partitions=8,
        extra_conf={"spark.sql.warehouse.dir": str(root / "warehouse")},
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(root / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def write_tables(spark, folder, tables: dict[str, list[tuple]]) -> str:
    """Write raw tables with their declared schemas as ``<folder>/<name>.parquet``."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# A ten-order sample with every placeholder spelling: 14 pizza lines,
# 4 couriers, 2 pizzas and 12 toppings. These are the sample rows of the
# legacy scripts, whose answers to every question are known.
SEED_TABLES = {
    "runners": [
        (1, dt.date(2021, 1, 1)),
        (2, dt.date(2021, 1, 3)),
        (3, dt.date(2021, 1, 8)),
        (4, dt.date(2021, 1, 15)),
    ],
    "customer_orders": [
        (1, 101, 1, "", "", ts("2020-01-01 18:05:02")),
        (2, 101, 1, "", "", ts("2020-01-01 19:00:52")),
        (3, 102, 1, "", "", ts("2020-01-02 23:51:23")),
        (3, 102, 2, "", None, ts("2020-01-02 23:51:23")),
        (4, 103, 1, "4", "", ts("2020-01-04 13:23:46")),
        (4, 103, 1, "4", "", ts("2020-01-04 13:23:46")),
        (4, 103, 2, "4", "", ts("2020-01-04 13:23:46")),
        (5, 104, 1, "null", "1", ts("2020-01-08 21:00:29")),
        (6, 101, 2, "null", "null", ts("2020-01-08 21:03:13")),
        (7, 105, 2, "null", "1", ts("2020-01-08 21:20:29")),
        (8, 102, 1, "null", "null", ts("2020-01-09 23:54:33")),
        (9, 103, 1, "4", "1, 5", ts("2020-01-10 11:22:59")),
        (10, 104, 1, "null", "null", ts("2020-01-11 18:34:49")),
        (10, 104, 1, "2, 6", "1, 4", ts("2020-01-11 18:34:49")),
    ],
    "runner_orders": [
        (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
        (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
        (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
        (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
        (5, 3, "2020-01-08 21:10:57", "10", "15", None),
        (6, 3, "null", "null", "null", "Restaurant Cancellation"),
        (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
        (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
        (9, 2, "null", "null", "null", "Customer Cancellation"),
        (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
    ],
    "pizza_names": [(1, "Meatlovers"), (2, "Vegetarian")],
    "pizza_recipes": [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")],
    "pizza_toppings": [
        (1, "Bacon"),
        (2, "BBQ Sauce"),
        (3, "Beef"),
        (4, "Cheese"),
        (5, "Chicken"),
        (6, "Mushrooms"),
        (7, "Onions"),
        (8, "Pepperoni"),
        (9, "Peppers"),
        (10, "Salami"),
        (11, "Tomatoes"),
        (12, "Tomato Sauce"),
    ],
}


@pytest.fixture(scope="session")
def seed_dir(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("seed"), SEED_TABLES)
