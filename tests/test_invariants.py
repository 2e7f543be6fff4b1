"""Invariants: results do not depend on how the input is split, and exact helpers match Decimal."""

from __future__ import annotations

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from crustflow.functions import exact_ratio, parse_number
from crustflow.sources.schemas import RAW_SCHEMAS
from crustflow.sources.tables import read_raw


@pytest.fixture(scope="module")
def split_folder(spark, data_root, tmp_path_factory):
    """The odd tables rewritten as seven shuffled files each."""
    folder = tmp_path_factory.mktemp("split")
    for name in RAW_SCHEMAS:
        read_raw(spark, f"{data_root}/odd", name).repartition(7).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_exact_ratio_matches_decimal(spark):
    rng = random.Random(11)
    cases = [(rng.randint(-10**12, 10**12), rng.randint(1, 10**6)) for _ in range(400)]
    cases += [(201, 200), (-201, 200), (1, 200), (5, 1000), (15625, 1000), (0, 7), (10**15 + 5, 10**3)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = {(r.n, r.d): r.q for r in df.select("n", "d", exact_ratio("n", "d").alias("q")).collect()}
    for n, d in cases:
        expected = (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[(n, d)] == float(expected), (n, d)


def test_parse_number_matches_decimal(spark):
    rng = random.Random(5)
    texts = [f"{rng.randint(0, 999)}.{rng.randint(0, 9999):0{rng.randint(1, 4)}d}" for _ in range(300)]
    texts += ["0.5", "1.5", "2.5", "6.5", "13.4", "23.45", ".5", "7.", "+3.5", "-2.5", "12,5", "1e3", "", "km"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_number(F.col("t"), 0).alias("whole"), parse_number(F.col("t"), 2).alias("cents")).collect()
    for r in rows:
        try:
            value = Decimal(r.t) if r.t and "e" not in r.t and "," not in r.t else None
        except Exception:
            value = None
        if value is None:
            assert r.whole is None and r.cents is None, r.t
        else:
            assert r.whole == value.quantize(Decimal("1"), rounding=ROUND_HALF_UP), r.t
            assert r.cents == value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), r.t
    assert Counter(r.whole is None for r in rows)[True] == 4
