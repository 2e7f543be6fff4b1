"""The stages of the corpus pipeline, on made-up documents."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import STAGES, drop_near_duplicates
from tests.llm.test_text_operators import sentence


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(6)
    repeated, unnamed, shared, single, copied, other = (sentence(rng, 80) for _ in range(6))
    rows = [(5, repeated)] * 3
    rows += [(None, unnamed)] * 2
    rows += [(None, shared), (2, shared), (7, shared), (7, single)]
    rows += [(9, copied), (8, copied), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    expected = [(5, repeated), (None, unnamed), (2, shared), (7, single), (8, copied), (None, other)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert drop_near_duplicates(spark, docs.limit(0), "").count() == 0


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stages_keep_columns_they_do_not_know(spark, tmp_path, name, stage):
    rng = random.Random(7)
    texts = [sentence(rng, 60) for _ in range(12)]
    rows = [(i, t, "en", "a", len(t), i, f"s{i}", 2 * i, -i, None) for i, t in enumerate(texts)]
    rows += [(None, None, None, None, None, None, None, None, None, None), (20, "", "de", None, 0, 1, "", 1, 1, "x")]
    unknown = ["size", "_spans", "_copy", "a.b", "row"]
    types = ["long", "string", "long", "long", "string"]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(
        f"`{c}` {t}" for c, t in zip(unknown, types)
    )
    docs = spark.createDataFrame(rows, schema).repartition(2)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, i % 2) for i in range(12)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = stage(spark, docs, str(tmp_path))
    if stage is not STAGES[-1][1]:
        assert found.columns == docs.columns
        before = {r.doc_id: r[5:] for r in docs.collect()}
        assert all(before[r.doc_id] == r[5:] for r in found.collect())
    found.collect()
    assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
