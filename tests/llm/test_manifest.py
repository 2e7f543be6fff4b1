"""The manifest against a plain construction of the same trees in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from crustflow.llm.jobs import document_manifest
from crustflow.llm.manifest import fold_witness, merkle_manifest, record_digest, witness_digest


def joined(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root and, for each leaf, its siblings from the lowest level up."""
    siblings, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for own, (_, below) in enumerate(run):
                for leaf in below:
                    siblings[leaf] += [d for i, (d, _) in enumerate(run) if i != own]
            above.append((joined(*[d for d, _ in run]), [leaf for _, below in run for leaf in below]))
        nodes = above
    return nodes[0][0], siblings


def record(*values) -> str:
    parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return sha256("".join(parts).encode()).hexdigest()


def expected(rows: list[tuple]) -> dict:
    """(subroot, root, digest of siblings) by leaf, for (key, part) rows."""
    parts: dict = {}
    for key, part in rows:
        parts.setdefault(part, []).append((key is not None, key or 0, record(key, part)))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: plain_tree([leaf for *_, leaf in sorted(parts[p])]) for p in names}
    root, tops = plain_tree([trees[p][0] for p in names])
    return {
        leaf: (trees[p][0], root, joined(*trees[p][1][i], *tops[names.index(p)]))
        for p in names
        for i, (*_, leaf) in enumerate(sorted(parts[p]))
    }


@pytest.mark.parametrize("block_levels", [1, 2, 4])
def test_manifest_equals_plain_trees(spark, block_levels):
    # with small blocks, their roots fill several levels of blocks
    rows = [(i, "en") for i in range(70)] + [(i, None) for i in range(9)] + [(7, "é"), (None, "z"), (3, "z"), (-4, "z")]
    docs = spark.createDataFrame(rows, "id long, lang string").repartition(5)
    leaves = docs.withColumn("leaf", record_digest([F.col("id"), F.col("lang")]))
    found = merkle_manifest(leaves, "leaf", "lang", "id", block_levels).withColumns(
        {"proof": witness_digest(F.col("witness")), "folded": fold_witness(F.col("leaf"), F.col("witness"))}
    ).collect()
    assert len(found) == len(rows)
    assert {r.leaf: (r.subroot, r.root, r.proof) for r in found} == expected(rows)
    assert all(r.folded == r.root for r in found)


def test_one_record_is_its_own_root(spark):
    one = spark.createDataFrame([(1, None, record(1))], "id long, lang string, leaf string")
    (row,) = merkle_manifest(one, "leaf", "lang", "id").collect()
    assert row.leaf == row.subroot == row.root and row.witness == []


def test_repeated_rows_empty_tables_and_clashing_columns(spark):
    schema = "id long, lang string, leaf string, root string, place int, `a.b` int, tree string, row string, top int"
    row = (1, "en", record(1), "old", 5, 6, "x", "y", 7)
    docs = spark.createDataFrame([row] * 20, schema)
    found = merkle_manifest(docs, "leaf", "lang", "id").collect()
    assert len(found) == 20 and {r.root for r in found} == {plain_tree([record(1)] * 20)[0]}
    assert {(r.place, r["a.b"], r.tree, r.row, r.top) for r in found} == {(5, 6, "x", "y", 7)}
    assert merkle_manifest(docs.limit(0), "leaf", "lang", "id").collect() == []


def test_altered_documents_are_found(spark, tmp_path):
    texts = ["Caps", "no caps", None, "", "É only", "x" * 100_000 + "Y"]
    rows = [(i, text, "en", "s", 1) for i, text in enumerate(texts * 5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    from zlib import crc32

    for row in document_manifest(spark, str(tmp_path)).collect():
        text = rows[row.doc_id][1] or ""
        altered = crc32(str(row.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in text)
        assert row.verified != altered
