"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors are turned by a fixed random rotation and cut into blocks of a
few dimensions. Two vectors within a squared distance are, in at least one
block, within that block's share of it. Each block is range-joined on a grid
over its first dimensions: a vector lives in one cell and visits every cell
within the block's radius. A cell's vectors are divided further along all
dimensions of the block before they are compared. Candidates from all blocks
are checked by their exact cosine.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crustflow.llm.components import connected_components
from crustflow.llm.support import Scratch, column

BLOCK = 8
GRID_DIMENSIONS = 3
#: Cell width in block radii; wider cells mean fewer visits and more comparisons.
CELL_RADII = 3.0
#: Residents or visitors compared in one task, at most; fuller cells are dealt out in tiles.
TILE = 4000
#: Rows that are not worth dividing further.
LEAF = 32


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero, and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors in double precision."""

    def product(x: Column, y: Column) -> Column:
        terms = F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double"))
        return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)

    return product(a, b) / F.sqrt(product(a, a) * product(b, b))


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))[0]


def _places(vectors: np.ndarray, budget: float) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool, np.ndarray]]:
    """(block, rows, cells, resident, sub-vectors) of all vectors in all blocks."""
    size = vectors.shape[1]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = unit @ _rotation(size)
    everyone = np.arange(len(vectors))
    for block, start in enumerate(range(0, size, BLOCK)):
        part = turned[:, start : start + BLOCK]
        radius = (budget * part.shape[1] / size) ** 0.5 + 1e-6
        grid = part[:, :GRID_DIMENSIONS]
        width = CELL_RADII * radius
        home = np.floor(grid / width).astype(np.int64)
        yield block, everyone, _cell(home), True, part
        low, high = np.floor((grid - radius) / width).astype(np.int64), np.floor((grid + radius) / width).astype(np.int64)
        # cells are wider than two radii, so a vector reaches one neighbour per dimension at most
        for side in itertools.product((0, 1), repeat=grid.shape[1]):
            away = np.array(side, bool)
            rows = np.flatnonzero((low != high)[:, away].all(axis=1))
            yield block, rows, _cell(np.where(away, high, low)[rows]), False, part[rows]


def _cell(grid: np.ndarray) -> np.ndarray:
    return (grid + (1 << 20)) @ (1 << (21 * np.arange(grid.shape[1], dtype=np.int64)))


def near_blocks(x: np.ndarray, y: np.ndarray, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows of x, rows of y) to compare, so that every pair within ``radius`` is in one of them.

    ``x`` is halved along its longest side, down to a few rows or to the
    radius, and each part meets only the rows of ``y`` around it. So the
    comparisons grow more slowly than the product of both sizes.
    """
    open_parts = [(np.arange(len(x)), np.arange(len(y)))]
    while open_parts:
        i, j = open_parts.pop()
        low, high = x[i].min(axis=0), x[i].max(axis=0)
        j = j[((y[j] >= low - radius) & (y[j] <= high + radius)).all(axis=1)]
        side = (high - low).argmax()
        if len(j) and len(i) > LEAF and high[side] - low[side] > radius:
            lower = x[i, side] <= (low[side] + high[side]) / 2
            open_parts += [(i[lower], j), (i[~lower], j)]
        elif len(j):
            yield from ((i[at : at + 500], j) for at in range(0, len(i), 500))


def candidate_pairs(vectors: DataFrame, budget: float, scratch: Scratch) -> DataFrame:
    """(a, b) with a < b: rows of one group whose distance in some block is within its share of ``budget``.

    ``vectors`` has group, id and vector. The vectors are usable and of one length
    per group, and the group's name starts with that length and a colon.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["vector"].map(len)):
                matrix = np.stack(rows["vector"].to_numpy()).astype(float)
                ids, groups = rows["id"].to_numpy(), rows["group"].to_numpy()
                for block, who, cell, resident, part in _places(matrix, budget):
                    packed = [p.tobytes() for p in part.astype("<f8")]
                    yield pd.DataFrame(
                        {"group": groups[who], "block": block, "cell": cell, "resident": resident, "id": ids[who], "part": packed}
                    )

    placed = scratch.keep(
        vectors.select("group", "id", "vector").mapInPandas(
            place, "group string, block int, cell long, resident boolean, id long, part binary"
        ),
        "placed",
    )
    cells = placed.groupBy("group", "block", "cell").agg(
        F.count_if("resident").alias("residents"), F.count_if(~F.col("resident")).alias("visitors")
    )
    cells = cells.filter("residents > 0 and visitors > 1").select(
        "group", "block", "cell", F.ceil(F.greatest("residents", "visitors") / TILE).cast("int").alias("tiles")
    )
    own = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    tiled = placed.join(cells, ["group", "block", "cell"]).withColumn("other", other).select(
        "group",
        "block",
        "cell",
        F.when(F.col("resident"), own).otherwise(F.col("other")).alias("row"),
        F.when(F.col("resident"), F.col("other")).otherwise(own).alias("col"),
        "resident",
        "id",
        "part",
    )

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        dimensions = int(key[0].split(":", 1)[0])
        here, there = rows[rows["resident"]], rows[~rows["resident"]]
        found = [np.zeros((0, 2), np.int64)]
        if len(here) and len(there):
            x, y = (np.frombuffer(b"".join(side["part"]), "<f8").reshape(len(side), -1) for side in (here, there))
            x_ids, y_ids = here["id"].to_numpy(), there["id"].to_numpy()
            most = budget * (x.shape[1] / dimensions + 1e-6)
            for i, j in near_blocks(x, y, most**0.5):
                squares = (x[i] ** 2).sum(axis=1)[:, None] + (y[j] ** 2).sum(axis=1) - 2 * x[i] @ y[j].T
                a, b = np.nonzero((squares <= most) & (x_ids[i, None] < y_ids[j]))
                found.append(np.stack([x_ids[i[a]], y_ids[j[b]]], axis=1))
        pairs = np.concatenate(found)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return tiled.groupBy("group", "block", "cell", "row", "col").applyInPandas(compare, "a long, b long").distinct()


def near_duplicate_vectors(
    vectors: DataFrame,
    cosine_at_least: float = 0.98,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scratch: Scratch | None = None,
) -> DataFrame:
    """(vec_id, n_links, component_id) for every row.

    Rows link when their labels and lengths are equal, the label is not NULL,
    and their cosine reaches the limit. ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest id reachable. Equal
    vectors are compared once and counted as often as they occur. Unusable
    vectors (NULL, zero, or with a NULL or non-finite component) link with nothing.
    """
    scratch = scratch or Scratch(vectors.sparkSession, "vectors")
    rows = vectors.select(
        column(vectors, vec_id).cast("long").alias("vec_id"),
        column(vectors, vector).alias("vector"),
        column(vectors, label).cast("string").alias("label"),
    )
    rows = rows.withColumn(
        "group", F.when(usable(F.col("vector")), F.concat_ws(":", F.size("vector"), F.when(F.col("label").isNotNull(), F.col("label"))))
    ).withColumn("group", F.when(F.col("label").isNotNull(), F.col("group")))
    distinct = scratch.keep(
        rows.filter("group is not null and vec_id is not null")
        .groupBy("group", "vector")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "distinct",
    )
    pairs = candidate_pairs(distinct, 2 * (1 - cosine_at_least), scratch)
    left = distinct.select(F.col("id").alias("a"), F.col("vector").alias("x"), F.col("copies").alias("a_copies"))
    right = distinct.select(F.col("id").alias("b"), F.col("vector").alias("y"), F.col("copies").alias("b_copies"))
    links = scratch.keep(
        pairs.join(left, "a").join(right, "b").filter(cosine(F.col("x"), F.col("y")) >= cosine_at_least).select(
            "a", "b", "a_copies", "b_copies"
        ),
        "links",
    )
    degrees = (
        links.select(F.col("a").alias("id"), F.col("b_copies").alias("n"))
        .unionByName(links.select(F.col("b").alias("id"), F.col("a_copies").alias("n")))
        .groupBy("id")
        .agg(F.sum("n").alias("linked"))
    )
    groups = connected_components(links.select("a", "b"), scratch).withColumnRenamed("node", "id")
    known = distinct.join(degrees, "id", "left").join(groups, "id", "left").select(
        "group",
        "vector",
        (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    return rows.join(known, ["group", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
