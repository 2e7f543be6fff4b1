"""Merkle manifest of a dataset: one root digest, and for every record a witness that ties it to the root.

Records are the leaves of one tree per part of the dataset; the roots of the
parts are the leaves of a last tree. A tree is built by appending: each node
joins the run of eight that is open on its level, and a full run closes into
its parent. Every leaf below an open run holds a partial witness, which grows
by its siblings when the run closes.

Appending is cut at aligned blocks of 4,096 leaves, each built by one task.
The roots of the blocks are appended in the same way, until one root is left;
the witnesses of the block roots then complete those of the leaves below them.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crustflow.llm.support import Scratch, column

ARITY = 8
WITNESS = "array<struct<left:string,right:string>>"


def record_digest(values: list[Column]) -> Column:
    """SHA-256 of a record in lowercase hex: each value as its UTF-8 length, a colon and its text; ``-`` if NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def witness_digest(witness: Column) -> Column:
    """One digest for a whole witness: that of its siblings from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def fold_witness(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf's digest and its witness; equals the manifest's root if both are genuine."""
    return F.aggregate(witness, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


class GrowingTree:
    """A tree of a fixed number of levels that takes its leaves one by one, in order."""

    def __init__(self, levels: int):
        self.levels = levels
        self.open: list[list[tuple[str, list[list]]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str, witnesses: list[list], level: int = 0) -> None:
        """Add a node with the partial witnesses of all leaves below it."""
        self.open[level].append((digest, witnesses))
        if level < self.levels and len(self.open[level]) == ARITY:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for place, (_, witnesses) in enumerate(run):
            siblings = {"left": "".join(digests[:place]), "right": "".join(digests[place + 1 :])}
            for witness in witnesses:
                witness.append(siblings)
        parent = sha256("".join(digests).encode()).hexdigest()
        self.append(parent, [w for _, witnesses in run for w in witnesses], level + 1)

    def finish(self) -> str:
        """Close the runs that are still open, lowest first, and return the root."""
        for level in range(self.levels):
            if self.open[level]:
                self._close(level)
        return self.open[self.levels][0][0]


def _grow(nodes: pa.Table, height: int) -> tuple[str, list[list]]:
    """Root of one block, and the witnesses of its nodes in their order."""
    left, levels = nodes["nodes"][0].as_py(), 0
    while left > 1 and levels < height:
        left, levels = -(-left // ARITY), levels + 1
    tree, witnesses = GrowingTree(levels), []
    for digest in nodes["digest"].to_pylist():
        witnesses.append([])
        tree.append(digest, [witnesses[-1]])
    return tree.finish(), witnesses


def _block(height: int) -> Column:
    return F.floor(F.col("place") / ARITY**height).alias("block")


def _block_roots(nodes: DataFrame, height: int) -> DataFrame:
    """The root of every block, as a node of the level above."""

    def run(key: tuple, block: pa.Table) -> pa.Table:
        root, _ = _grow(block.sort_by("place"), height)
        above = -(-block["nodes"][0].as_py() // ARITY**height)
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "nodes": [above], "digest": [root]})

    columns = nodes.select("tree", "place", "nodes", "digest")
    return columns.groupBy("tree", _block(height)).applyInArrow(run, "tree string, place long, nodes long, digest string")


def _extend(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``nodes`` with their witnesses: first within the block, then that of the block's root in ``above``."""

    def run(block: pa.Table, root: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        _, witnesses = _grow(block, height)
        (rest,), (top,) = root["witness"].to_pylist(), root["top"].to_pylist()
        full = pa.array([w + rest for w in witnesses], pa.list_(pa.struct({"left": pa.string(), "right": pa.string()})))
        return block.append_column("top", pa.array([top] * len(block))).append_column("witness", full)

    pairs = nodes.groupBy("tree", _block(height)).cogroup(above.groupBy("tree", "place"))
    return pairs.applyInArrow(run, StructType([*nodes.schema.fields, *above.select("top", "witness").schema.fields]))


def _placed(leaves: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``leaves`` with ``place`` in their tree, from 0 by ``key``, and ``nodes``, the size of the tree.

    The rows are sorted over all partitions. Each partition counts its rows of
    a tree, and the counts of the partitions before it give its first place.
    """
    stored = scratch.keep(leaves.withColumn("mark", F.monotonically_increasing_id()), name)
    order = [F.col("tree"), F.col("key").asc_nulls_first(), F.col("digest"), F.col("mark")]
    spread = stored.repartitionByRange(*order).sortWithinPartitions(*order).drop("mark")
    ordered = scratch.keep(spread.withColumn("at", F.monotonically_increasing_id()), f"{name}-sorted")
    piece = F.shiftright("at", 33).alias("piece")
    pieces = ordered.groupBy("tree", piece).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    up_to = F.sum("n").over(Window.partitionBy("tree").orderBy("piece"))
    starts = pieces.select(
        "tree",
        "piece",
        (up_to - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("nodes"),
    )
    placed = ordered.withColumn("piece", piece).join(starts, ["tree", "piece"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("piece", "at", "shift", "key")


def _levels(nodes: DataFrame, height: int, scratch: Scratch, name: str) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of those and so on, up to one root for each tree."""
    levels = [nodes]
    left = nodes.agg(F.max("nodes")).first()[0] or 0
    while len(levels) == 1 or left > 1:
        levels.append(scratch.keep(_block_roots(levels[-1], height), f"{name}-{len(levels)}"))
        left = -(-left // ARITY**height)
    return levels


def _witnesses(levels: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The lowest level with full witnesses, from those of the highest one."""
    for nodes in levels[-2::-1]:
        above = _extend(nodes, above, height)
    return above


def merkle_manifest(rows: DataFrame, digest: str, part: str, order: str, block_levels: int = 4) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``witness``; columns of these names are replaced.

    ``digest`` names the column with each record's digest, which must not be
    NULL. Each value of ``part`` has a tree of its own, NULL included, whose
    leaves ascend by ``order``, NULL first, then by digest. Parts are ordered by
    the bytes of their name, NULL first. Repeated records are leaves of their
    own. A tree of one leaf has that leaf as its root. ``witness`` has one
    entry per level up to ``root``, with the joined digests of the siblings to
    the ``left`` and ``right``. Blocks have ``8 ** block_levels`` leaves. An empty table gives an empty result.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "witness")]
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), column(rows, part).cast("string")), F.lit("")).alias("tree"),
        column(rows, order).alias("key"),
        column(rows, digest).alias("digest"),
        F.struct(*[column(rows, c) for c in kept]).alias("row"),
    )
    parts = _levels(_placed(leaves, scratch, "leaves"), block_levels, scratch, "leaves")
    subroots = parts[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("tree").alias("part"), "digest")
    whole = _levels(_placed(subroots, scratch, "parts"), block_levels, scratch, "parts")
    top = whole[-1].select("tree", "place", F.col("digest").alias("top"), F.array().cast(WITNESS).alias("witness"))
    root = top.select("top").first()
    of_parts = _witnesses(whole, top, block_levels).select(
        F.col("part").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("top"), "witness"
    )
    return _witnesses(parts, of_parts, block_levels).select(
        *[F.col("row").getField(c).alias(c) for c in kept],
        F.col("top").alias("subroot"),
        F.lit(root and root["top"]).cast("string").alias("root"),
        "witness",
    )
