"""SimHash fingerprints and exact near-duplicate groups by covering locality-sensitive hashing.

Each of the 64 bit positions gets a non-zero vector over GF(2) of radius + 1
coordinates. For every non-zero vector v there is one table, keyed by the
fingerprint bits whose vector has an odd product with v. The vectors of any
``radius`` positions leave some v orthogonal to all of them, so two fingerprints
within the radius share the key of at least one table: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crustflow.llm.components import connected_components
from crustflow.llm.support import Scratch, column

BITS = 64
SEED = 42
#: Buckets with more distinct fingerprints are split by a second round of tables.
LARGE_BUCKET = 4096


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of a text's lower-cased word shingles, as a signed integer."""
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    hashed = xxhash.xxh64_intdigest
    values = np.fromiter(
        (hashed(line[a:b], SEED) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())),
        np.uint64,
        len(words) - size + 1,
    )
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(values), 8192):
        part = values[at : at + 8192].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * ones > len(values), bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every whole text. NULL texts and texts without a word get 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or "", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(column(docs, doc_id).cast("long").alias("doc_id"), column(docs, text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(radius: int, bits: list[int] | None = None) -> list[int]:
    """2^(radius+1) - 1 masks over the positions ``bits`` (all, if not given), signed; each keeps about half of them."""
    count, masks = 2 ** (radius + 1) - 1, []
    for v in range(1, count + 1):
        chosen = [at for i, at in enumerate(range(BITS) if bits is None else bits) if (1 + i % count & v).bit_count() % 2]
        mask = sum(1 << at for at in chosen)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def split_masks(radius: int) -> list[list[int]]:
    """For each covering mask, its bits together with those of every covering mask over the bits that it leaves free.

    Two fingerprints of one bucket differ only in free bits, so a pair within
    the radius shares the key of at least one of these finer masks.
    """
    masks = covering_masks(radius)
    return [[m | finer for finer in covering_masks(radius, [i for i in range(BITS) if not m >> i & 1])] for m in masks]


def _table_keys(fp: Column, masks: list[Column]) -> Column:
    """One (table, mask, key) per mask."""
    return F.explode(
        F.array(*[F.struct(F.lit(i).alias("table"), m.alias("mask"), fp.bitwiseAND(m).alias("key")) for i, m in enumerate(masks)])
    )


def _link_buckets(rows: DataFrame, radius: int) -> DataFrame:
    """(a, b) links that connect all fingerprints of a bucket that are within the radius.

    A search from each unlinked member finds its neighbours among the members
    not reached yet, so a bucket of n gives at most n - 1 links, not all pairs.
    """

    def bucket_links(members: np.ndarray) -> Iterator[tuple[int, int]]:
        rest = np.unique(members)
        while len(rest) > 1:
            waiting, rest = [rest[0]], rest[1:]
            while waiting and len(rest):
                one = waiting.pop()
                near = np.bitwise_count((rest ^ one).view(np.uint64)) <= radius
                if near.any():
                    found, rest = rest[near], rest[~near]
                    waiting.extend(found)
                    for other in found.tolist():
                        yield int(one), other

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, held = None, []

        def packed(pairs: list) -> pa.RecordBatch:
            a, b = zip(*pairs) if pairs else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            bucket = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
            values = batch.column(3).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((bucket[:, 1:] != bucket[:, :-1]).any(axis=0)) + 1
            pairs: list = []
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)]):
                if start == end:
                    continue
                key = tuple(bucket[:, start].tolist())
                if key != open_key:
                    if held:
                        pairs += bucket_links(np.concatenate(held))
                    open_key, held = key, []
                held.append(values[start:end])
            yield packed(pairs)
        if held:
            yield packed(list(bucket_links(np.concatenate(held))))

    ordered = rows.repartition("table", "mask", "key").sortWithinPartitions("table", "mask", "key")
    return ordered.select("table", "mask", "key", "fp").withColumn("table", F.col("table").cast("long")).mapInArrow(
        run, "a long, b long"
    )


def near_duplicates(prints: DataFrame, radius: int = 4, scratch: Scratch | None = None) -> DataFrame:
    """(doc_id, fingerprint, component_id) for (doc_id, fingerprint) rows.

    Fingerprints link at ``radius`` or fewer differing bits; ``component_id``
    is the smallest id reachable over links, itself included. Texts that share
    a fingerprint count once in the search, so groups of copies cost one row.
    Only fingerprints that share a table's bits with another go further. A
    bucket with very many of them is dealt out again by about half of its free
    bits in each of a second set of tables, so no task receives it whole. An
    empty table gives an empty result. Rows with a NULL id get the component of their
    fingerprint, NULL if no other row has an id.
    """
    spark = prints.sparkSession
    scratch = scratch or Scratch(spark, "simhash")
    prints = scratch.keep(prints, "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    masks = [F.lit(m).cast("long") for m in covering_masks(radius)]
    fp = F.col("fingerprint")
    members = Window.partitionBy("table", "key")
    shared = scratch.keep(
        distinct.select(fp.alias("fp"), _table_keys(fp, masks).alias("t"))
        .select("fp", "t.table", "t.mask", "t.key")
        .withColumn("n", F.count(F.lit(1)).over(members))
        .filter("n > 1"),
        "shared",
    )
    small = shared.filter(F.col("n") <= LARGE_BUCKET).select("table", "mask", "key", "fp")
    finer = [F.element_at(F.array(*[F.lit(m).cast("long") for m in of_all]), F.col("table") + 1) for of_all in zip(*split_masks(radius))]
    large = shared.filter(F.col("n") > LARGE_BUCKET).select("fp", _table_keys(F.col("fp"), finer).alias("t"))
    large = large.select("t.table", "t.mask", "t.key", "fp")
    groups = connected_components(_link_buckets(small.unionByName(large), radius), scratch)
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = scratch.keep(named, "named")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    components = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
