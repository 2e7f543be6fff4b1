"""Remove repeated passages: every byte covered by a long string that also starts elsewhere.

All suffixes of a corpus do not fit a shuffle, so the text is first cut at
content-defined anchors. The anchor of a window of ``length`` bytes is the
leftmost smallest hash of its short strings, so equal windows have equal
anchors. Neighbouring windows with one anchor form a segment. A window can
only repeat in segments of the same anchor, and most anchors occur once.

* Of every different segment whose anchor occurs again, one copy is put into a
  suffix array, or two if the segment itself repeats. Two-stage sorting sorts only
  the suffixes that are smaller than their successors and induces the others by a
  scan over the buckets of first bytes. Common prefixes of neighbours then show the
  windows that repeat, and what holds for one copy of a segment holds for all.
* An anchor with very many different segments is not gathered. Its windows are
  hashed and counted one by one, which pre-aggregates and spreads over tasks.

Long texts are cut into overlapping blocks, so no task holds more than a few
blocks until the kept text is put together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crustflow.llm.support import Scratch, column

#: Length of the strings that anchors are chosen from.
GRAM = 32
#: Windows of a text in one block, and bytes that are cut into segments, or sorted, at a time.
BLOCK = 1 << 20
#: Different segments of one anchor that are sorted together, at most.
SORTED_SEGMENTS = 2000
#: Never a byte of UTF-8 text; stands between texts.
BREAK = b"\xff"


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes, position by position."""
    out = a * np.uint64(0x9E3779B97F4A7C15) + b
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def _eights(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number; zeros follow the end."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(raw)]
    return np.ascontiguousarray(rows).view(">u8").ravel().astype(np.uint64)


def string_hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` >= 8 bytes from each position on."""
    size, hashed = 8, _mix(_eights(raw), np.uint64(0))
    while 2 * size <= length:
        hashed = _mix(hashed[:-size], hashed[size:])
        size *= 2
    rest = length - size
    return _mix(hashed[:-rest], hashed[rest:]) if rest else hashed


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the first smallest value, by its upper 40 bits, in each window of ``width`` of at most 2**24 values."""
    place = np.uint64((1 << 24) - 1)
    least, size = (values & ~place) | np.arange(len(values), dtype=np.uint64), 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[step:], least[:-step])
        size += step
    return (least & place).astype(np.int64)


def segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text, start, windows, gram, anchor, content) of every segment of some texts.

    ``windows`` is how many windows start in the segment, which therefore
    spans ``windows + length - 1`` bytes; ``gram`` is where in it the string
    lies that gave the anchor.
    """
    joined = BREAK.join(texts)
    raw = np.frombuffer(joined, np.uint8)
    if len(raw) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    hashes = string_hashes(raw, GRAM)
    at = leftmost_minima(hashes, length - GRAM + 1)
    # windows that reach over the end of their text do not count
    owner = np.repeat(np.arange(len(texts)), sizes + 1)[: len(at)]
    whole = np.arange(len(at)) + length <= (begins + sizes)[owner]
    anchor = np.where(whole, at, -1)
    cuts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    counts = np.diff(np.append(cuts, len(anchor)))
    real = anchor[cuts] >= 0
    cuts, counts = cuts[real], counts[real]
    content = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b]) for a, b in zip(cuts.tolist(), (cuts + counts + length - 1).tolist())),
        np.uint64,
        len(cuts),
    )
    text = owner[cuts]
    return text, cuts - begins[text], counts, anchor[cuts] - cuts, hashes[anchor[cuts]].view(np.int64), content.view(np.int64)


def bounded_hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on, or of those up to the next break if that comes first."""
    n, base = len(raw), 0x9E3779B97F4A7C15
    stops = np.append(np.flatnonzero(raw == BREAK[0]) + 1, n)
    ends = np.repeat(stops, np.diff(stops, prepend=0))
    powers = np.cumprod(np.full(n, base, np.uint64))
    back = np.cumprod(np.full(n, pow(base, -1, 1 << 64), np.uint64))
    values = _mix(np.arange(256, dtype=np.uint64), np.uint64(1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[raw] * powers)])
    return (sums[np.minimum(np.arange(n) + length, ends)] - sums[:-1]) * back


def suffix_order(raw: np.ndarray, eights: np.ndarray, prints: np.ndarray, depth: int, wanted: np.ndarray) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` bytes or those up to the next break, in two stages.

    The suffixes that ``wanted`` marks are among them, and those of the others that these are induced from.
    ``prints`` are the bounded hashes of that depth.
    """
    n = len(raw)
    # a suffix is smaller than its successor if the first byte that differs from the next one is smaller than it
    step = np.sign(np.diff(raw.astype(np.int16), append=-1)).astype(np.int8)
    where = np.where(step != 0, np.arange(n), n - 1)
    smaller = step[np.minimum.accumulate(where[::-1])[::-1]] > 0

    direct = np.flatnonzero(smaller)
    # a wanted suffix needs the next one sorted directly, which may lie behind the last wanted one of its stretch
    needed = wanted[direct]
    behind = np.searchsorted(direct, np.flatnonzero(np.diff(wanted.astype(np.int8), append=0) < 0))
    needed[behind[behind < len(direct)]] = True
    direct = direct[needed]
    direct = direct[np.argsort(eights[direct])]
    keys = eights[direct]
    group = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]])) if len(direct) else direct
    tied = np.arange(len(direct))
    for offset in range(8, depth, 5):
        # go on with groups of suffixes that are equal so far but differ later, by the next five bytes; the group
        # fills the rest of the key
        whole = prints[direct[tied]]
        differ = group[1:][(group[1:] == group[:-1]) & (whole[1:] != whole[:-1])]
        if not len(differ):
            break
        mixed = np.zeros(group[-1] + 1, bool)
        mixed[differ] = True
        tied, group = tied[mixed[group]], group[mixed[group]]
        suffixes = direct[tied]
        ahead = suffixes + offset
        keys = np.where(ahead < n, eights[np.minimum(ahead, n - 1)] >> np.uint64(24), np.uint64(0))
        keys |= group.astype(np.uint64) << np.uint64(40)
        order = np.argsort(keys)
        direct[tied] = suffixes[order]
        keys = keys[order]
        group = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]]))

    first = np.searchsorted(raw[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[raw[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        # suffixes larger than their successor: those induced from smaller buckets, then runs of this byte
        found = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        larger, level = [found], found
        while len(level):
            level = level[level > 0] - 1
            level = level[raw[level] == byte]
            larger.append(level)
        bucket = np.concatenate([*larger, direct[first[byte] : first[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[raw[before] > byte]
        if len(before):
            heads = raw[before]
            order = np.argsort(heads, kind="stable")
            before, heads = before[order], heads[order]
            ends = np.flatnonzero(np.append(heads[1:] != heads[:-1], True)) + 1
            for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
                waiting[heads[start]].append(before[start:end])
    return np.concatenate(out)


def repeated_windows(contents: list[bytes], windows: np.ndarray, length: int) -> list[np.ndarray]:
    """For each segment, which of its windows also start in another place of these segments."""
    joined = BREAK.join(contents) + BREAK
    raw = np.frombuffer(joined, np.uint8)
    begins = np.cumsum([0, *(len(c) + 1 for c in contents[:-1])])
    counted = np.zeros(len(raw), bool)
    for begin, count in zip(begins.tolist(), windows.tolist()):
        counted[begin : begin + count] = True
    prints = bounded_hashes(raw, length)
    order = suffix_order(raw, _eights(raw), prints, length, counted)
    order = order[counted[order]]
    # neighbours in order have a common prefix of the whole length if its hashes are equal
    cluster = np.cumsum(np.diff(prints[order], prepend=prints[order[:1]]) != 0)
    again = np.zeros(len(raw), bool)
    again[order[np.bincount(cluster)[cluster] > 1]] = True
    return [again[b : b + c] for b, c in zip(begins.tolist(), windows.tolist())]


def _table(columns: dict[str, tuple[list, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], list(columns))


def _blocks(docs: DataFrame, length: int) -> DataFrame:
    """(id, print, block, text): the texts in blocks by their first byte, which overlap so that each window is whole in one."""
    first = F.explode(F.sequence(F.lit(0), F.octet_length("text") - length, F.lit(BLOCK))).alias("block")
    return docs.select("id", "print", "text", first).select(
        "id", "print", "block", F.substring("text", F.col("block") + 1, F.lit(BLOCK + length - 1)).alias("text")
    )


def _cut_blocks(blocks: DataFrame, length: int) -> DataFrame:
    """The segments of all blocks; ``start`` counts from the start of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints, begins = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(3))
            texts, first, size = [], 0, 0
            for row, text in enumerate([*batch.column(3), None]):
                if text is None or size > BLOCK:
                    if texts:
                        which, start, count, gram, anchor, content = segments(texts, length)
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(anchor, pa.int64()),
                                pa.array(content, pa.int64()),
                                pa.array(ids[first + which], pa.int64()),
                                pa.array(prints[first + which], pa.int64()),
                                pa.array((begins[first + which] + start).astype(np.int32), pa.int32()),
                                pa.array(count.astype(np.int32), pa.int32()),
                                pa.array(gram.astype(np.int32), pa.int32()),
                            ],
                            ["anchor", "content", "id", "print", "start", "windows", "gram"],
                        )
                    texts, first, size = [], row, 0
                if text is not None:
                    texts.append(text.as_buffer().to_pybytes())
                    size += len(texts[-1])

    return blocks.mapInArrow(run, "anchor long, content long, id long, print long, start int, windows int, gram int")


PART = {
    "anchor": pa.int64(),
    "content": pa.int64(),
    "windows": pa.int32(),
    "gram": pa.int32(),
    "copied": pa.bool_(),
    "large": pa.bool_(),
    "bytes": pa.binary(),
}


def _with_content(blocks: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Rows of ``wanted`` with the bytes of their segments. A block's list is bounded by its length."""
    wanted = wanted.withColumn("block", F.col("start") - F.col("start") % BLOCK)
    lists = wanted.groupBy("id", "print", "block").agg(
        F.collect_list(F.struct("anchor", "content", "windows", "gram", "copied", "large", (F.col("start") - F.col("block")).alias("at"))).alias(
            "wanted"
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows, size = [], 0
            for key, text, parts in zip(zip(*(batch.column(c).to_pylist() for c in range(3))), batch.column(3), batch.column(4)):
                if key == last:  # a repeated row
                    continue
                last, raw = key, text.as_buffer().to_pybytes()
                for p in parts.as_py():
                    at = p.pop("at")
                    rows.append((*p.values(), raw[at : at + p["windows"] + length - 1]))
                size += len(raw)
                if size > BLOCK:
                    yield _table(dict(zip(PART, zip(zip(*rows), PART.values()))))
                    rows, size = [], 0
            if rows:
                yield _table(dict(zip(PART, zip(zip(*rows), PART.values()))))

    return blocks.join(lists, ["id", "print", "block"]).select("id", "print", "block", "text", "wanted").mapInArrow(
        run, "anchor long, content long, windows int, gram int, copied boolean, large boolean, bytes binary"
    )


def may_repeat(rows: list[tuple[int, int, bytes]], length: int) -> list[bool]:
    """Whether each (anchor, gram, bytes) segment can share a window with another one.

    A window has half of what it holds beside the anchor's string on one side
    of it, at least. Two segments that share a window therefore agree on that
    much text before the string or behind it.
    """
    half = (length - GRAM) // 2

    def sides(row: tuple[int, int, bytes]) -> list[tuple]:
        anchor, gram, text = row
        before = [(anchor, -1, text[gram - half : gram])] if gram >= half else []
        end = gram + GRAM + half
        return before + ([(anchor, 1, text[gram + GRAM : end])] if end <= len(text) else [])

    both = [sides(row) for row in rows]
    seen = Counter(side for own in both for side in own)
    return [any(seen[side] > 1 for side in own) for own in both]


def _sorted_repeats(parts: DataFrame, length: int) -> DataFrame:
    """(anchor, content, first, last) repeated window of segments, by suffix arrays over blocks that hold whole anchors."""

    def found(rows: list[tuple]) -> pa.RecordBatch:
        out = []
        if rows:
            twice = rows + [r for r in rows if r[4]]
            marks = repeated_windows([r[-1] for r in twice], np.array([r[2] for r in twice]), length)
            for row, own in zip(rows, marks):
                at = np.flatnonzero(own)
                if len(at):
                    out.append((row[0], row[1], at[0], at[-1]))
        columns = zip(*out) if out else [()] * 4
        return _table(dict(zip(("anchor", "content", "first", "last"), zip(columns, [pa.int64()] * 2 + [pa.int32()] * 2))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, anchor, group = [], 0, None, {}

        def close() -> int:
            rows = list(group.values())
            may = may_repeat([(r[0], r[3], r[-1]) for r in rows], length)
            kept = [r for r, other in zip(rows, may) if other or r[4]]
            block.extend(kept)
            group.clear()
            return sum(len(r[-1]) * (1 + r[4]) for r in kept)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != anchor:
                    size += close()
                    anchor = row[0]
                    if size > BLOCK:
                        yield found(block)
                        block, size = [], 0
                group[row[1]] = row
        close()
        yield found(block)

    ordered = parts.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.select("anchor", "content", "windows", "gram", "copied", "bytes").mapInArrow(run, REPEATS)


REPEATS = "anchor long, content long, first int, last int"


def _counted_repeats(parts: DataFrame, length: int) -> DataFrame:
    """The same by a count of every window's hash, for anchors with very many segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                pieces = [b.as_buffer().to_pybytes() for b in part.column(4)]
                raw = np.frombuffer(BREAK.join(pieces), np.uint8)
                windows = part.column(3).to_numpy()
                begins = np.cumsum([0, *(len(p) + 1 for p in pieces[:-1])])
                row = np.repeat(np.arange(len(pieces)), windows)
                offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
                hashes = string_hashes(raw, length)[begins[row] + offset].view(np.int64)
                own = part.select(["anchor", "content", "copied"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(offset.astype(np.int32)), pa.array(hashes)],
                    ["anchor", "content", "copied", "offset", "hash"],
                )

    columns = ("anchor", "content", "copied", "windows", "bytes")
    each = parts.select(*columns).mapInArrow(run, "anchor long, content long, copied boolean, offset int, hash long")
    again = each.groupBy("anchor", "hash").agg(F.count(F.lit(1)).alias("n"), F.max("copied").alias("copied"))
    again = again.filter("n > 1 or copied").select("anchor", "hash")
    return each.join(again, ["anchor", "hash"]).groupBy("anchor", "content").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")
    )


def repeated_spans(docs: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """(id, print, start, end) byte spans covered by repeated windows, one per segment at most; spans may overlap and touch.

    ``docs`` has id, print (a hash of the text) and text as binary. All
    windows of a segment hold its anchor, so those that repeat cover one span.
    """
    blocks = _blocks(docs, length)
    cut = scratch.keep(_cut_blocks(blocks, length), "segments")
    often = cut.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    shared = scratch.keep(cut.join(often, "anchor"), "shared")
    scratch.drop("segments")
    contents = scratch.keep(
        shared.groupBy("anchor", "content").agg(
            (F.count(F.lit(1)) > 1).alias("copied"), F.min(F.struct("id", "print", "start", "windows", "gram")).alias("one")
        ),
        "contents",
    )
    variants = contents.groupBy("anchor").agg((F.count(F.lit(1)) > SORTED_SEGMENTS).alias("large"))
    compared = contents.join(variants, "anchor").select("anchor", "content", "copied", "one.*", "large")
    parts = scratch.keep(_with_content(blocks, compared, length), "compared")
    repeats = _sorted_repeats(parts.filter("not large"), length).unionByName(_counted_repeats(parts.filter("large"), length))
    spans = scratch.keep(
        shared.join(repeats, ["anchor", "content"]).select(
            "id", "print", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end")
        ),
        "spans",
    )
    for finished in ("shared", "contents", "compared"):
        scratch.drop(finished)
    return spans


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of spans that are sorted by start."""
    reach = np.maximum.accumulate(ends)
    gap = starts[1:] > reach[:-1]
    some = [True] * min(1, len(starts))
    return starts[np.concatenate([some, gap]).astype(bool)], reach[np.concatenate([gap, some]).astype(bool)]


def remove_repeats(
    docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text", scratch: Scratch | None = None
) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) of every whole text as UTF-8 bytes.

    ``removed`` lists the maximal removed (start, end) byte runs and ``kept``
    is what remains, which may end within a character. A byte goes if a string
    of ``length`` bytes that also starts anywhere else covers it, the same
    document and overlapping strings included; strings are judged on the
    input. NULL and empty texts have nothing to remove. A repeated row is a
    copy of the other one, so both go if long enough.
    """
    scratch = scratch or Scratch(docs.sparkSession, "passages")
    content = F.coalesce(column(docs, text), F.lit(""))
    rows = docs.select(
        column(docs, doc_id).cast("long").alias("doc_id"),
        F.coalesce(column(docs, doc_id).cast("long"), F.lit(-(2**63))).alias("id"),
        F.xxhash64(content).alias("print"),
        content.cast("binary").alias("text"),
    )
    spans = (
        repeated_spans(rows.filter(F.octet_length("text") >= length), length, scratch)
        .groupBy("id", "print")
        .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), removed_type, pa.binary())
            return _table(dict(zip(("doc_id", "n_bytes", "removed", "kept"), zip(zip(*rows), kinds))))

        for batch in batches:
            rows, size = [], 0
            for one, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                raw, starts, ends = memoryview(text.as_buffer()), [], []
                if found.is_valid:
                    starts, ends = (c.tolist() for c in merged(*(found.values.field(f).to_numpy() for f in ("start", "end"))))
                kept = b"".join(raw[a:b] for a, b in zip([0, *ends], [*starts, len(raw)]))
                rows.append((one, len(raw), [{"start": a, "end": b} for a, b in zip(starts, ends)], kept))
                size += len(raw)
                if size > BLOCK:
                    yield table(rows)
                    rows, size = [], 0
            if rows:
                yield table(rows)

    removed_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return rows.join(spans, ["id", "print"], "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary"
    )
