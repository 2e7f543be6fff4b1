"""Align the tokens of two tokenizers over a corpus, and count which tokens stand for the same text.

Both tokenizers cut the same bytes. Two tokens are linked if their byte ranges
overlap, and where both end at the same byte a group of tokens ends. A first
pass collects the distinct pairs of linked ids. A minimal perfect hash gives
each pair a place in a dense vector; tasks count in vectors of their own, which
are summed in a tree. A second pass aligns every document again and looks up
how many documents of the corpus hold each of its links.

The distinct pairs are bounded by the vocabularies, not by the corpus. They are
counted in ranges of the first tokenizer's ids, so that a vector stays small.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crustflow.llm.bpe import WORD_PATTERN, byte_alphabet
from crustflow.llm.perfect_hash import PerfectHash
from crustflow.llm.support import Scratch, column

#: Pairs counted at once; their keys and counts take 16 bytes each in every Python worker.
PAIRS_AT_ONCE = 4_000_000
TEXTS_AT_ONCE = 1024
#: Words, and characters in them, that a worker remembers before it starts anew.
WORDS_HELD, LETTERS_HELD = 500_000, 1 << 25
WORDS_JOINED = 256
#: Vectors summed by one task, and entries of a vector in one row.
FAN_IN, STRETCH = 16, 1 << 17
#: An id takes 24 bits of a pair.
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1
#: What is known of a word or text; a tokenizer that changes it spoils it.
FACTS = ("n_a", "n_b", "n_groups", "n_links", "spoilt", "n_best", "count_sum")
LINKS, SPOILT = FACTS.index("n_links"), FACTS.index("spoilt")
#: Where a word starts, and a space beside which a text must be cut with care.
WORD_START, WIDE_SPACE = re.compile(r"(?<=\S)(?= )"), re.compile(r" (?:\s|\Z)")
#: In a token's bytes, a space that follows something else.
INNER_SPACE = re.compile(rb"[^ ] ")


class ByteLevel:
    """A byte-level BPE vocabulary in ``tokenizer.json`` form; strings of special tokens are plain text."""

    def __init__(self, definition: bytes):
        model = json.loads(definition)["model"]
        alphabet = byte_alphabet()
        ids = {bytes(alphabet[c] for c in t): i for t, i in model["vocab"].items() if all(c in alphabet for c in t)}
        merged = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        order = [bytes([b]) for b in range(256)] + [bytes(alphabet[c] for c in a + b) for a, b in merged]
        self.id_of_rank = np.array([ids[t] for t in order])
        self.bytes_of = {i: t for t, i in ids.items()}
        self.encoding = tiktoken.Encoding(
            "merges", pat_str=WORD_PATTERN, mergeable_ranks={t: r for r, t in enumerate(order)}, special_tokens={}
        )

    def encode(self, text: str) -> np.ndarray:
        return self.id_of_rank[self.encoding.encode_ordinary(" " + text)]


class Pieces:
    """A SentencePiece model, which puts a space before the text itself."""

    def __init__(self, definition: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        self.space = self.model.piece_to_id("▁")
        self.bytes_of = {
            i: bytes([int(self.model.id_to_piece(i)[1:-1], 16)])
            if self.model.is_byte(i)
            else self.model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.model.get_piece_size())
        }

    def encode(self, text: str) -> np.ndarray:
        # the model puts no space before an empty text
        return np.array(self.model.encode(text) or [self.space])


def widths(tokenizer: ByteLevel | Pieces) -> np.ndarray:
    """Bytes of each token id."""
    out = np.zeros(max(tokenizer.bytes_of) + 1, np.int64)
    out[list(tokenizer.bytes_of)] = [len(t) for t in tokenizer.bytes_of.values()]
    return out


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


class Lexicon:
    """The words that a worker has met, each aligned once.

    A word reaches from one space to the next. Neither tokenizer joins bytes
    across a space that follows something else, so the alignment of a text is
    that of its words. ``measure`` gives two values for each pair of linked ids,
    which are summed by word.
    """

    def __init__(self, first: bytes, second: bytes, measure=None):
        self.both = ByteLevel(first), Pieces(second)
        self.widths = tuple(map(widths, self.both))
        self.separable = not any(INNER_SPACE.search(t) for t in self.both[1].bytes_of.values())
        self.measure = measure
        # each id followed by a comma, a bar or a semicolon
        self.names = [b"%d%c" % (i, mark) for i in range(max(map(len, self.widths))) for mark in b",|;"]
        self.name_sizes = np.array(list(map(len, self.names)))
        self.forget()

    def forget(self) -> None:
        self.number = Numbers()
        self.held = 0
        self.groups: list[bytes] = []
        self.pairs = np.empty(0, np.int64)
        self.facts = np.empty((0, len(FACTS)), np.int64)

    def split(self, text: str) -> list[str]:
        """The words, each without its first space; the text itself has a space before it."""
        if not self.separable:
            return [text]
        spaced = " " + text
        return [w[1:] for w in WORD_START.split(spaced)] if WIDE_SPACE.search(spaced) else text.split(" ")

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of both tokenizers for all words, one after the other, and the bytes of each word.

        A word that a tokenizer changes has no ids and 0 bytes. Words are encoded
        many at a time, and one by one where a token reaches over their ends.
        """
        ids, sizes = ([], []), np.array([len(w.encode()) + 1 for w in words])
        waiting = [(at, min(at + WORDS_JOINED, len(words))) for at in range(0, len(words), WORDS_JOINED)][::-1]
        while waiting:
            start, end = waiting.pop()
            text = " ".join(words[start:end])
            found = [tokenizer.encode(text) for tokenizer in self.both]
            ends = np.cumsum(sizes[start:end])
            # the byte-level tokenizer has a token for every byte, so it never changes a text
            if b"".join(map(self.both[1].bytes_of.__getitem__, found[1].tolist())) == b" " + text.encode():
                cuts = [np.cumsum(wide[i]) for wide, i in zip(self.widths, found)]
                if all((cut[np.searchsorted(cut, ends)] == ends).all() for cut in cuts):
                    for out, i in zip(ids, found):
                        out.append(i)
                    continue
            if end - start > 1:
                waiting += [(at, at + 1) for at in range(start, end)][::-1]
            else:
                sizes[start] = 0
        first, second = (np.fromiter(chain.from_iterable(side), np.int64) for side in ids)
        return first, second, sizes

    def learn(self, words: list[str]) -> None:
        """Align new words, all at once.

        Each pair of overlapping tokens shares exactly one stretch between two neighbouring token ends.
        """
        a, b, sizes = self.encode(words)
        word_ends, ends_a, ends_b = np.cumsum(sizes), np.cumsum(self.widths[0][a]), np.cumsum(self.widths[1][b])
        marks = np.zeros(int(word_ends[-1]) + 1, np.uint8)
        marks[ends_a] = 1
        marks[ends_b] += 2
        ends = np.flatnonzero(marks)
        kind = marks[ends].astype(np.int64)
        passed_a, passed_b = np.cumsum(kind & 1), np.cumsum(kind >> 1)
        pairs = (a[passed_a - (kind & 1)] << ID_BITS) | b[passed_b - (kind >> 1)]
        word, group_end = np.searchsorted(word_ends, ends), kind == 3

        def by_word(at: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(at, values, len(words)).astype(np.int64)

        facts = [by_word(np.searchsorted(word_ends, e)) for e in (ends_a, ends_b)]
        facts += [by_word(word[group_end]), by_word(word), sizes == 0]
        if self.measure:
            facts += [by_word(word, values) for values in self.measure(pairs)]
            self.groups += self.written(a, b, passed_a[group_end], passed_b[group_end], facts[0] + facts[1])
        else:
            facts += [np.zeros(len(words), np.int64)] * 2
        self.pairs = np.concatenate([self.pairs, pairs])
        self.facts = np.concatenate([self.facts, np.stack(facts, axis=1)])

    def written(self, a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray, tokens: np.ndarray) -> list[bytes]:
        """``a1,a2|b1;a3|b2,b3`` for each word, from the tokens up to the end of each group and the tokens of each word."""
        comma, bar, semicolon = range(3)
        mark_a, mark_b = np.full(len(a), comma), np.full(len(b), comma)
        mark_a[to_a - 1], mark_b[to_b - 1] = bar, semicolon
        size_a, size_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.repeat(to_b - size_b, size_a)] = 3 * a + mark_a
        codes[np.arange(len(b)) + np.repeat(to_a, size_b)] = 3 * b + mark_b
        text = b"".join(map(self.names.__getitem__, codes.tolist()))
        ends = np.concatenate([[0], np.cumsum(self.name_sizes[codes])])[np.cumsum(tokens)].tolist()
        return [text[start : end - 1] for start, end in zip([0, *ends], ends)]

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, one after the other, and where each text starts. No text may be empty."""
        if len(self.number) > WORDS_HELD or self.held > LETTERS_HELD:
            self.forget()
        words, known = [self.split(text) for text in texts], len(self.number)
        counts = np.array([len(w) for w in words])
        numbers = np.fromiter(map(self.number.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        new = list(islice(self.number, known, None))
        if new:
            self.learn(new)
            self.held += sum(map(len, new))
        return numbers, np.cumsum(counts) - counts

    def documents_by_pair(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs of linked ids and how many of the texts hold each."""
        numbers, starts = self.read(texts)
        sound = np.add.reduceat(self.facts[numbers, SPOILT], starts) == 0
        text = np.repeat(np.arange(len(texts)), np.diff(starts, append=len(numbers)))
        once = distinct((text[sound[text]] << 32) | numbers[sound[text]])
        text, word = once >> 32, once & 0xFFFFFFFF
        links = self.facts[:, LINKS]
        first, n = np.cumsum(links) - links, links[word]
        at = np.arange(n.sum()) + np.repeat(first[word] - (np.cumsum(n) - n), n)
        held = distinct((np.repeat(text, n) << (2 * ID_BITS)) | self.pairs[at])
        return np.unique(held & ((1 << 2 * ID_BITS) - 1), return_counts=True)

    def describe(self, texts: list[str]) -> tuple[np.ndarray, list[str]]:
        """The facts of each text, all zero if a tokenizer changes it, and the digest of its groups."""
        numbers, starts = self.read(texts)
        facts = np.add.reduceat(self.facts[numbers], starts, axis=0)
        sound = facts[:, SPOILT] == 0
        digests = [
            sha256(b";".join(map(self.groups.__getitem__, numbers[a:b].tolist()))).hexdigest() if ok else ""
            for a, b, ok in zip(starts, [*starts[1:], len(numbers)], sound)
        ]
        return facts * sound[:, None], digests


def _filled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[int], list[str]]]:
    """Slices of the batches, with the places and contents of their texts that are neither NULL nor empty."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            texts = part.column("text").to_pylist()
            yield part, [i for i, t in enumerate(texts) if t], [t for t in texts if t]


def _pair_counts(docs: DataFrame, definitions) -> DataFrame:
    """(a, b, n): pairs of linked ids and in how many documents of a task each is held; a pair may come more than once."""

    def merged(found: list) -> list:
        pairs, place = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
        return [(pairs, np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64))]

    def rows(found: list) -> Iterator[pa.RecordBatch]:
        for pairs, n in merged(found) if found else []:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (pairs >> ID_BITS, pairs & ID_MASK, n)], ["a", "b", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, lexicon = [], Lexicon(*definitions.value)
        for *_, texts in _filled(batches):
            if texts:
                found.append(lexicon.documents_by_pair(texts))
            if sum(len(p) for p, _ in found) > PAIRS_AT_ONCE:
                found = merged(found)
                if len(found[0][0]) > PAIRS_AT_ONCE // 2:
                    yield from rows(found)
                    found = []
        yield from rows(found)

    return docs.select("text").mapInArrow(run, "a long, b long, n long")


def _ranges(per_id: list[tuple[int, int]], most: int) -> list[tuple[int, int]]:
    """First and last id of ranges that hold at most ``most`` pairs, or a single id."""
    out, held = [], most
    for token, n in sorted(per_id):
        if held + n > most:
            out.append((token, token))
            held = 0
        out[-1], held = (out[-1][0], token), held + n
    return out


def _summed(pairs: DataFrame, places: PerfectHash, scratch: Scratch, name: str) -> np.ndarray:
    """Counts of all pairs by their place: dense vectors of the tasks, summed in a tree."""
    shared = pairs.sparkSession.sparkContext.broadcast(places)
    size, schema = len(places.keys), "stretch long, task long, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            a, b, n = (batch.column(i).to_numpy() for i in range(3))
            at = shared.value.places((a << ID_BITS) | b)
            if (at < 0).any():
                raise ValueError("a pair is missing from the table of distinct pairs")
            np.add.at(counts, at, n)
        task = TaskContext.get().partitionId()
        for stretch, at in enumerate(range(0, size, STRETCH)):
            part = counts[at : at + STRETCH]
            if part.any():
                yield pa.RecordBatch.from_pydict({"stretch": [stretch], "task": [task], "counts": [part.tobytes()]})

    def add(key: tuple, vectors: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v, np.int64) for v in vectors["counts"].to_pylist())
        return pa.table({"stretch": [key[0].as_py()], "task": [key[1].as_py()], "counts": [total.tobytes()]})

    vectors = scratch.keep(pairs.mapInArrow(count, schema), f"{name}-vectors")
    left = 1 + (vectors.agg(F.max("task")).first()[0] or 0)
    while left > 1:
        vectors = vectors.groupBy("stretch", F.floor(F.col("task") / FAN_IN).alias("branch")).applyInArrow(add, schema)
        left = -(-left // FAN_IN)
    counts = np.zeros(size, np.int64)
    for row in vectors.collect():
        part = np.frombuffer(row.counts, np.int64)
        counts[row.stretch * STRETCH : row.stretch * STRETCH + len(part)] = part
    return counts


def _looked_up(docs: DataFrame, definitions, places: PerfectHash, counts: np.ndarray) -> DataFrame:
    """The facts of every document; links outside the table count as nothing."""
    token = places.keys >> ID_BITS
    highest = np.zeros(int(token.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, token, counts)
    table = docs.sparkSession.sparkContext.broadcast((places, counts, counts == highest[token]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, counts, best = table.value

        def measure(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = places.places(pairs)
            values = np.zeros((2, len(pairs)), np.int64)
            values[:, at >= 0] = best[at[at >= 0]], counts[at[at >= 0]]
            return tuple(values)

        lexicon = Lexicon(*definitions.value, measure)
        for part, places_in_part, texts in _filled(batches):
            facts, digests = np.zeros((part.num_rows, len(FACTS)), np.int64), np.full(part.num_rows, "", object)
            if texts:
                facts[places_in_part], digests[places_in_part] = lexicon.describe(texts)
            columns = [part.column("row"), part.column("doc_id"), *map(pa.array, facts.T), pa.array(digests)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", *FACTS, "groups_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    numbers = ", ".join(f"{c} long" for c in FACTS)
    return docs.mapInArrow(run, f"row long, doc_id {kind}, {numbers}, groups_sha256 string")


def align_tokenizers(
    docs: DataFrame,
    byte_level: str,
    pieces: str,
    doc_id: str = "doc_id",
    text: str = "text",
    pairs_at_once: int = PAIRS_AT_ONCE,
) -> DataFrame:
    """Align the tokens of every whole text: one row per row of ``docs``.

    ``byte_level`` is the path of a ``tokenizer.json`` and ``pieces`` that of a
    SentencePiece model, read where this function is called. Both encode the
    text with a space before it. Returns ``doc_id``, the tokens of each
    (``n_a``, ``n_b``), ``n_groups``, ``n_links``, ``n_best`` (links that are
    their first token's most frequent ones, ties included), ``count_sum`` (over
    the links, the documents of the corpus that hold the same link) and
    ``groups_sha256`` (of the groups written as ``a1,a2|b1;a3|b2,b3``). NULL and
    empty texts, and texts that a tokenizer does not give back unchanged, have
    no tokens and an empty ``groups_sha256``. Repeated rows count as documents
    of their own. Other columns are ignored. An empty table stays empty.
    """
    with open(byte_level, "rb") as one, open(pieces, "rb") as other:
        definitions = one.read(), other.read()
    scratch = Scratch(docs.sparkSession, "alignment")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), column(docs, doc_id).alias("doc_id"), column(docs, text).alias("text")
    )
    shared = docs.sparkSession.sparkContext.broadcast(definitions)
    pairs = scratch.keep(_pair_counts(rows, shared), "pairs")
    distinct = scratch.keep(pairs.select("a", "b").distinct(), "distinct")
    per_id = [(r.a, r.n) for r in distinct.groupBy("a").agg(F.count(F.lit(1)).alias("n")).collect()]
    ranges, result = _ranges(per_id, pairs_at_once) or [(0, 0)], None
    if len(ranges) > 1:
        rows = scratch.keep(rows, "texts")  # each row needs the same number in every pass
    for low, high in ranges:
        inside = F.col("a").between(low, high)
        keys = distinct.filter(inside).toArrow()
        places = PerfectHash.of((keys["a"].to_numpy() << ID_BITS) | keys["b"].to_numpy())
        counts = _summed(pairs.filter(inside), places, scratch, f"from-{low}")
        found = _looked_up(rows, shared, places, counts)
        if result is not None:
            more = found.select("row", F.col("n_best").alias("more_best"), F.col("count_sum").alias("more_sum"))
            found = result.join(more, "row").withColumns(
                {"n_best": F.col("n_best") + F.col("more_best"), "count_sum": F.col("count_sum") + F.col("more_sum")}
            ).drop("more_best", "more_sum")
        result = found
    return result.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
