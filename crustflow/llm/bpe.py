"""Byte-level BPE encoding and decoding of whole documents.

A text is cut into words by the tokenizer's pattern. The distinct words of a
batch are visited in sorted order, which is a depth-first walk of their trie:
the stack holds the last token of every prefix on the current path, and a
prefix that several words share is computed once. The last token of a prefix
is the only vocabulary entry that ends it and whose border with the token
before it no merge would cross, so one table of last tokens gives the whole
encoding by stepping back from the end.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from crustflow.llm.support import column

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 300_000
TEXTS_AT_ONCE = 256


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BpeCodec:
    """Encoder and decoder for one byte-level BPE vocabulary in ``tokenizer.json`` form."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        alphabet = byte_alphabet()

        def raw(token: str) -> bytes:
            return bytes(alphabet[c] for c in token)

        vocabulary = {raw(t): i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = {i: t for t, i in vocabulary.items()}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.longest = max(map(len, vocabulary))
        # merge order by pair, and for every merged token its order and two halves
        self.order: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for place, merge in enumerate(spec["model"]["merges"]):
            left, right = map(raw, merge if isinstance(merge, list) else merge.split(" "))
            pair = vocabulary[left], vocabulary[right]
            self.order[pair] = place
            self.halves.setdefault(vocabulary[left + right], (place, *pair))
        # only single bytes and merged tokens can come out of the merges
        self.id_of = {t: i for t, i in vocabulary.items() if len(t) == 1 or i in self.halves}
        self.words: dict[str, bytes] = {}
        self.borders: dict[tuple[int, int], bool] = {}
        self.pattern = regex.compile(WORD_PATTERN)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def border_holds(self, left: int, right: int) -> bool:
        """Whether the merges keep ``left`` and ``right`` apart when they stand side by side.

        The merges that built the two tokens are undone, latest first. Before
        each of them, the pieces at the border must not have had an earlier merge.
        """
        none = (-1, 0, 0)
        before = len(self.order) + 1
        while True:
            if self.order.get((left, right), before) < before:
                return False
            of_left, of_right = self.halves.get(left, none), self.halves.get(right, none)
            if of_left[0] > of_right[0]:
                before, left = of_left[0], of_left[2]
            elif of_right[0] >= 0:
                # at equal order the pair further left merges first, so an equal one counts as earlier
                before, right = of_right[0] + 1, of_right[1]
            else:
                return True

    def learn(self, words: Iterable[str]) -> None:
        """Encode distinct words by one depth-first walk of their trie."""
        id_of, borders, longest = self.id_of, self.borders, self.longest
        path = b""
        last: list[int] = [-1]  # last token of each prefix on the path; none for the empty one
        width: list[int] = [0]
        for raw, word in sorted((w.encode("utf-8"), w) for w in words):
            shared = 0
            for a, b in zip(path, raw):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], width[shared + 1 :]
            for end in range(shared + 1, len(raw) + 1):
                for start in range(max(0, end - longest), end):
                    token = id_of.get(raw[start:end])
                    if token is None:
                        continue
                    if start:
                        pair = (last[start], token)
                        holds = borders.get(pair)
                        if holds is None:
                            holds = borders[pair] = self.border_holds(*pair)
                        if not holds:
                            continue
                    last.append(token)
                    width.append(end - start)
                    break
            path = raw
            ids, end = [], len(raw)
            while end:
                ids.append(last[end])
                end -= width[end]
            self.words[word] = b"".join(i.to_bytes(4, "little") for i in reversed(ids))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
            self.borders.clear()
        pieces: list[list[str | int]] = []
        fresh: set[str] = set()
        for text in texts:
            if self.specials and self.specials.search(text):
                found: list = []
                for part in self.specials.split(text):
                    found += [self.special[part]] if part in self.special else self.pattern.findall(part)
                fresh.update(x for x in found if isinstance(x, str))
            else:
                found = self.pattern.findall(text)
                fresh.update(found)
            pieces.append(found)
        self.learn(fresh.difference(self.words))
        words = self.words
        known = words.__getitem__
        out = []
        for found in pieces:
            try:
                out.append(b"".join(map(known, found)))
            except KeyError:  # special tokens stand as ids among the words
                out.append(b"".join(x.to_bytes(4, "little") if isinstance(x, int) else known(x) for x in found))
        return out

    def decode(self, packed: bytes) -> str:
        """The text of packed ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        ids = memoryview(packed).cast("I").tolist()
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> BpeCodec:
    """The codec of a definition, built once per Python worker."""
    return BpeCodec(definition)


def encode_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text: (doc_id, tokens).

    ``tokenizer`` is the path of a ``tokenizer.json``, read where this function
    is called; its content (bounded by the vocabulary) travels with the tasks.
    ``tokens`` packs the ids as little-endian unsigned 32-bit integers, the
    layout of token shards. NULL and empty texts give no tokens. Other columns
    are ignored, repeated rows are encoded each, an empty table stays empty.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                tokens = bpe.encode([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(tokens, pa.binary())], ["doc_id", "tokens"])

    rows = docs.select(column(docs, doc_id).alias("doc_id"), column(docs, text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, tokens binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Decode (doc_id, tokens) rows back to text: (doc_id, tokens, text). NULL tokens give an empty text."""
    with open(tokenizer, encoding="utf-8") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = [bpe.decode(t or b"") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string())], ["doc_id", "tokens", "text"]
                )

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "tokens").mapInArrow(run, f"doc_id {kind}, tokens binary, text string")
