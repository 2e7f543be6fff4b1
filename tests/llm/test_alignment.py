"""The aligned tokens against a plain comparison of byte ranges."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from crustflow.llm.alignment import align_tokenizers
from crustflow.llm.perfect_hash import PerfectHash

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def ranges(widths: list[int]) -> list[tuple[int, int]]:
    ends = np.cumsum(widths).tolist()
    return list(zip([0, *ends], ends))


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, digest) of each text, by comparing all tokens near each other."""
    first, second = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    cut = []
    for text in texts:
        # a text with the mark that stands for a space does not come back unchanged
        if not text or "▁" in text:
            cut.append(None)
            continue
        a = first.encode(" " + text, add_special_tokens=False).ids
        spelled = [first.id_to_token(i) for i in a]
        b = second.encode(text)
        wide = [1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        at_a, at_b = ranges([len(t) for t in spelled]), ranges(wide)
        links = [(x, y) for x, (s, e) in zip(a, at_a) for y, (t, f) in zip(b, at_b) if max(s, t) < min(e, f)]
        shared = sorted({e for _, e in at_a} & {e for _, e in at_b})
        groups = [
            ",".join(str(i) for i, (_, e) in zip(a, at_a) if low < e <= high)
            + "|"
            + ",".join(str(i) for i, (_, e) in zip(b, at_b) if low < e <= high)
            for low, high in zip([0, *shared], shared)
        ]
        cut.append((a, b, groups, links))
    held = Counter(link for one in cut if one for link in set(one[3]))
    highest: dict = {}
    for (a, _), n in held.items():
        highest[a] = max(n, highest.get(a, 0))
    return [
        (0, 0, 0, 0, 0, 0, "")
        if one is None
        else (
            len(one[0]),
            len(one[1]),
            len(one[2]),
            len(one[3]),
            sum(held[link] == highest[link[0]] for link in one[3]),
            sum(held[link] for link in one[3]),
            sha256(";".join(one[2]).encode()).hexdigest(),
        )
        for one in cut
    ]


TEXTS = [
    "The kitchen is open.",
    "the kitchen closes; the couriers wait",
    "The kitchen is open.",
    None,
    "",
    " ",
    "ends in a space ",
    "ends in two  ",
    " starts with one; some  ( brackets )   and\u00a0hard \u3000 spaces \r\n \n",
    "  two  spaces\n\n\tand tabs ",
    "Größe, façade, 東京, 🍕🍕 and <|endoftext|> or </s>",
    "a▁b",
    "x" * 3000 + "unbroken" * 50,
    "12345 67,89 $$$ %%% don't",
]


@pytest.mark.parametrize("pairs_at_once", [4_000_000, 40])
def test_alignment_equals_plain_comparison(spark, pairs_at_once):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    found = align_tokenizers(docs, BYTE_LEVEL, PIECES, pairs_at_once=pairs_at_once).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == plain_alignment(TEXTS)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "one", 5, 6, 7)] * 3, "`a.b` long, body string, row int, n_a int, text int")
    found = align_tokenizers(docs, BYTE_LEVEL, PIECES, doc_id="a.b", text="body")
    assert {r.count_sum / r.n_links for r in found.collect()} == {3}
    assert align_tokenizers(docs.limit(0), BYTE_LEVEL, PIECES, doc_id="a.b", text="body").collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 100_000])
def test_perfect_hash_is_minimal_and_knows_its_keys(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 48, n))
    places = PerfectHash.of(keys)
    assert sorted(places.places(keys)) == list(range(len(keys)))
    others = np.setdiff1d(np.arange(5000), keys)
    assert (places.places(others) == -1).all()
