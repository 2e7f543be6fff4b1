"""Language identification: held-out accuracy, codewords, and texts that no language fits."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from crustflow.llm import language
from crustflow.llm.language import FEATURES, NGRAMS, codebook, identify_languages, learn_languages, profile

# Everyday words; the texts of a language are random rows of them.
WORDS = {
    "en": "the and with house weather morning they where which bread water think through shall night",
    "de": "der und nicht haus wetter morgen schön welche brot wasser denken durch sollen nacht über",
    "fr": "les et avec maison temps matin où quelle pain l'eau penser à travers nuit être aujourd'hui",
    "pl": "nie jest dom pogoda rano gdzie który chleb woda myśleć przez noc być dzisiaj że się",
}


def texts(n: int, seed: int) -> list[tuple]:
    dice = random.Random(seed)
    return [
        (i, lang, " ".join(dice.choices(WORDS[lang].split(), k=dice.randint(4, 40))))
        for i, lang in enumerate(dice.choices(list(WORDS), weights=[50, 5, 3, 2], k=n))
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = texts(600, seed=1) + [(-1, None, "ohne"), (-2, "en", None), (-3, "de", "")] + [(-4, "en", "all the same")] * 400
    return learn_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"), most=300)


def test_texts_kept_out_of_training_are_recognised(spark, model):
    rows = texts(500, seed=2)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert sum(found[i].lang_pred == lang for i, lang, _ in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_odd_texts(spark, model):
    rows = [(1, None), (2, ""), (3, "123 $$$ \n"), (4, "the night " * 200_000), (5, "the water"), (5, "the water"), (None, "und nicht")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "`a.b` long, text string, lang_pred string")
    found = sorted(tuple(r) for r in identify_languages(docs, model, doc_id="a.b").collect() if r.doc_id)
    assert [f[1:] for f in found[:3]] == [("und", 0.0, True)] * 3
    assert [f[1] for f in found[3:]] == ["en"] * 3 and found[4] == found[5]
    assert identify_languages(docs.limit(0), model, doc_id="a.b").collect() == []


def test_a_mixture_of_two_languages_is_ambiguous(model):
    half = [" ".join(w for pair in zip(WORDS["en"].split(), WORDS["de"].split()) for w in pair)]
    (mixed,) = model.identify(half, margin=0.2)
    (plain,) = model.identify([WORDS["en"]], margin=0.2)
    assert mixed[2] and not plain[2]


def test_without_any_labelled_text_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, None, "the night")], "doc_id long, lang string, text string")
    assert [tuple(r) for r in identify_languages(docs, learn_languages(docs)).collect()] == [(1, "und", 0.0, True)]


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9, 60])
def test_codewords_stay_apart(n):
    codes = codebook(n)
    apart = [int((a != b).sum()) for i, a in enumerate(codes) for b in codes[:i]]
    assert len(codes) == n and min(apart, default=0) >= (codes.shape[1] + 1) // 4
    assert len({c.tobytes() for c in codes.T}) == codes.shape[1]


def test_profile_counts_every_ngram_across_pieces(monkeypatch):
    text = "Über den Häusern, 12 nights! " * 9
    whole = profile(text)
    monkeypatch.setattr(language, "PIECE", 7)
    assert np.allclose(profile(text), whole)
    raw = (" " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " ").encode()
    cells: Counter = Counter()
    for n in NGRAMS:
        for at in range(len(raw) - n + 1):
            code = 0
            for byte in raw[at : at + n]:
                code = (code * 257 + byte) % 2**32
            cells[(code * 2654435761 % 2**32) >> 20] += 1
    plain = np.log1p([cells[i] for i in range(FEATURES)])
    assert np.allclose(whole, plain / np.linalg.norm(plain), atol=1e-6)
