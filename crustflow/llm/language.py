"""Language identification by error-correcting output codes.

Every language has a codeword of bits. One linear classifier per bit reads the
hashed byte n-grams of a text and says on which side of the bit the text's
language stands. The language whose codeword fits the answers at the least
loss wins, so several bits may be wrong. Each bit's loss counts for a language
as much as the bit was right on texts of that language kept out of its
training. Two languages that fit almost equally well mark the text ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crustflow.llm.support import column

FEATURES = 4096
NGRAMS = (2, 3, 4)
#: Texts used for training, at most, shared equally by the languages.
TRAINING_TEXTS = 4000
UNKNOWN = "und"
#: Bytes of a text that are cut into n-grams at once, and texts judged at once.
PIECE, TEXTS_AT_ONCE = 1 << 20, 256
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def profile(text: str) -> np.ndarray:
    """Damped counts of the n-grams of a whole text in hashed cells, scaled to length 1. Case and marks don't count."""
    raw = b" " + b" ".join(text.lower().encode("utf-8").translate(LETTERS_ONLY).split()) + b" "
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(raw), PIECE):
        piece = np.frombuffer(raw[at : at + PIECE + max(NGRAMS) - 1], np.uint8).astype(np.uint32)
        code = piece
        for n in range(2, max(NGRAMS) + 1):
            code = code[:-1] * np.uint32(257) + piece[n - 1 :]
            if n in NGRAMS:
                # n-grams that start in the overlap belong to the next piece
                cells = (code[:PIECE] * np.uint32(2654435761)) >> np.uint32(20)
                counts += np.bincount(cells, minlength=FEATURES)
    damped = np.log1p(counts).astype(np.float32)
    return damped / max(1e-9, float(np.linalg.norm(damped)))


def codebook(languages: int) -> np.ndarray:
    """A codeword of -1 and 1 for each language: all ways to part few languages, else a random choice of them."""
    most = 2 ** (languages - 1) - 1 if languages < 12 else 2**11
    wanted = min(most, math.ceil(15 * math.log2(languages))) if languages > 1 else 0
    dice, bits = np.random.default_rng(5), {}
    while len(bits) < wanted:
        side = dice.integers(0, 2, languages)
        side ^= side[0]
        if side.any():
            bits.setdefault(side.tobytes(), side)
    return 2 * np.array([*bits.values()]).reshape(len(bits), languages).T - 1


@dataclass
class LanguageModel:
    """Languages with their codewords and bit weights, and one linear classifier per bit."""

    languages: list[str]
    codes: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def losses(self, profiles: np.ndarray) -> np.ndarray:
        """Weighted loss of every language for every text, in mean loss per bit."""
        answers = profiles @ self.weights[:-1] + self.weights[-1]
        return np.stack([np.logaddexp(0, -answers * code) @ share for code, share in zip(self.codes, self.trust)], axis=1)

    def identify(self, texts: list[str | None], margin: float) -> list[tuple[str, float, bool]]:
        """(language, score, ambiguous) of each text."""
        out = [(UNKNOWN, 0.0, True)] * len(texts)
        lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if not lettered or not self.languages:
            return out
        losses = self.losses(np.stack([profile(texts[i]) for i in lettered]))
        fit = np.exp(-max(1, self.codes.shape[1]) * (losses - losses.min(axis=1, keepdims=True)))
        scores = 1 / fit.sum(axis=1)
        ordered = np.sort(losses, axis=1)
        close = ordered[:, 1] - ordered[:, 0] < margin if len(self.languages) > 1 else np.zeros(len(lettered), bool)
        for i, best, score, unsure in zip(lettered, losses.argmin(axis=1), scores, close):
            out[i] = (self.languages[best], float(score), bool(unsure))
        return out


def fit_bits(profiles: np.ndarray, sides: np.ndarray, steps: int = 200, rate: float = 0.05) -> np.ndarray:
    """Logistic regressions of all bits at once, by gradient steps with running scales; the last row is the shift."""
    x = np.hstack([profiles, np.ones((len(profiles), 1), np.float32)])
    weights = np.zeros((x.shape[1], sides.shape[1]), np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = x.T @ (sides / (1 + np.exp(sides * (x @ weights)))) / len(x) - 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def fit_languages(languages: list[str], profiles: np.ndarray) -> LanguageModel:
    """A model from the profiles of texts and their languages. Every fifth text only weighs the bits."""
    names = sorted(set(languages))
    codes = codebook(len(names))
    known = np.searchsorted(names, languages)
    sides = codes[known].astype(np.float32)
    apart = np.arange(len(known)) % 5 == 4
    weights = fit_bits(profiles[~apart], sides[~apart]) if codes.size else np.zeros((FEATURES + 1, 0), np.float32)
    right = (profiles[apart] @ weights[:-1] + weights[-1]) * sides[apart] > 0
    seen = np.stack([(known[apart] == i) for i in range(len(names))]).astype(float) if names else np.zeros((0, 0))
    # one right and one wrong answer are added, so that a bit is neither ignored nor trusted alone
    trust = (seen @ right + 1) / (seen.sum(axis=1, keepdims=True) + 2)
    return LanguageModel(names, codes, trust / np.maximum(trust.sum(axis=1, keepdims=True), 1e-9), weights)


def learn_languages(docs: DataFrame, lang: str = "lang", text: str = "text", most: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn the languages of ``docs`` from about ``most`` different texts, equally many of each language.

    Rows without a text or language are left out, and copies of a text count
    once. Texts are chosen by their hash, from all rows. Their n-grams are
    counted by Spark, so only vectors of a fixed size reach the driver.
    """
    rows = docs.select(column(docs, lang).alias("lang"), column(docs, text).alias("text")).dropna()
    rows = rows.withColumn("key", F.xxhash64("text"))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("key").alias("texts"))
    share = most / F.count(F.lit(1)).over(Window.partitionBy())
    # half as many again, as the number of different texts is an estimate
    sizes = sizes.select("lang", (1.5 * share / F.col("texts")).alias("part"), F.ceil(share).alias("share"))
    chosen = (
        rows.join(F.broadcast(sizes), "lang")  # one row per language, each of which the model keeps anyway
        .filter(F.pmod("key", F.lit(1 << 20)) < F.col("part") * (1 << 20))
        .groupBy("lang", "key")
        .agg(F.first("text").alias("text"), F.first("share").alias("share"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("key")))
        .filter("place <= share")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [profile(t.as_py()).astype(np.float16).tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(vectors)], ["lang", "key", "v"])

    found = chosen.select("lang", "key", "text").mapInArrow(run, "lang string, key long, v binary").collect()
    found.sort(key=lambda r: (r.key, r.lang))
    vectors = np.frombuffer(b"".join(r.v for r in found), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return fit_languages([r.lang for r in found], vectors)


def identify_languages(
    docs: DataFrame, model: LanguageModel, margin: float = 0.05, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for every row of ``docs``, from its whole text.

    ``score`` is 0 to 1, higher for surer. ``ambiguous`` marks texts whose two
    best languages differ by less than ``margin`` in loss; of equal ones the
    first by name is taken. NULL, empty and other texts without any letter, and
    all texts if no language was learned, get ``und``, a score of 0 and
    ``ambiguous``. Repeated rows are judged each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few columns of 4,096 weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            found = [
                answer
                for at in range(0, len(texts), TEXTS_AT_ONCE)
                for answer in shared.value.identify(texts[at : at + TEXTS_AT_ONCE].to_pylist(), margin)
            ]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score", "ambiguous"])

    rows = docs.select(column(docs, doc_id).alias("doc_id"), column(docs, text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")
