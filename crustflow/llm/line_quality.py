"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own form and that of the lines
beside it; the chain makes neighbouring lines likely to agree. The document's
quality is the mean probability of a good line, weighted by line length, and a
logistic curve turns it into the probability of the label. Labels are known
for documents only, so in training every line takes its document's label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from crustflow.llm.support import column

#: Labelled documents used for training, at most; the model has a few dozen weights.
TRAINING_DOCUMENTS = 3000
#: Longer texts (in bytes) are scored like all others, but not used for training, as the training texts are held in memory.
LONGEST_TRAINING_TEXT = 30_000
TEXTS_AT_ONCE = 1024
LOWER, UPPER, DIGITS = b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
STOPS, MARKS = b".,;:!?'\"()-", b"#*$%&|<>=_~^@{}[]\\/+!"


def line_form(line: str) -> tuple[float, ...]:
    """What a line looks like: shares of character classes, word lengths and repetition."""
    raw = line.encode("utf-8")
    size = len(raw)
    if not size:
        return (1.0, 1.0) + (0.0,) * 8
    words = raw.split()
    count = max(1, len(words))
    upper = size - len(raw.translate(None, UPPER))
    lower = size - len(raw.translate(None, LOWER))
    marks = size - len(raw.translate(None, MARKS))
    return (
        1.0,
        0.0,
        math.log1p(size) / 8,
        upper / (upper + lower + 1),
        min(1.0, marks / count),
        min(1.0, 5 * marks / size),
        (size - len(raw.translate(None, DIGITS))) / size,
        min(1.0, (size - len(raw.translate(None, STOPS))) / count),
        1 - len(set(words)) / count,
        min(2.0, size / count / 10),
    )


@dataclass
class Chains:
    """Lines of several documents, documents with more lines first, and their forms with those of both neighbours."""

    order: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray
    forms: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Chains:
        lines = [t.split("\n") for t in texts]
        order = np.argsort([-len(x) for x in lines], kind="stable")
        counts = np.array([len(lines[i]) for i in order])
        flat = [line for i in order for line in lines[i]]
        own = np.array([line_form(line) for line in flat])
        starts = np.cumsum(counts) - counts
        before, after = np.zeros_like(own), np.zeros_like(own)
        before[1:], after[:-1] = own[:-1], own[1:]
        before[starts], after[starts + counts - 1] = 0, 0
        return cls(order, starts, counts, np.array([len(x) + 1.0 for x in flat]), np.hstack([own, before, after]))

    def steps(self) -> list[np.ndarray]:
        """For each position, the lines at that position; documents stay in order, so each step is a prefix of the last."""
        lengths = np.searchsorted(-self.counts, -np.arange(self.counts[0]), side="left")
        return [self.starts[:m] + t for t, m in enumerate(lengths)]


def marginals(chains: Chains, scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good per line by forward-backward, and the expected count of each move between labels."""
    forward, backward = np.zeros((len(scores), 2)), np.zeros((len(scores), 2))
    node = np.stack([np.zeros_like(scores), scores], axis=1)
    steps = chains.steps()
    forward[steps[0]] = node[steps[0]]
    for last, now in zip(steps, steps[1:]):
        reach = forward[last[: len(now)]]
        forward[now] = np.logaddexp(reach[:, :1] + moves[0], reach[:, 1:] + moves[1]) + node[now]
    expected = np.zeros((2, 2))
    ends = forward[chains.starts + chains.counts - 1]
    total = np.logaddexp(ends[:, 0], ends[:, 1])
    for last, now in zip(steps[-2::-1], steps[:0:-1]):
        last = last[: len(now)]
        ahead = node[now] + backward[now]
        backward[last] = np.logaddexp(moves[:, 0] + ahead[:, :1], moves[:, 1] + ahead[:, 1:])
        joint = forward[last][:, :, None] + moves + ahead[:, None, :] - total[: len(now), None, None]
        expected += np.exp(joint).sum(axis=0)
    good = np.exp(forward[:, 1] + backward[:, 1] - np.repeat(total, chains.counts))
    return good, expected


@dataclass
class LineModel:
    """Weights of the field and of the curve from mean line quality to the label's probability."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def document_quality(self, texts: list[str]) -> np.ndarray:
        chains = Chains.of(texts)
        good, _ = marginals(chains, chains.forms @ self.weights, self.moves)
        means = np.add.reduceat(good * chains.sizes, chains.starts) / np.add.reduceat(chains.sizes, chains.starts)
        out = np.empty(len(texts))
        out[chains.order] = means
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * (self.document_quality(texts) - 0.5) + self.shift)))


def fit_line_model(texts: list[str], labels: list[int], steps: int = 150, rate: float = 0.1, penalty: float = 1e-3) -> LineModel:
    """Fit the field by gradient steps with running scales, then the curve. Without any text every score is 0.5."""
    width = 3 * len(line_form(""))
    model = LineModel(np.zeros(width), np.zeros((2, 2)))
    if not texts:
        return model
    chains = Chains.of(texts)
    wanted = np.array(labels, float)[chains.order]
    by_line = np.repeat(wanted, chains.counts)
    # long documents count as one document, not as many lines
    share = np.repeat(1 / chains.counts, chains.counts) / len(texts)
    stays = np.array([((1 - wanted) * (chains.counts - 1)).sum(), (wanted * (chains.counts - 1)).sum()])
    lines = len(by_line)
    at = np.zeros(width + 4)
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        good, expected = marginals(chains, chains.forms @ at[:width], at[width:].reshape(2, 2))
        slope = np.r_[chains.forms.T @ ((by_line - good) * share), ((np.diag(stays) - expected) / lines).ravel()] - penalty * at
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.weights, model.moves = at[:width], at[width:].reshape(2, 2)
    quality, target = model.document_quality(texts) - 0.5, np.array(labels, float)
    x, curve = np.stack([quality, np.ones_like(quality)], axis=1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-x @ curve))
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(2)
        curve += np.linalg.solve(bend, x.T @ (target - chance) - 0.1 * curve)
    model.slope, model.shift = float(max(curve[0], 1e-3)), float(curve[1])
    return model


def train_on(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit a model on at most ``most`` labelled documents, taken in the order of a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and label (0 or 1); rows
    with a NULL id or label are left out, and so are texts over
    ``LONGEST_TRAINING_TEXT``. Number and length of the texts taken are bounded,
    so the labels may be broadcast and the texts fitted on the driver.
    Without any labelled row every score is 0.5.
    """
    chosen = (
        labels.filter("doc_id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(most)
    )
    short = docs.select("doc_id", "text").filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= LONGEST_TRAINING_TEXT)
    labelled = short.join(F.broadcast(chosen), "doc_id")
    # an id may stand on very many rows, so the joined rows are bounded again
    rows = labelled.orderBy("doc_id", "label", "text").limit(most).collect()
    return fit_line_model([r.text or "" for r in rows], [int(r.label) for r in rows])


def score_quality(docs: DataFrame, model: LineModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) of every whole text, 0 to 1, higher for better.

    NULL counts as empty, which is one empty line. Repeated rows get the same
    score each; an empty table gives no rows.
    """
    score = _scorer(model)
    return docs.select(column(docs, doc_id).alias("doc_id"), score(column(docs, text)).alias("score"))


def keep_good(docs: DataFrame, model: LineModel, threshold: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more."""
    return docs.filter(_scorer(model)(column(docs, text)) >= threshold)


def _scorer(model: LineModel):
    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            filled = ["" if t is None else t for t in texts]
            parts = [model.score(filled[at : at + TEXTS_AT_ONCE]) for at in range(0, len(filled), TEXTS_AT_ONCE)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score
