"""Quality scores from a linear support vector machine over Naive Bayes features.

Character n-grams count as present or absent, and so do runs of one repeated
word, by length.  Each is scaled by the log ratio
of its smoothed share in good and in bad texts; a linear hinge-loss model is
then fitted by dual coordinate descent, and its margins are mapped to
probabilities on texts that it did not see.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.batches import map_slices, text_function
from clicktally.llm.ngrams import ngram_buckets, sample_per_class
from clicktally.llm.words import split_words

SIZES = (1, 2, 3)
BITS = 16
WORD_RUNS = (3, 5, 8)  # a word so many times in a row

# Texts of each label that the model is fitted on, at most (in expectation).
SAMPLE_PER_CLASS = 4000


@dataclass
class QualityModel:
    """Weight of each n-gram, and the line from margin to log odds."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, present: np.ndarray) -> float:
        return float(self.weights[present].sum()) / max(1.0, len(present)) ** 0.5 + self.bias

    def score(self, present: np.ndarray) -> float:
        return 1 / (1 + float(np.exp(-np.clip(self.slope * self.margin(present) + self.offset, -30, 30))))


def present_ngrams(texts: pa.Array) -> list[np.ndarray]:
    """Sorted buckets of the n-grams that occur in each text."""
    seen = np.zeros(1 << BITS, bool)
    found = []
    runs = longest_word_run(texts)
    for run, groups in zip(runs, ngram_buckets(texts, SIZES, BITS)):
        seen[[i for i, n in enumerate(WORD_RUNS) if run >= n]] = True
        for buckets in groups:
            seen[buckets] = True
        found.append(np.flatnonzero(seen))
        seen[found[-1]] = False
    return found


def longest_word_run(texts: pa.Array) -> np.ndarray:
    """How often in a row each text repeats a word, at most."""
    words = split_words(texts)
    at = np.arange(len(words.hash))
    breaks = np.concatenate([[True], (words.hash[1:] != words.hash[:-1]) | (words.text[1:] != words.text[:-1])])[:len(at)]
    length = at - np.maximum.accumulate(np.where(breaks, at, 0)) + 1 if len(at) else at
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, words.text, length)
    return longest


def fit(examples: list[np.ndarray], labels: np.ndarray, share_good: float, penalty: float = 1.0,
        rounds: int = 20, smoothing: float = 1.0) -> QualityModel:
    """Fit the model on present n-grams and 0/1 labels; a fifth of them calibrates the margins.

    ``share_good`` is the share of label 1 among all labelled texts.  Without
    examples of both labels every score is that share.
    """
    if len(set(labels.tolist())) < 2:
        odds = np.log((share_good + 1e-6) / (1 - share_good + 1e-6))
        return QualityModel(np.zeros(1 << BITS), 0.0, 0.0, float(odds))
    draw = np.random.default_rng(0)
    order = draw.permutation(len(examples))
    tuned, fitted = order[:len(order) // 5], order[len(order) // 5:]
    counts = np.full((2, 1 << BITS), smoothing)
    for i in fitted:
        counts[labels[i], examples[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias = _dual_coordinate_descent([examples[i] for i in fitted], 2.0 * labels[fitted] - 1, ratio, penalty,
                                             rounds, draw)
    model = QualityModel(ratio * weights, bias, 1.0, 0.0)
    tuned = tuned if len(set(labels[tuned].tolist())) == 2 else order
    margins = np.array([model.margin(examples[i]) for i in tuned])
    model.slope, model.offset = _calibrate(margins, labels[tuned], share_good)
    return model


def _dual_coordinate_descent(examples, signs, ratio, penalty, rounds, draw) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the hinge loss, over one dual variable for each example."""
    weights, bias = np.zeros(len(ratio)), 0.0
    scale = [1 / max(1.0, len(x)) ** 0.5 for x in examples]
    values = [ratio[x] * s for x, s in zip(examples, scale)]
    norms = [float(v @ v) + 1 for v in values]
    dual = np.zeros(len(examples))
    # Both labels weigh the same in sum.
    most = penalty * len(signs) / 2 / np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum())
    for _ in range(rounds):
        for i in draw.permutation(len(examples)):
            gradient = signs[i] * (weights[examples[i]] @ values[i] + bias) - 1
            after = min(max(dual[i] - gradient / norms[i], 0.0), most[i])
            if after != dual[i]:
                step = (after - dual[i]) * signs[i]
                weights[examples[i]] += step * values[i]
                bias += step
                dual[i] = after
    return weights, bias


def _calibrate(margins: np.ndarray, labels: np.ndarray, share_good: float) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the margins, by Newton's method."""
    good = labels == 1
    weight = np.where(good, share_good / max(1, good.sum()), (1 - share_good) / max(1, (~good).sum())) * len(labels)
    target = np.where(good, 1 - 1 / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs = np.stack([margins, np.ones(len(margins))], 1)
    line = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        gradient = inputs.T @ (weight * (chance - target)) + 1e-3 * line
        curve = (inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, gradient), -2, 2)
    return max(float(line[0]), 1e-3), float(line[1])


def train(labelled: DataFrame, docs: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit the model on a bounded sample of ``labelled`` (``doc_id``, ``label`` 0 or 1) and the texts of ``docs``.

    Rows with another or no label are left out, and so are ids without a text.
    """
    labelled = labelled.where("label in (0, 1)")
    shares = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    chosen = sample_per_class(labelled.select("doc_id", "label"), "label", per_class)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams = [x.astype(np.uint16).tobytes() for x in present_ngrams(batch.column("text"))]
        return pa.RecordBatch.from_arrays([batch.column("label"), pa.array(grams, pa.binary())], ["label", "grams"])

    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select(
        F.col("label").cast("int").alias("label"), "text")
    rows = map_slices(texts, run, "label int, grams binary").toArrow()
    examples = [np.frombuffer(x, np.uint16).astype(np.int64) for x in rows.column("grams").to_pylist()]
    share = shares.get(1, 0) / max(1, sum(shares.values())) if shares else 0.5
    return fit(examples, rows.column("label").to_numpy().astype(np.int64), share)


def quality(model: QualityModel):
    """Column function: the score of a text from 0 to 1, higher for better; null counts as empty."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(x) for x in present_ngrams(texts)], pa.float64())

    return text_function(run, "double")
