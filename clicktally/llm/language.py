"""Language identification by sparse multinomial logistic regression.

Character n-grams are weighted by TF-IDF.  The model is trained with
follow-the-regularised-leader and elastic-net penalties, which leave most
weights at zero, and a temperature fitted on unseen texts makes its scores
match how often it is right.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.batches import map_slices, text_function
from clicktally.llm.ngrams import ngram_buckets, sample_per_class
from clicktally.llm.words import text_slices

SIZES = (1, 2, 3)
BITS = 15
UNDETERMINED = "und"

# Texts of each language that the model is trained on, at most (in expectation).
SAMPLE_PER_LANGUAGE = 600


@dataclass
class LanguageModel:
    """Weights by n-gram (scaled by its inverse document frequency) and language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def chances(self, logits: np.ndarray) -> np.ndarray:
        scaled = (logits - logits.max(-1, keepdims=True)) / self.temperature
        chance = np.exp(scaled)
        return chance / chance.sum(-1, keepdims=True)


def term_frequencies(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, its n-gram buckets and how often each occurs, scaled to a vector of length 1."""
    found = []
    for groups in ngram_buckets(texts, SIZES, BITS):
        counts = np.bincount(np.concatenate(groups), minlength=1 << BITS)
        buckets = np.flatnonzero(counts)
        values = counts[buckets].astype(float)
        found.append((buckets, values / max(1.0, float(values @ values)) ** 0.5))
    return found


def fit(examples: list[tuple[np.ndarray, np.ndarray]], languages: list[str], idf: np.ndarray, rounds: int = 5,
        rate: float = 1.0, lasso: float = 0.02, ridge: float = 0.01) -> LanguageModel:
    """Train on scaled term frequencies and their languages; a fifth of the examples sets the temperature."""
    names = sorted(set(languages))
    target = np.array([names.index(x) for x in languages], np.int64)
    shape = (len(idf) + 1, len(names))  # the last row is the bias
    lead, squares = np.zeros(shape), np.zeros(shape)
    draw = np.random.default_rng(0)
    order = draw.permutation(len(examples))
    tuned, fitted = order[:len(order) // 5], order[len(order) // 5:]

    def current(rows):
        z, n = lead[rows], squares[rows]
        return np.where(np.abs(z) > lasso, (np.sign(z) * lasso - z) / ((1 + np.sqrt(n)) / rate + ridge), 0.0)

    for _ in range(rounds if len(names) > 1 else 0):
        for i in draw.permutation(fitted):
            rows = np.append(examples[i][0], len(idf))
            values = np.append(examples[i][1] * idf[examples[i][0]], 1.0)
            weights = current(rows)
            logits = values @ weights
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[target[i]] -= 1
            gradient = values[:, None] * error
            n = squares[rows]
            lead[rows] += gradient - (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / rate * weights
            squares[rows] = n + gradient ** 2
    weights = current(np.arange(shape[0]))
    model = LanguageModel(names, weights[:-1] * idf[:, None], weights[-1], 1.0)
    if len(tuned) and len(names) > 1:
        logits = np.array([examples[i][1] @ model.weights[examples[i][0]] + model.bias for i in tuned])
        losses = []
        for model.temperature in np.geomspace(0.1, 10, 41).tolist():
            right = model.chances(logits)[np.arange(len(tuned)), target[tuned]]
            losses.append((-np.log(np.maximum(right, 1e-12)).mean(), model.temperature))
        model.temperature = min(losses)[1]
    return model


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and in how many of them each n-gram occurs, over all rows."""

    def run(batches):
        counts, texts = np.zeros(1 << BITS, np.int64), 0
        slices = (batch.column("text").slice(at, to - at) for batch in batches for at, to in text_slices(batch.column("text")))
        for column in slices:
            for groups in ngram_buckets(column, SIZES, BITS):
                seen = np.zeros(1 << BITS, bool)
                for buckets in groups:
                    seen[buckets] = True
                counts += seen
                texts += 1
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(counts[found], texts))],
                                         ["bucket", "texts"])

    rows = docs.select("text").mapInArrow(run, "bucket long, texts long").groupBy("bucket").agg(
        F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros((1 << BITS) + 1, np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("texts").to_numpy()
    return int(counts[-1]), counts[:-1]


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on ``doc_id``, ``text`` and ``lang``; rows without a text or language are left out.

    Document frequencies cover every row, the regression a bounded sample.
    """
    docs = docs.where("text is not null and lang is not null")
    texts, counts = document_frequencies(docs)
    idf = np.log((1 + texts) / (1 + counts))
    chosen = sample_per_class(docs.select("doc_id", "lang"), "lang", per_language).select("doc_id").distinct()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        pairs = term_frequencies(batch.column("text"))
        return pa.RecordBatch.from_arrays([
            batch.column("lang"), pa.array([b.astype(np.uint16).tobytes() for b, _ in pairs], pa.binary()),
            pa.array([v.astype(np.float32).tobytes() for _, v in pairs], pa.binary())], ["lang", "buckets", "counts"])

    rows = map_slices(docs.join(F.broadcast(chosen), "doc_id").select("lang", "text"), run,
                      "lang string, buckets binary, counts binary").toArrow().to_pylist()
    examples = [(np.frombuffer(r["buckets"], np.uint16).astype(np.int64),
                 np.frombuffer(r["counts"], np.float32).astype(float)) for r in rows]
    return fit(examples, [r["lang"] for r in rows], idf)


def language(model: LanguageModel):
    """Column function: the language of a text (``lang``) and the chance that it is right (``score``).

    A text that is null or has no letter is undetermined, with score 0, and so
    is every text if the model knows no language.
    """
    names = np.array(model.languages, object)
    weights = model.weights.astype(np.float32)

    def run(texts: pa.Array) -> pa.Array:
        lettered = pa.compute.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        if not len(names):
            lettered[:] = False
        logits = np.zeros((len(texts), max(1, len(names))))
        for i, (buckets, values) in enumerate(term_frequencies(texts)):
            if lettered[i]:
                logits[i] = values @ weights[buckets] + model.bias
        chances = model.chances(logits)
        lang = np.full(len(texts), UNDETERMINED, object)
        lang[lettered] = names[chances[lettered].argmax(1)] if len(names) else []
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()),
                                           pa.array(np.where(lettered, chances.max(1), 0.0))], ["lang", "score"])

    return text_function(run, "lang string, score double")
