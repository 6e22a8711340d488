"""Quality rules whose cutoffs are certified to spare good documents.

Each rule measures the share of a text that shows a fault.  How large a share is too large is settled with labelled
documents: cutoffs tighten step by step for as long as an exact binomial test shows that they reject at most a stated
share of good documents, and the best of them is taken.  The test is made for each stratum, such as a language.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.llm.batches import keep, map_slices
from clicktally.llm.words import SPACES, mix, polynomial_hash, split_words, string_buffers

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

# Base rules: texts with fewer words, or with a larger share of repeated words, always fail.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# At most this share of a stratum's good documents may be rejected, but for a chance of ERROR over all strata together.
FALSE_REJECTIONS = 0.05
ERROR = 0.05

# The share of faults at which each rule has severity 1, and the severities that are tried as limits, lax ones first.
# Both are fixed before any label is seen, which the tests rely on.
RULES = {"symbols": 0.1, "capitals": 0.1, "repeated_lines": 0.2, "repeated_words": 0.3}
LIMITS = (5.0, 3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def count_faults(texts: pa.Array) -> np.ndarray:
    """The counts named in ``COUNTS`` for each text, one column for each."""
    rows = len(texts)
    words = split_words(texts)
    data, offsets = string_buffers(texts)
    result = np.zeros((rows, len(COUNTS)), np.int64)
    symbols = np.searchsorted(offsets, np.flatnonzero(SYMBOLS[data]), "right") - 1
    result[:, 2] = np.bincount(symbols, minlength=rows)
    if not len(words.start):
        return result

    def per_text(text, weights=None):
        return np.bincount(text, weights, rows).astype(np.int64)

    def per_word(marked):
        return np.add.reduceat(marked, words.start, dtype=np.int64)

    result[:, 0] = np.diff(words.first)
    result[:, 1] = per_text(words.text, per_word(((data & 0xC0) != 0x80) & ~SPACES[data]))
    upper, lower = (per_word((data >= a) & (data < a + 26)) for a in (65, 97))
    result[:, 6] = per_text(words.text, (upper > 1) & (lower == 0))

    # Lines with a word: those in which a word is the first.
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, words.start)
    opens = np.concatenate([[True], (line[1:] != line[:-1]) | (words.text[1:] != words.text[:-1])])
    line, text = line[opens], words.text[opens]
    start = np.maximum(np.append(breaks, 0)[line - 1] + 1, offsets[text]) if len(breaks) else offsets[text]
    start = np.where(line == 0, offsets[text], start)
    end = np.minimum(np.append(breaks, len(data))[line], offsets[text + 1])
    whole = polynomial_hash(mix(data.astype(np.uint64) + np.uint64(1)), start, end)
    result[:, 5] = per_text(text)
    result[:, 3] = result[:, 5] - per_text(text[np.unique(_within(whole, text), return_index=True)[1]])

    hashes, one_text = words.windows(3)
    at = np.flatnonzero(one_text)
    _, which, found = np.unique(_within(hashes[at], words.text[at]), return_inverse=True, return_counts=True)
    covered = np.zeros(len(words.start), bool)
    for step in range(3):
        covered[at[found[which] > 1] + step] = True
    result[:, 4] = per_text(words.text, covered)
    return result


def _within(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))


def measure(docs: DataFrame, stratum: str) -> DataFrame:
    """``doc_id``, ``stratum``, the ``COUNTS`` of each whole text and whether it fails a base rule (``base_failed``).

    Null texts have no words.  Other columns are left out.
    """
    kinds = dict(docs.dtypes)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = count_faults(batch.column("text"))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("stratum"), *map(pa.array, counts.T)],
                                          ["doc_id", "stratum", *COUNTS])

    found = map_slices(docs.select("doc_id", F.col(stratum).alias("stratum"), "text"), run,
                       f"doc_id {kinds['doc_id']}, stratum {kinds[stratum]}, " + ", ".join(f"{c} long" for c in COUNTS))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return found.withColumn("base_failed", failed)


def severity() -> Column:
    """How far a measured text goes by its worst rule: the share of faults over the one that has severity 1."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    shares = {"symbols": F.col("n_symbols") / words, "capitals": F.col("n_capitals") / words,
              "repeated_lines": F.col("n_dup_lines") / lines, "repeated_words": F.col("n_repeat_words") / words}
    return F.greatest(*(shares[rule] / unit for rule, unit in RULES.items()))


def chance_of_at_most(k: int, n: int, share: float) -> float:
    """The exact binomial chance of at most ``k`` hits in ``n`` draws that each hit with chance ``share``."""
    if k >= n:
        return 1.0
    i = np.arange(k)
    steps = np.log((n - i) / (i + 1)) + math.log(share / (1 - share))
    return min(1.0, float(np.exp(n * math.log1p(-share) + np.concatenate([[0.0], np.cumsum(steps)])).sum()))


def certify(measured: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """The limit of ``severity`` for each stratum that is shown to spare good documents and parts them best from others.

    ``labels`` has ``doc_id`` and ``good``; ids with both labels are left out, and so are documents that fail a base
    rule.  Limits are tried in order until one is not certified, which needs no correction; ``error`` is shared out
    over the strata.  Of the certified limits, the one counts that rejects the largest share of other documents less
    that of good ones.  Strata with too few good documents to certify anything have no row, so the rows that reach the
    driver are fewer than labels / 50 at the standard settings.
    """
    agreed = labels.groupBy("doc_id").agg(F.min("good").alias("good"), F.max("good").alias("_most")).where("good = _most")
    least = math.ceil(math.log(error) / math.log1p(-false_rejections))
    over = [F.count_if((F.col("good") == good) & (F.col("severity") > limit)).alias(f"{name}_{i}")
            for i, limit in enumerate(LIMITS) for name, good in (("good", True), ("other", False))]
    strata = (measured.where("not base_failed").join(agreed.select("doc_id", "good"), "doc_id").withColumn("severity", severity())
              .groupBy("stratum").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("other"), *over)
              .where(F.col("good") >= least).collect())
    found = []
    for row in strata:
        certified = []
        for i, limit in enumerate(LIMITS):
            rejected = row[f"good_{i}"]
            if chance_of_at_most(rejected, row.good, false_rejections) > error / len(strata):
                break
            certified.append((row[f"other_{i}"] / max(row.other, 1) - rejected / row.good, limit))
        if certified:
            found.append((row.stratum, max(certified)[1]))
    return measured.sparkSession.createDataFrame(found, f"stratum {dict(measured.dtypes)['stratum']}, `limit` double")


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measure every row's whole text and decide whether to keep it.

    Returns the columns of ``measure``, the text's ``severity``, the certified ``limit`` of its stratum and ``kept``.
    A text goes if it fails a base rule or exceeds the limit; where no limit is certified, base rules alone decide.
    Rows without a stratum form one of their own.  Repeated rows are judged alike; an empty table gives an empty one.
    """
    measured = keep(measure(docs, stratum))
    limits = certify(measured, labels).withColumnRenamed("stratum", "_stratum")
    found = measured.withColumn("severity", severity()).join(limits, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    spared = F.coalesce(F.col("severity") <= F.col("limit"), F.lit(True))
    return found.drop("_stratum").withColumn("kept", ~F.col("base_failed") & spared)
