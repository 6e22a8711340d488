"""Find passages of benchmark items in a corpus with a distributed positional inverted index.

Each passage is told by its two rarest terms.  The index stores where such terms lie in the texts; joining their postings,
shifted by the terms' places in the passage, leaves the few texts that may hold it.  There the postings of all its terms are
intersected from the rarest one on, which gives exact passages and those whose words are a little off their places.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.batches import map_slices, store, text_function
from clicktally.llm.words import NON_ALPHANUMERIC, Words, mix, split_words, text_slices

PASSAGE_WORDS = 10

# Words that a near match may be off its place in the passage.
NEAR_SLACK = 2

FOUND = "n_words long, n_hit long, items array<string>, near_items array<string>"

# Terms are counted, and told from terms that no passage needs, by so many bits of their hash.
TERM_BITS = 18

# The postings of a term are split into parts of about this many.
PART_POSTINGS = 100_000

# Positions are joined in blocks of this many words.
POSITION_BLOCK = 16


@dataclass
class Passages:
    """Distinct passages as rows of term numbers (-1 beyond their end), and the items they belong to."""

    terms: np.ndarray  # sorted word hashes; a word's place is its term number
    words: np.ndarray
    lengths: np.ndarray
    items: list[str | None]
    item: np.ndarray


def _runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of every run of ``size`` words; a shorter text is one run, one without words none."""
    count = np.diff(words.first)
    runs = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    text = np.repeat(np.arange(len(count)), runs)
    start = words.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    return start, np.minimum(count, size)[text], text


def _passages(hashes: np.ndarray, start: np.ndarray, lengths: np.ndarray, items: list[str | None], item: np.ndarray) -> Passages:
    terms, numbers = np.unique(hashes, return_inverse=True)
    place = np.arange(lengths.max(initial=1))
    rows = np.append(numbers, -1)[np.where(place < lengths[:, None], start[:, None] + place, len(numbers))]
    return Passages(terms, rows, lengths, items, item)


def passages(items: list[tuple[str | None, str | None]], size: int = PASSAGE_WORDS) -> Passages:
    """Every run of ``size`` words of each (id, text); a shorter item is one passage, one without words none."""
    words = split_words(pa.array([text for _, text in items], pa.string()), NON_ALPHANUMERIC, lower=True)
    start, lengths, item = _runs(words, size)
    return _passages(words.hash, start, lengths, [None if i is None else str(i) for i, _ in items], item)


class PositionalIndex:
    """Positions of the benchmark terms in a slice of texts, in order by term and position."""

    def __init__(self, words: Words, terms: np.ndarray):
        self.words = words
        place = np.minimum(np.searchsorted(terms, words.hash), max(0, len(terms) - 1))
        position = np.flatnonzero(terms[place] == words.hash) if len(terms) else np.zeros(0, np.int64)
        self.stride = len(words.hash) + 64  # room for shifts beyond the last word
        self.postings = np.sort(place[position] * self.stride + position)
        self.first = np.searchsorted(self.postings, np.arange(len(terms) + 1) * self.stride)

    def find(self, wanted: Passages, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Passage numbers and start positions of all occurrences within one text.

        With ``slack`` the terms may lie so many words off their places.  What
        is found in a text does not depend on the other texts of the slice.
        """
        known = wanted.words >= 0
        counts = np.where(known, np.diff(self.first)[wanted.words], np.iinfo(np.int64).max)
        present = np.flatnonzero(counts.min(1, initial=np.iinfo(np.int64).max) > 0)
        order = counts[present].argsort(1, kind="stable")
        rarest = wanted.words[present, order[:, 0]]
        found = np.diff(self.first)[rarest]
        passage = np.repeat(np.arange(len(present)), found)
        within = np.arange(len(passage)) - np.repeat(np.cumsum(found) - found, found)
        start = self.postings[self.first[rarest][passage] + within] % self.stride - order[passage, 0]
        if slack:
            passage, start = np.repeat(passage, 2 * slack + 1), (start[:, None] + np.arange(-slack, slack + 1)).ravel()
        last = start + wanted.lengths[present][passage] - 1
        inside = (start >= 0) & (last < len(self.words.hash))
        passage, start, last = passage[inside], start[inside], last[inside]
        inside = self.words.text[start] == self.words.text[last]
        passage, start = passage[inside], start[inside]
        postings = np.append(self.postings, np.iinfo(np.int64).max)
        for step in range(0 if slack else 1, wanted.words.shape[1]):
            place = order[passage, step]
            term, text = wanted.words[present[passage], place], self.words.text[start]
            low = np.maximum(start + place - slack, self.words.first[text])
            high = np.minimum(start + place + slack, self.words.first[text + 1] - 1)
            hit = (term < 0) | (postings[np.searchsorted(self.postings, term * self.stride + low)] <= term * self.stride + high)
            passage, start = passage[hit], start[hit]
        return present[passage], start


def contamination(wanted: Passages, slack: int = NEAR_SLACK):
    """Column function that judges a text against passages of a benchmark.

    ``n_words`` counts its words and ``n_hit`` those inside an exact passage;
    ``items`` are the sorted ids of the items with exact passages, and
    ``near_items`` those of further items whose words occur with gaps or
    swaps of up to ``slack`` words.  A null text has no words.
    """

    return text_function(lambda texts: _judge(texts, wanted, slack), FOUND)


def _judge(texts: pa.Array, wanted: Passages, slack: int) -> pa.Array:
    words = split_words(texts, NON_ALPHANUMERIC, lower=True)
    index = PositionalIndex(words, wanted.terms)
    passage, start = index.find(wanted)
    change = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + wanted.lengths[passage], -1)
    hits = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    exact = _items(wanted, words, passage, start, len(texts))
    near = _items(wanted, words, *index.find(wanted, slack), len(texts)) if slack else exact
    return pa.StructArray.from_arrays([
        pa.array(np.diff(words.first)), pa.array(np.diff(hits[words.first])),
        pa.array([sorted(x) for x in exact], pa.list_(pa.string())),
        pa.array([sorted(y - x) for x, y in zip(exact, near)], pa.list_(pa.string())),
    ], ["n_words", "n_hit", "items", "near_items"])


def _items(wanted: Passages, words: Words, passage: np.ndarray, start: np.ndarray, texts: int) -> list[set[str]]:
    found: list[set[str]] = [set() for _ in range(texts)]
    for text, item in set(zip(words.text[start].tolist(), wanted.item[passage].tolist())):
        if wanted.items[item] is not None:
            found[text].add(wanted.items[item])
    return found


def judge(docs: DataFrame, benchmark: DataFrame, slack: int = NEAR_SLACK, size: int = PASSAGE_WORDS) -> DataFrame:
    """Add ``found``, what ``contamination`` tells of each ``text``, for a benchmark of any size.

    ``benchmark`` has ``item_id`` and ``text``; items without an id are looked for, but not named.  A column ``found`` of
    ``docs`` is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    columns = [c for c in docs.columns if c != "found"]
    rows = store(docs.select(*columns, F.monotonically_increasing_id().alias("_row")))
    near = rows.join(_possible_passages(rows.select("_row", "text"), items, slack, size), "_row", "left")
    found = text_function(lambda texts, possible: _judge(texts, _listed_passages(possible), slack), FOUND)
    return near.withColumn("found", found("text", "_possible")).select(*columns, "found")


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def _term_counts(texts: DataFrame) -> np.ndarray:
    """How often terms occur in all texts, by ``TERM_BITS`` bits of their hash."""

    def run(batches):
        counts = np.zeros(1 << TERM_BITS, np.int64)
        for batch in batches:
            for at, to in text_slices(batch.column("text")):
                words = split_words(batch.column("text").slice(at, to - at), NON_ALPHANUMERIC, lower=True)
                counts += np.bincount(_buckets(words.hash), minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "count"])

    rows = texts.select("text").mapInArrow(run, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(1 << TERM_BITS, np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("count").to_numpy()
    return counts


def _possible_passages(texts: DataFrame, items: DataFrame, slack: int, size: int) -> DataFrame:
    """The passages whose two rarest terms lie in a text about as far apart as in the passage: ``_row``, ``_possible``.

    Passages that share these terms and their distance are looked up as one.
    """
    counts = _term_counts(texts)
    parts = 1 + counts // PART_POSTINGS
    pair = ["term", "second", "apart"]
    wanted = store(map_slices(items, lambda x: _item_passages(x, size, counts, parts), "item string, words array<long>, term long, second long, apart long, parts long")
                   .withColumn("passage", F.monotonically_increasing_id()))
    # Only terms that tell a passage, and a few that share their bits, are indexed.
    telling = np.zeros(1 << TERM_BITS, bool)
    bits = F.explode(F.array(*(F.shiftrightunsigned(c, 64 - TERM_BITS) for c in ("term", "second")))).alias("bucket")
    telling[wanted.select(bits).distinct().toArrow().column("bucket").to_numpy()] = True
    postings = store(map_slices(texts, lambda x: _postings(x, telling, parts), "term long, _row long, position long, part long"))
    block = [F.floor((F.col("position") + d) / POSITION_BLOCK) for d in (-2 * slack, 2 * slack)]
    others = postings.select(F.col("term").alias("second"), "_row", F.col("position").alias("other"),
                             F.explode(F.sequence(*block)).alias("block"))
    pairs = wanted.select(*pair, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")).distinct()
    met = (pairs.join(postings, ["term", "part"]).withColumn("block", F.floor((F.col("position") + F.col("apart")) / POSITION_BLOCK))
           .join(others, ["second", "_row", "block"])
           .where(F.abs(F.col("other") - F.col("position") - F.col("apart")) <= 2 * slack).select("_row", *pair).distinct())
    return met.join(wanted, pair).groupBy("_row").agg(F.collect_list(F.struct("passage", "item", "words")).alias("_possible"))


def _postings(batch: pa.RecordBatch, telling: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    words = split_words(batch.column("text"), NON_ALPHANUMERIC, lower=True)
    at = np.flatnonzero(telling[_buckets(words.hash)])
    hashes, text = words.hash[at], words.text[at]
    rows = batch.column("_row").to_numpy()[text]
    part = (mix(rows.astype(np.uint64)) % parts[_buckets(hashes)].astype(np.uint64)).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (hashes.view(np.int64), rows, at - words.first[text], part)],
                                      ["term", "_row", "position", "part"])


def _item_passages(batch: pa.RecordBatch, size: int, counts: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    """Every passage of the items whose terms all occur in the texts, with its two rarest terms and their distance."""
    words = split_words(batch.column("text"), NON_ALPHANUMERIC, lower=True)
    start, lengths, text = _runs(words, size)
    place = np.arange(size)
    terms = np.append(words.hash, np.uint64(0))[np.minimum(start[:, None] + place, len(words.hash))]
    often = np.where(place < lengths[:, None], counts[_buckets(terms)], np.iinfo(np.int64).max)
    known = often.min(1, initial=np.iinfo(np.int64).max) > 0
    start, lengths, text, terms, often = (x[known] for x in (start, lengths, text, terms, often))
    order, row = often.argsort(1, kind="stable"), np.arange(len(start))
    first = order[:, 0]
    second = np.where(lengths > 1, order[:, min(1, size - 1)], first)
    ends = np.cumsum(lengths)
    at = np.repeat(start - (ends - lengths), lengths) + np.arange(lengths.sum())
    rows = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(words.hash[at].view(np.int64)))
    rarest = terms[row, first]
    return pa.RecordBatch.from_arrays(
        [batch.column("item").take(pa.array(text)), rows, pa.array(rarest.view(np.int64)), pa.array(terms[row, second].view(np.int64)),
         pa.array(second - first), pa.array(parts[_buckets(rarest)])], ["item", "words", "term", "second", "apart", "parts"])


def _listed_passages(possible: pa.Array) -> Passages:
    """The distinct passages that a column lists for its texts."""
    rows = possible.flatten()
    _, once = np.unique(rows.field("passage").to_numpy(zero_copy_only=False).astype(np.int64), return_index=True)
    rows = rows.take(pa.array(once))
    words = rows.field("words")
    lengths = words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    hashes = words.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return _passages(hashes, np.cumsum(lengths) - lengths, lengths, rows.field("item").to_pylist(), np.arange(len(rows)))
