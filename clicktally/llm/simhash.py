"""Near-duplicate detection with 64-bit SimHash fingerprints.

Fingerprints within a small bit distance are found exactly.  The 64 bits are
cut into ``distance + 2`` parts; two fingerprints that near agree on at least
two parts, so they meet in the block of one pair of parts.  Within a block
fingerprints are stored vertically, 64 to a word for each bit, and the
distances of one fingerprint to 64 others are counted at once.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.batches import keep, map_slices
from clicktally.llm.components import connected_components
from clicktally.llm.words import LOWER

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Larger blocks are cut into parts of about this many fingerprints, and every
# pair of parts is compared by a task of its own.
PART_SIZE = 1024

_LOWER = LOWER.tobytes()
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: each bit is the majority over the hashes of its shingles.

    Words are parted by ASCII white space and A-Z are lower-cased.  A text of
    fewer words is one shingle; one without words has the fingerprint 0.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts.tolist(), ends[shingle_words - 1:].tolist() or [len(joined)])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        octets = hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` (as a signed long) of each row's whole text; null counts as empty."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        found = np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                          ["doc_id", "fingerprint"])

    return map_slices(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run,
                      "doc_id long, fingerprint long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs`` with its group of near duplicates.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that can be reached over links
    between fingerprints at most ``max_distance`` bits apart.  Null and
    word-free texts share the fingerprint 0 and are linked like others.  Rows
    with a null ``doc_id`` are grouped too, but never name a group.
    """
    own = keep(fingerprints(docs, shingle_words))
    first = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_fingerprints(own.select("fingerprint").distinct(), max_distance))
    rooted = first.join(roots, first.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return own.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``max_distance`` bits apart.

    Within a block only a spanning set of links is returned, at most one per
    fingerprint, so a large group of near copies does not yield all its pairs.
    """
    spark = distinct.sparkSession
    edges = np.linspace(0, 64, max_distance + 3).astype(int)
    parts = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [np.array(x | y, np.uint64).view(np.int64).item() for x, y in combinations(parts, 2)]
    keyed = distinct.select("fingerprint", F.posexplode(F.array(*map(F.lit, masks))).alias("mask_no", "mask")).select(
        "mask_no", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("block"), "fingerprint")
    sizes = keyed.groupBy("mask_no", "block").count().where("count > 1")
    paired = (keyed.join(sizes, ["mask_no", "block"])
              .withColumn("parts", F.ceil(F.col("count") / PART_SIZE))
              .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("mask_no", "block", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"),
                      "fingerprint"))
    group = F.xxhash64("mask_no", "block", "p", "q")
    grouped = paired.select(group.alias("group"), "fingerprint")
    return (grouped.repartition(_width(spark), "group").sortWithinPartitions("group", "fingerprint")
            .mapInArrow(partial(_compare_groups, max_distance=max_distance), "a long, b long").distinct())


def _width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _compare_groups(batches, max_distance: int):
    """Links within each run of equal ``group`` values; a run may span batches."""
    kept = [np.zeros(0, np.int64), np.zeros(0, np.int64)]
    for batch in batches:
        rows = [np.concatenate([k, batch.column(i).to_numpy()]) for i, k in enumerate(kept)]
        whole = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
        kept = [x[whole:] for x in rows]
        if whole:
            yield _spanning_links(*(x[:whole] for x in rows), max_distance)
    if len(kept[0]):
        yield _spanning_links(*kept, max_distance)


def _spanning_links(group: np.ndarray, prints: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Link each fingerprint to the smallest one that it reaches within its group."""
    row, earlier = near_pairs(group, prints.view(np.uint64), max_distance)
    root = np.arange(len(prints))
    while True:
        low = np.minimum(root[row], root[earlier])
        after = root.copy()
        for ends in (row, earlier, root[row], root[earlier]):
            np.minimum.at(after, ends, low)
        after = after[after]
        if np.array_equal(after, root):
            break
        root = after
    linked = root != np.arange(len(prints))
    return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])


def near_pairs(group: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, earlier row) of one group at most ``max_distance`` bits apart.

    ``group`` is sorted.  Up to 64 fingerprints of a group form a column; bit
    plane ``b`` holds their bits ``b`` in one word.  A row is compared with a
    whole column at a time: each differing bit is added to carry-save counters
    that start so high that they overflow beyond the allowed distance.  Columns
    in which every counter has overflowed are abandoned.
    """
    at = np.arange(len(group))
    is_first = np.concatenate([[True], group[1:] != group[:-1]])
    slot = at - np.maximum.accumulate(np.where(is_first, at, 0))
    starts = np.flatnonzero(slot % 64 == 0)
    column = np.searchsorted(starts, at, "right") - 1
    bit = (slot % 64).astype(np.uint64)
    one = np.uint64(1)
    planes = [np.bitwise_or.reduceat(((prints >> np.uint64(b)) & one) << bit, starts) for b in range(64)]
    reach = slot // 64 + 1  # columns of the own group up to the own one
    ends = np.cumsum(reach)
    width = max_distance.bit_length()
    start_value = (1 << width) - 1 - max_distance
    found = []
    lower = 0
    while lower < len(at):
        upper = max(lower + 1, int(np.searchsorted(ends, (ends[lower - 1] if lower else 0) + (1 << 17), "right")))
        row = np.repeat(at[lower:upper], reach[lower:upper])
        back = np.repeat(ends[lower:upper], reach[lower:upper]) - np.arange(ends[upper - 1] - len(row), ends[upper - 1]) - 1
        other = column[row] - back
        over = np.where(back == 0, ~((one << bit[row]) - one), np.uint64(0))
        counters = [np.full(len(row), _FULL if start_value >> i & 1 else 0, np.uint64) for i in range(width)]
        for b in range(64):
            carry = planes[b][other] ^ (np.uint64(0) - ((prints[row] >> np.uint64(b)) & one))
            for i in range(width):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            over |= carry
            if b % 8 == 7:
                alive = over != _FULL
                row, other, over = row[alive], other[alive], over[alive]
                counters = [c[alive] for c in counters]
        pair, member = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        found.append((row[pair], starts[other[pair]] + member))
        lower = upper
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (at, at)
