"""Hashed character n-grams and bounded training samples for the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.llm.words import string_buffers

SPREAD = np.uint32(0x9E3779B1)  # an odd multiplier that carries every bit to the top


def ngram_buckets(texts: pa.Array, sizes: tuple[int, ...], bits: int) -> Iterator[list[np.ndarray]]:
    """For each text, the buckets (below ``2 ** bits``) of its character n-grams, one array for each size."""
    data, offsets = string_buffers(texts)
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts_character = (data & 0xC0) != 0x80
    at = np.concatenate([[0], np.cumsum(starts_character)])[offsets].tolist()
    hashed, total = [], np.zeros(len(codes), np.uint32)
    for n in range(1, max(sizes) + 1):
        total = total[:max(0, len(codes) - n + 1)] * np.uint32(0x01000193) + codes[n - 1:]
        if n in sizes:
            hashed.append((n, (((total + np.uint32(n)) * SPREAD) >> np.uint32(32 - bits)).astype(np.int64)))
    for a, b in zip(at, at[1:]):
        yield [buckets[a:max(a, b - n + 1)] for n, buckets in hashed]


def sample_per_class(rows: DataFrame, label: str, per_class: int, key: str = "doc_id") -> DataFrame:
    """About ``per_class`` rows of each label, chosen by a hash of the key; all rows of rarer labels.

    The share to keep follows from the label counts, so no label's rows are
    gathered in one place.
    """
    counts = rows.groupBy(label).agg(F.count("*").alias("_rows"))
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(counts, label).where(place * F.col("_rows") < per_class).drop("_rows")


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model may learn from; rows without a key do not."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))
