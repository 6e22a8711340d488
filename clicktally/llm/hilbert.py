"""Order rows along a Hilbert curve and cut them into shards.

Each dimension is quantised at its quantiles, the grid cells are numbered along
the curve, and runs of the ordered rows become shards.  Rows that are near in
all dimensions end up in the same shard, so the minima and maxima of a shard's
files exclude it for filters on any of the dimensions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.llm.batches import keep, ranked

# Cells for each dimension, as a power of two.
BITS = 5


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (one column for each dimension).

    Follows Skilling's transform: from the top bit down, lower bits are
    exchanged or inverted to the orientation of their quadrant, and a Gray code
    then gives the bits of the index.
    """
    axes = [c.astype(np.int64) for c in np.asarray(cells).T]
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i, axis in enumerate(axes):
            inverts = (axis & level) > 0
            swap = np.where(inverts, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(inverts, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
        level >>= 1
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> b & 1, (1 << b) - 1, 0)
    index = np.zeros_like(flip)
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis ^ flip) >> b & 1
    return index


def as_number(column: Column, kind: str) -> Column:
    """A number in the order of the column: itself, or the first seven bytes of a string; null comes first."""
    if kind == "string":
        column = F.conv(F.rpad(F.hex(F.substring(F.encode(column, "utf-8"), 1, 7)), 14, "0"), 16, 10)
    return F.coalesce(column.cast("double"), F.lit(-float("inf")))


def hilbert_shards(df: DataFrame, dimensions: list[str], key: str, shards: int = 16) -> DataFrame:
    """Add ``curve``, ``shard`` and ``slot`` to every row.

    Shards are runs along the curve over the ``dimensions`` whose row counts
    differ by one at most; ``slot`` numbers the rows of a shard from 0.  Ties
    are ordered by ``key``.  Columns of these three names are replaced.
    """
    df = keep(df.drop("curve", "shard", "slot", "rank"))
    kinds = dict(df.dtypes)
    numbers = [as_number(F.col(c), kinds[c]) for c in dimensions]
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = df.agg(*(F.percentile_approx(n, F.array(*map(F.lit, shares)), 1000).alias(str(i)) for i, n in enumerate(numbers))).first()
    cuts = [np.unique(np.array(c or [], float)) for c in cuts]

    def place(*values: pa.Array) -> pa.Array:
        cells = [np.searchsorted(c, v.to_numpy(zero_copy_only=False), "right") for c, v in zip(cuts, values)]
        return pa.array(curve_index(np.stack(cells, 1), BITS))

    place.__annotations__ = {"values": pa.Array, "return": pa.Array}
    rows = ranked(df.withColumn("curve", F.arrow_udf(place, "long")(*numbers)), "curve", *dimensions, key)
    total = df.count()
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return rows.withColumn("shard", F.expr(f"cast(rank * {shards} div {max(1, total)} as int)")).withColumn(
        "slot", F.col("rank") - first).drop("rank")


def shard_ranges(sharded: DataFrame, dimensions: list[str]) -> DataFrame:
    """Rows, and smallest and largest value of each dimension, by shard: what a reader prunes files by."""
    return sharded.groupBy("shard").agg(F.count("*").alias("rows"), *(
        f(c).alias(f"{f.__name__}_{c}") for c in dimensions for f in (F.min, F.max)))
