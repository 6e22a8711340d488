"""How many members each two groups have in common, without listing the pairs of groups of every member."""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.settings import ensure_checkpoint_dir

# Tiles are counted in Python workers, which need not have this package
# installed: ship this module's code with the task instead of by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Groups on one side of a tile, and memberships that one task counts within a tile.
TILE_GROUPS = 1024
TILE_ROWS = 1 << 20
# Pairs that are in memory at a time; one member of a whole tile makes half as many.
PAIRS = 1 << 22


def _count_tile(member: np.ndarray, group: np.ndarray, crossing: np.ndarray | None, n: int) -> np.ndarray:
    """Common members of each two of ``n`` groups, as a matrix filled above its diagonal.

    ``crossing`` gives the side of each group where only pairs from different sides count.
    """
    order = np.lexsort((group, member))
    member, group = member[order], group[order]
    ends = np.searchsorted(member, member, "right")
    partners = ends - np.arange(len(member)) - 1
    before = np.concatenate([[0], np.cumsum(partners)])
    total, at = np.zeros(n * n, np.int64), 0
    while at < len(member):
        to = max(at + 1, int(np.searchsorted(before, before[at] + PAIRS, "right")) - 1)
        rows = np.repeat(np.arange(at, to), partners[at:to])
        others = rows + 1 + np.arange(len(rows)) - (before[rows] - before[at])
        a, b = group[rows], group[others]
        if crossing is not None:
            a, b = (x[crossing[a] != crossing[b]] for x in (a, b))
        total += np.bincount(a * n + b, minlength=n * n)
        at = to
    return total.reshape(n, n)


def _tile(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    names = rows.column("group").combine_chunks().dictionary_encode()
    group, names = names.indices.to_numpy().astype(np.int64), names.dictionary
    crossing = None
    if key[0].as_py() != key[1].as_py():
        crossing = np.zeros(len(names), np.int64)
        crossing[group] = rows.column("block").to_numpy()
    counts = _count_tile(rows.column("member").to_numpy(), group, crossing, len(names))
    a, b = np.nonzero(counts)
    return pa.table({"a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "shared": counts[a, b]})


def shared_members(members: DataFrame, tile_groups: int = TILE_GROUPS, tile_rows: int = TILE_ROWS) -> tuple[DataFrame, DataFrame]:
    """Sizes of all groups, and the common members of each two groups that have any.

    ``members`` has the columns ``group`` (string) and ``member`` (long); repeated rows count once, and rows with a null
    don't count.  Groups are dealt into blocks, and each two blocks make a tile.  A tile's members are dealt over tasks, each
    of which adds up its counts before they are shuffled; so a member of very many groups is split over all tiles.  Returns
    (``group``, ``members``) and (``a``, ``b``, ``shared``), the latter with one row per pair and ``a`` < ``b``.
    """
    ensure_checkpoint_dir(members.sparkSession)
    rows = members.select("group", F.col("member").cast("long").alias("member")).dropna().distinct().checkpoint()
    sizes = rows.groupBy("group").agg(F.count("*").alias("members"))
    groups, total = sizes.agg(F.count("*"), F.sum("members")).first()
    blocks = max(1, math.ceil(groups / tile_groups))
    # Each row lies in one tile for each block.
    parts = max(1, math.ceil((total or 0) * 2 / blocks / tile_rows))
    own = F.pmod(F.xxhash64("group"), F.lit(blocks))
    tiles = (rows.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
             .groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      F.pmod(F.xxhash64("member"), F.lit(parts)).alias("part")))
    counts = tiles.applyInArrow(_tile, "a string, b string, shared long")
    pairs = counts.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("shared").alias("shared"))
    return sizes, pairs
