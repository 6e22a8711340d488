"""Running aggregates along a total order, without a single-task window.

``Window.orderBy(...)`` with no partition moves every row into one task.
``ordered_scan`` instead range-partitions the rows on the order into blocks
of similar size (Spark samples the keys, so a hot key range is split like
any other), summarises each block with a normal aggregate, combines the
summaries of all earlier blocks into a carry on that small table (one row
per block, so it is bounded by the block count and safe to broadcast), and
then scans each block in order with vectorised numpy inside ``mapInArrow``,
seeded by its carry.

The input is persisted while Spark samples it for the range boundaries and
shuffles it, so upstream work (such as decoding messages) runs once.  The
range-partitioned, sorted rows are checkpointed (a reliable checkpoint
in ``spark.checkpoint.dir``) before they are used twice.  Both the block
summaries and the scan then read the same materialised partitions, so the
block ids agree whatever the optimiser does with either branch, and a lost
executor does not force the upstream work to run again.
"""

from __future__ import annotations

import sys
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktally.settings import ensure_checkpoint_dir

_NULL = np.iinfo(np.int64).min

# The scan runs in Python workers, which need not have this package
# installed: ship this module's code with the task instead of by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _to_int64(arr) -> np.ndarray:
    return np.asarray(arr.fill_null(_NULL).to_numpy(zero_copy_only=False), dtype=np.int64)


def _from_int64(values: np.ndarray) -> pa.Array:
    return pa.array(values, type=pa.int64(), mask=values == _NULL)


def _forward_fill(v: np.ndarray, seed: int) -> np.ndarray:
    """Last non-null value up to each position (inclusive), seeded."""
    idx = np.where(v != _NULL, np.arange(v.size), -1)
    idx = np.maximum.accumulate(idx)
    return np.where(idx >= 0, v[np.maximum(idx, 0)], seed)


def _segments(keys: list, first_prev) -> np.ndarray:
    """Index of the segment each row belongs to (a new one at every key change)."""
    n = len(keys[0])
    change = np.zeros(n, dtype=bool)
    for k in keys:
        change[1:] |= k[1:] != k[:-1]
    change[0] = first_prev is None or any(first_prev[i] != keys[i][0] for i in range(len(keys)))
    return np.cumsum(change), change


def _segmented(how: str, v: np.ndarray, seg_start: np.ndarray, seed: int, empty: int) -> np.ndarray:
    """Inclusive running aggregate restarting at each ``seg_start``; row 0 continues ``seed``."""
    n = v.size
    starts = np.flatnonzero(seg_start)
    bounds = np.append(starts, n)
    out = np.empty(n, dtype=np.int64)
    pieces = [(0, bounds[0], seed)] if bounds[0] > 0 else []
    pieces += [(bounds[i], bounds[i + 1], empty) for i in range(len(starts))]
    for lo, hi, s in pieces:
        seg = v[lo:hi]
        if how == "max":
            out[lo:hi] = np.maximum.accumulate(np.maximum(seg, s))
        elif how == "last":
            out[lo:hi] = _forward_fill(seg, s)
        else:
            out[lo:hi] = np.cumsum(np.where(seg == _NULL, 0, seg)) + s
    return out


def _scan(how: str, value: str, key_cols: Sequence[str], inclusive: str | None, exclusive: str | None,
          drop_repeats: bool, out_names: Sequence[str], segment_cols: Sequence[str] = ()):
    empty = 0 if how == "sum" else _NULL

    def run(batches):
        running = None
        last_key = None
        last_seg = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if running is None:
                carry = batch.column("_carry")[0].as_py()
                running = empty if carry is None else int(carry)
                if segment_cols:
                    ck = [batch.column(f"_ck{i}")[0].as_py() for i in range(len(segment_cols))]
                    first = [batch.column(c)[0].as_py() for c in segment_cols]
                    if carry is None or ck != first:
                        running = empty
                    last_seg = tuple(first)
            if drop_repeats:
                keys = [batch.column(k).to_numpy(zero_copy_only=False) for k in key_cols]
                same = np.ones(batch.num_rows, dtype=bool)
                for k in keys:
                    same[1:] &= k[1:] == k[:-1]
                same[0] = last_key is not None and all(last_key[i] == keys[i][0] for i in range(len(keys)))
                last_key = tuple(k[-1] for k in keys)
                if same.any():
                    batch = batch.filter(pa.array(~same))
                    if batch.num_rows == 0:
                        continue
            v = _to_int64(batch.column(value))
            if segment_cols:
                segs = [batch.column(c).to_numpy(zero_copy_only=False) for c in segment_cols]
                _, starts = _segments(segs, last_seg)
                last_seg = tuple(k[-1] for k in segs)
                incl = _segmented(how, v, starts, running, empty)
                prev = np.empty_like(incl)
                prev[0] = running if not starts[0] else empty
                prev[1:] = np.where(starts[1:], empty, incl[:-1])
                cols = {}
                if inclusive:
                    cols[inclusive] = _from_int64(incl)
                if exclusive:
                    cols[exclusive] = _from_int64(prev)
                running = int(incl[-1])
                arrays = [cols[n] if n in cols else batch.column(n) for n in out_names]
                yield pa.RecordBatch.from_arrays(arrays, names=list(out_names))
                continue
            if how == "max":
                incl = np.maximum.accumulate(np.maximum(v, running))
            elif how == "last":
                incl = _forward_fill(v, running)
            else:
                incl = np.cumsum(np.where(v == _NULL, 0, v)) + running
            cols = {}
            if inclusive:
                cols[inclusive] = _from_int64(incl)
            if exclusive:
                excl = np.empty_like(incl)
                excl[0] = running
                excl[1:] = incl[:-1]
                cols[exclusive] = _from_int64(excl)
            running = int(incl[-1])
            arrays = [cols[n] if n in cols else batch.column(n) for n in out_names]
            yield pa.RecordBatch.from_arrays(arrays, names=list(out_names))
    return run


def ordered_scan(df: DataFrame, order: Sequence[str], value: str, how: str = "max", *,
                 keys: Sequence[str] = (), inclusive: str | None = None, exclusive: str | None = None,
                 descending: bool = False, blocks: int = 200, drop_repeats: bool = False,
                 cached: bool = False) -> DataFrame:
    """Add a running aggregate of the bigint column ``value`` along ``order``.

    ``how`` is ``"max"`` (running maximum, nulls skipped), ``"sum"`` (running
    sum, nulls as 0) or ``"last"`` (the last non-null value).  With ``keys``
    the aggregate restarts for every distinct key (like a window partitioned
    by the keys), yet a key holding a large share of the rows is still split
    over several blocks.  ``inclusive`` names a column for the aggregate over
    all rows up to and including each row, ``exclusive`` one over the rows
    strictly before it (null where there are none; 0 for sums).  ``order``
    must be unique per row (within a key) for a deterministic result, except
    that with ``drop_repeats`` rows equal in every order column are taken as
    copies of one row and only one is kept.  Order and key columns must be
    numbers or strings; other columns pass through Arrow unchanged.  ``df`` is
    read twice, so it is persisted meanwhile, unless it reads ``cached`` rows.
    """
    if how not in ("max", "sum", "last"):
        raise ValueError(f"unknown running aggregate {how!r}")
    if how == "sum" and drop_repeats:
        raise ValueError("a running sum needs distinct rows; remove copies first")
    if keys and (how == "last" or drop_repeats):
        raise ValueError("per-key scans support max and sum over distinct rows")
    ensure_checkpoint_dir(df.sparkSession)
    keys = list(keys)
    full = keys + list(order)
    sort_cols = [F.col(c).desc() if descending else F.col(c).asc() for c in full]
    staged = df if cached else df.persist()
    ranged = (staged.repartitionByRange(blocks, *sort_cols).sortWithinPartitions(*sort_cols)
              .checkpoint(eager=True))
    if not cached:
        staged.unpersist()
    ranged = ranged.withColumn("_blk", F.spark_partition_id())
    upto_before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    agg = {"max": F.max, "sum": lambda c: F.sum(F.coalesce(F.col(c), F.lit(0)))}
    if keys:
        carry_df = _keyed_carry(ranged, keys, full, value, how, descending)
    elif how in ("max", "sum"):
        summary = ranged.groupBy("_blk").agg(agg[how](value).alias("_b"))
        carry = (F.max if how == "max" else F.sum)("_b").over(upto_before)
        carry_df = summary.select("_blk", carry.cast("bigint").alias("_carry"))
    else:
        pos = F.when(F.col(value).isNotNull(), F.struct(*order))
        pick = F.min_by if descending else F.max_by
        summary = ranged.groupBy("_blk").agg(pick(value, pos).alias("_b"))
        carry = F.last("_b", ignorenulls=True).over(upto_before)
        carry_df = summary.select("_blk", carry.cast("bigint").alias("_carry"))
    with_carry = ranged.join(F.broadcast(carry_df), "_blk", "left")
    out_fields = list(df.schema.fields)
    out_names = [f.name for f in out_fields]
    extra = [T.StructField(n, T.LongType()) for n in (inclusive, exclusive) if n]
    schema = T.StructType(out_fields + extra)
    carry_keys = [f"_ck{i}" for i in range(len(keys))]
    fn = _scan(how, value, list(order), inclusive, exclusive, drop_repeats,
               out_names + [f.name for f in extra], keys)
    return (with_carry.sortWithinPartitions(*sort_cols)
            .select(*out_names, "_carry", *carry_keys)
            .mapInArrow(fn, schema))


def _keyed_carry(ranged: DataFrame, keys: list, full: list, value: str, how: str, descending: bool) -> DataFrame:
    """Per block: the aggregate its first key carries in from earlier blocks.

    A key spanning several blocks is the last key of every earlier block it
    appears in, so the carry is the combination of those blocks' last-key
    aggregates.  All tables here have at most one row per block.
    """
    pos = F.struct(*full)
    first_of, last_of = (F.max_by, F.min_by) if descending else (F.min_by, F.max_by)
    ends = ranged.groupBy("_blk").agg(first_of(F.struct(*keys), pos).alias("_first"),
                                      last_of(F.struct(*keys), pos).alias("_last"))
    lasts = ends.select("_blk", *[F.col("_last")[k].alias(k) for k in keys])
    tail = (ranged.join(F.broadcast(lasts), ["_blk", *keys])
            .groupBy("_blk", *keys)
            .agg((F.max(value) if how == "max" else F.sum(F.coalesce(F.col(value), F.lit(0)))).alias("_tail")))
    firsts = ends.select(F.col("_blk").alias("_b"), *[F.col("_first")[k].alias(k) for k in keys])
    pairs = firsts.join(tail, keys).filter(F.col("_blk") < F.col("_b"))
    combine = F.max("_tail") if how == "max" else F.sum("_tail")
    carried = pairs.groupBy("_b", *keys).agg(combine.cast("bigint").alias("_carry"))
    return carried.select(F.col("_b").alias("_blk"), "_carry",
                          *[F.col(k).alias(f"_ck{i}") for i, k in enumerate(keys)])




def row_numbers(df: DataFrame, order: Sequence[str], out: str, blocks: int = 200) -> DataFrame:
    """1-based position of each row along ``order``; ties get consecutive numbers."""
    return (ordered_scan(df.withColumn("_one", F.lit(1).cast("bigint")), order, "_one", "sum",
                         inclusive=out, blocks=blocks)
            .drop("_one"))
