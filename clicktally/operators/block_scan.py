"""Scans of sorted rows that may look back at everything before a row and ahead to the next one.

A Spark window over one key, or over no key at all, sorts that key's rows in a single task.  Here rows are range-partitioned
into blocks of similar size whatever their keys, so a busy key is spread over several tasks.  Each block is first summed up
in a small value; the values of all blocks are folded in order on the driver (one per block); then all blocks are scanned at
once, each with what the blocks before it carry in and with the summary of the block behind it.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.settings import ensure_checkpoint_dir

Batches = Iterator[pa.RecordBatch]

# Scans run in Python workers, which need not have this package
# installed: ship this module's code with the task instead of by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_blocks(df: DataFrame, order: Sequence[str], blocks: int, *, summarise: Callable[[Batches], Any],
                combine: Callable[[Any, Any], Any], scan: Callable[[Any, Any, Batches], Iterable[pa.RecordBatch]],
                schema: str, summary_columns: Sequence[str] | None = None) -> DataFrame:
    """Sort ``df`` by ``order`` and run ``scan(carry, following, batches)`` over each block of rows.

    ``summarise(batches)`` turns a block into a small value, ``combine(carry, summary)`` adds it to what the blocks
    before have carried on (None at first), and ``following`` is the summary of the next block (None at the end).
    Functions see non-empty batches only.  Summaries read ``summary_columns`` alone.  Rows that are equal in all of
    ``order`` meet in one block; a last column that tells them apart avoids that.  The sorted rows are checkpointed,
    so both passes see the same blocks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = (df.repartitionByRange(blocks, *order).sortWithinPartitions(*order)
            .withColumn("_block", F.spark_partition_id()).checkpoint())

    def outline(batches: Batches) -> Batches:
        block, batches = _open(batches)
        if block is not None:
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "summary": [pickle.dumps(summarise(batches))]})

    columns = summary_columns if summary_columns is not None else df.columns
    found = rows.select("_block", *columns).mapInArrow(outline, "block int, summary binary").collect()
    found = [(r["block"], pickle.loads(r["summary"])) for r in sorted(found, key=lambda r: r["block"])]
    context, carry = {}, None
    for (block, summary), following in zip(found, [s for _, s in found[1:]] + [None]):
        context[block] = (carry, following)
        carry = combine(carry, summary)

    def run(batches: Batches) -> Iterable[pa.RecordBatch]:
        block, batches = _open(batches)
        if block is not None:
            yield from scan(*context[block], batches)

    return rows.mapInArrow(run, schema)


def _open(batches: Batches) -> tuple[int | None, Batches]:
    """The number of a block and its non-empty batches."""
    filled = (b for b in batches if b.num_rows)
    first = next(filled, None)
    return (None, filled) if first is None else (first.column("_block")[0].as_py(), chain([first], filled))


def with_following(batches: Batches, last: dict[str, Any]) -> Iterator[tuple[pa.RecordBatch, dict[str, pa.Array]]]:
    """Each batch with the values that the columns named in ``last`` have in the next row.

    ``last`` holds these values for the row after all batches; None where there is no such row.
    """
    before = None
    for batch in chain(batches, [None]):
        if before is not None:
            ends = {name: pa.array([value], before.column(name).type) if batch is None else batch.column(name).slice(0, 1)
                    for name, value in last.items()}
            yield before, {name: pa.concat_arrays([before.column(name).slice(1), end]) for name, end in ends.items()}
        before = batch
