"""Prefix sums along a linked list that is spread over many tasks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.batches import keep

# Rows of a list that one task links up at a time.
BLOCK = 1 << 18


def _join_runs(ids: np.ndarray, following: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join the rows that follow one another here into runs.

    Returns each row's first row of the run (as an index), the next id behind the run, and the weights before the row
    within its run; for first rows, the weights of the whole run instead.
    """
    order = np.argsort(ids)
    at = order[np.minimum(np.searchsorted(ids, following, sorter=order), len(ids) - 1)]
    linked = np.flatnonzero(ids[at] == following)
    head, before = np.arange(len(ids)), np.zeros_like(weights)
    head[at[linked]] = linked
    before[:, at[linked]] = weights[:, linked]
    while True:  # each round doubles the distance that is looked back
        further = head[head]
        if (further == head).all():
            break
        before += before[:, head]
        head = further
    last = np.ones(len(ids), bool)
    last[linked] = False
    following, result = following.copy(), before.copy()
    following[head[last]] = following[last]
    result[:, head[last]] = before[:, last] + weights[:, last]
    return head, following, result


def rank_list(links: DataFrame, weights: list[str], block: int = BLOCK) -> DataFrame:
    """For each row of one linked list, the sum of every weight over the rows before it.

    ``links`` has the long columns ``id``, ``next`` (-1 at the end) and those named in ``weights``; returns ``id`` and
    the sums under the same names.  Each round joins runs of rows that lie in one block into their first row, which
    carries the run's weights on.  Blocks follow the ids at first, so neighbours should have close ids; later, a coin for
    each id decides which rows move to their successor, so a quarter of any list goes in every round.  What fits in one
    block is finished there, and then the rows that were joined get their sums back, round by round.
    """
    joined, rows = [], links
    while True:
        blocks = math.ceil(rows.count() / block)
        if blocks <= 1:
            placed = rows.repartition(1)
        elif not joined:
            placed = rows.repartitionByRange(blocks, "id")
        else:
            first, second = (F.xxhash64(c, F.lit(len(joined))) % 2 == 0 for c in ("id", "next"))
            placed = rows.repartition(blocks, F.when(first & ~second & (F.col("next") >= 0), F.col("next")).otherwise(F.col("id")))

        def run(batches):
            table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
            if table is None:
                return
            ids, following, *values = (table.column(c).to_numpy() for c in ("id", "next", *weights))
            head, following, values = _join_runs(ids, following, np.stack(values))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, ids[head], following, *values)], ["id", "head", "next", *weights])

        found = keep(placed.select("id", "next", *weights).mapInArrow(
            run, "id long, head long, next long, " + ", ".join(f"`{w}` long" for w in weights)))
        joined.append(found.where("id <> head"))
        rows = found.where("id = head").drop("head")
        if blocks <= 1:
            break
    known = rows.select("id", *(F.lit(0).cast("long").alias(w) for w in weights)).unionByName(joined.pop().select("id", *weights))
    while joined:
        heads = known.select(F.col("id").alias("head"), *(F.col(w).alias(f"_{w}") for w in weights))
        back = joined.pop().join(heads, "head").select("id", *((F.col(w) + F.col(f"_{w}")).alias(w) for w in weights))
        known = keep(known.unionByName(back))
    return known
