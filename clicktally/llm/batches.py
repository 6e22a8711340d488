"""Helpers to run vectorised functions over text columns and to keep intermediate tables."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.words import SLICE_BYTES, text_slices
from clicktally.settings import ensure_checkpoint_dir, scratch_dir


def map_slices(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str,
               limit: int = SLICE_BYTES, finish: Callable[[], None] | None = None) -> DataFrame:
    """Apply ``function`` to slices of rows whose texts together have a bounded size.

    ``finish`` runs at the end of each partition, and memory that is no longer
    used is then given back, since Spark keeps its Python workers.
    """

    def run(batches):
        for batch in batches:
            for at, to in text_slices(batch.column("text"), limit):
                result = function(batch.slice(at, to - at))
                if result is not None:
                    yield result
        if finish:
            finish()
        batch = result = None
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def keep(df: DataFrame) -> DataFrame:
    """Write a table once to the shared checkpoint folder, so that later steps read it back."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Like ``keep``, but as compressed columns: smaller, and later steps read only the columns they use."""
    path = scratch_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_function(function: Callable[..., pa.Array], kind: str):
    """A column function over texts, and columns that go with them, run on slices of bounded size.

    It counts as non-deterministic only so that Spark evaluates it once where
    its result is both filtered and returned.
    """

    def run(texts: pa.Array, *others: pa.Array) -> pa.Array:
        parts = [function(*(x.slice(at, to - at) for x in (texts, *others))) for at, to in text_slices(texts)]
        result = pa.concat_arrays(parts) if parts else function(texts, *others)
        parts = None
        pa.default_memory_pool().release_unused()
        return result

    return F.arrow_udf(run, kind).asNondeterministic()


def ranked(df: DataFrame, *order: str) -> DataFrame:
    """Add ``rank``, each row's place from 0 in the given order, without a single-task sort.

    Rows are sorted in ranges; only the number of rows in each range is summed up.
    """
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = keep(df.repartitionByRange(width, *order).sortWithinPartitions(*order)
                .withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    sizes = rows.groupBy(part.alias("_part")).count().orderBy("_part").collect()
    before = np.concatenate([[0], np.cumsum([r["count"] for r in sizes])]).tolist()
    starts = df.sparkSession.createDataFrame([(r["_part"], b) for r, b in zip(sizes, before)], "_part long, _before long")
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(
        "rank", F.col("_before") + within).drop("_part", "_place", "_before")
