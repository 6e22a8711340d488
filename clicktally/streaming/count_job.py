"""The counting job: per-postcode minute counts with one day of corrections.

Structured Streaming has one lateness threshold per query, and rows it drops
leave only a metric.  This job needs two -- 20 s before a window first emits
and one more day of corrections -- and must route what is later still, so it
runs as one ``foreachBatch`` query with no native watermark.  In batch ``i``:

1. drop positions earlier batches took (records read twice);
2. quarantine records that cannot be counted, and those whose window no
   timestamp can hold (they still move the watermark);
3. read the largest event time saved by batches before ``i`` (never "the
   latest": a retried batch must not see its own) and classify the records
   in arrival order, seeded with it;
4. publish the too-late records as JSON to the late sink under ``batch_id=i``, and to a topic if one is given;
5. record what the batch adds to each window under ``batch_id=i``;
6. save the new largest event time under ``i``;
7. upsert the fired windows touched by the batch, and those it newly fired,
   into the public count table by (postCode, timestamp).

The job's state is the accepted count of every live window: one that may still
get views.  It is kept as a snapshot plus what the batches since then have
added.  Every ``SNAPSHOT_EVERY`` batches a new snapshot is written, without the
windows that have expired, so a batch reads a bounded number of files however
long the job runs.  Snapshots also carry state over from another job (see
``streaming.resume``).  A retried batch reads only what earlier batches left.

The public table is partitioned by the window's UTC day, and a batch rewrites
only the days it touches.  Replacing a day is not atomic, so its new rows are
first written in full under ``staged/<batch id>``.  A retried batch that finds
them there applies them again and does not look at the table, which may have
lost days when the first attempt stopped; without them the table is still as
the batch before left it.  While a day is replaced, readers may miss it for a
moment.  Snapshots and staged rows that later batches have made useless are
removed by the run that wrote them.  Batch ids belong to one checkpoint: a new
checkpoint needs new output folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktally.functions.records import encode_event, parse_messages
from clicktally.functions.time import MAX_INSTANT_MS, millis_to_ts, utc_day, window_start_ms
from clicktally.operators.lateness import EVENT_COLUMNS, classify
from clicktally.operators.upsert import upsert
from clicktally.plans.topic import quarantine_rows
from clicktally.settings import ALLOWED_LATENESS_MS, DISORDER_MS, WINDOW_MS, scan_blocks, scratch_dir
from clicktally.sources.tables import COUNT_SCHEMA
from clicktally.streaming.positions import log_positions, new_records
from clicktally.streaming.tables import (create_table_if_missing, finished_write, folder, latest_version, overwrite_partitions,
                                         read_batches, read_or_empty, remove_folder, run_concurrently)

# Why a valid event is quarantined if no timestamp can hold its window.
OUT_OF_RANGE = "time_out_of_range"

PROGRESS_SCHEMA = T.StructType([
    T.StructField("max_event_ms", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])
LATE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])
INCREMENTS_SCHEMA = T.StructType([
    T.StructField("postCode", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("added", T.LongType()),
    T.StructField("too_late", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])
PUBLIC_SCHEMA = T.StructType(COUNT_SCHEMA.fields + [T.StructField("timestamp_day", T.DateType())])


# Batches between two snapshots of the live windows.
SNAPSHOT_EVERY = 10


class CountLayout:
    """Folders of the counting job under one root."""

    def __init__(self, root: str):
        self.root = root
        self.counts = folder(root, "postcode_view_count")
        self.initial = folder(root, "initial_counts_copied")
        self.state = folder(root, "state")
        self.offsets = folder(root, "restored_offsets")
        self.progress = folder(root, "progress")
        self.late = folder(root, "late_events")
        self.quarantine = folder(root, "quarantine")
        self.positions = folder(root, "positions")
        self.logged: dict[int, str] = {}  # position logs of this run
        self.increments = folder(root, "increments")
        self.staged = folder(root, "staged")
        self.written: dict[str, int] = {}  # state and staged folders of this run, with the batch that wrote them


def seed_progress(spark: SparkSession, layout: CountLayout, batch_id: int, max_event_ms: int | None) -> None:
    """Record the largest event time seen before ``batch_id`` (e.g. from another job's log)."""
    overwrite_partitions(spark.createDataFrame([(max_event_ms, batch_id - 1)], PROGRESS_SCHEMA),
                         layout.progress, ["batch_id"])


def batch_increments(spark: SparkSession, layout: CountLayout, batch_ids: Iterable[int]) -> DataFrame:
    """What some batches together added to each window: accepted and too-late records."""
    return (read_batches(spark, layout.increments, INCREMENTS_SCHEMA, batch_ids).groupBy("postCode", "timestamp")
            .agg(F.sum("added").alias("added"), F.sum("too_late").alias("too_late")))


def ensure_count_table(spark: SparkSession, layout: CountLayout, initial: DataFrame | None = None) -> str:
    """Create the public count table, partitioned by window day, if it is missing; returns its name in the catalog.

    ``initial`` counts are copied into it before the first batch.  Only a finished copy counts: one that was broken
    off is made again.
    """
    if initial is not None and not finished_write(spark, layout.initial):
        (initial.select("postCode", "timestamp", "count").withColumn("timestamp_day", utc_day("timestamp"))
         .write.mode("overwrite").partitionBy("timestamp_day").parquet(layout.counts))
        spark.createDataFrame([(True,)], "copied boolean").coalesce(1).write.parquet(folder(layout.initial, uuid.uuid4().hex))
    return create_table_if_missing(spark, "postcode_view_count", PUBLIC_SCHEMA, ["timestamp_day"], layout.counts)


def read_counts(spark: SparkSession, layout: CountLayout) -> DataFrame:
    return read_or_empty(spark, layout.counts, PUBLIC_SCHEMA).select("postCode", "timestamp", "count")


def _instant(ms: int) -> Column:
    """The instant at ``ms``, or the nearest one that a timestamp can hold."""
    return F.timestamp_millis(F.lit(max(-MAX_INSTANT_MS, min(MAX_INSTANT_MS, ms))))


def _days(rows: DataFrame) -> Column:
    """Whether a row's day is one of those in ``rows``; days are sent as numbers, since they may lie beyond year 9999."""
    return F.unix_date("timestamp_day").isin([r[0] for r in rows.select(F.unix_date("timestamp_day")).distinct().collect()])


def _rewrite_days(spark: SparkSession, path: str, schema: T.StructType, changed: DataFrame,
                  merge, staged: str | None = None) -> None:
    """Rewrite the day partitions that ``changed`` touches with ``merge(current_days, changed)``.

    With a ``staged`` folder, an interrupted call can be repeated: see the module's description.
    """
    stage = finished_write(spark, staged) if staged else None
    if stage is None:
        if changed.isEmpty():
            return
        stage = folder(staged, uuid.uuid4().hex) if staged else scratch_dir(spark, "stage")
        current = read_or_empty(spark, path, schema).filter(_days(changed))
        merge(current, changed).write.partitionBy("timestamp_day").parquet(stage)
    overwrite_partitions(spark.read.schema(schema).parquet(stage).select(*[f.name for f in schema.fields]),
                         path, ["timestamp_day"])


def upsert_count_table(spark: SparkSession, path: str, new_rows: DataFrame, staged: str | None = None) -> None:
    """Upsert (postCode, timestamp, count) rows into the day-partitioned count table at ``path``.

    New rows replace stored counts by key; only the day partitions they
    touch are rewritten, so applying the same rows twice changes nothing.
    A ``staged`` folder of its own makes a call safe to repeat after a crash.
    """
    rows = new_rows.select("postCode", "timestamp", "count", utc_day("timestamp").alias("timestamp_day")).persist()
    try:
        _rewrite_days(spark, path, PUBLIC_SCHEMA, rows, upsert, staged)
    finally:
        rows.unpersist()


def snapshot_version(spark: SparkSession, layout: CountLayout, batch_id: int) -> int | None:
    """The latest batch before ``batch_id`` that left a finished snapshot."""
    return latest_version(spark, layout.state, batch_id)


def save_snapshot(spark: SparkSession, layout: CountLayout, batch_id: int, windows: DataFrame) -> None:
    """Store the live windows (postCode, timestamp, count) as they are after a batch."""
    if not finished_write(spark, folder(layout.state, str(batch_id))):
        path = folder(layout.state, f"{batch_id}/{uuid.uuid4().hex}")
        windows.select("postCode", "timestamp", "count").write.parquet(path)
        layout.written[path] = batch_id


def is_live(max_event_ms: int) -> Column:
    """Whether a window may still get views once ``max_event_ms`` has been seen."""
    return F.col("timestamp") > _instant(max_event_ms - WINDOW_MS - DISORDER_MS - ALLOWED_LATENESS_MS)


def live_windows(spark: SparkSession, layout: CountLayout, batch_id: int) -> DataFrame:
    """Accepted counts after a batch of all windows that were live before it, and whether the batch ``touched`` them."""
    version = snapshot_version(spark, layout, batch_id)
    since = range(0 if version is None else version + 1, batch_id + 1)
    added = (read_batches(spark, layout.increments, INCREMENTS_SCHEMA, since).filter("added > 0")
             .select("postCode", "timestamp", F.col("added").alias("count"), (F.col("batch_id") == batch_id).alias("touched")))
    if version is not None:
        kept = spark.read.schema(COUNT_SCHEMA).parquet(finished_write(spark, folder(layout.state, str(version))))
        added = added.unionByName(kept.withColumn("touched", F.lit(False)))
    return added.groupBy("postCode", "timestamp").agg(F.sum("count").alias("count"), F.bool_or("touched").alias("touched"))


def _largest_before(spark: SparkSession, layout: CountLayout, batch_id: int) -> int | None:
    """The largest event time that batches before ``batch_id`` have saved; it never falls from one to the next."""
    found = read_batches(spark, layout.progress, PROGRESS_SCHEMA, [batch_id - 1]).collect()
    if not found:
        found = read_or_empty(spark, layout.progress, PROGRESS_SCHEMA).filter(F.col("batch_id") < batch_id).agg(
            F.max("max_event_ms").alias("max_event_ms")).collect()
    return found[0]["max_event_ms"]


def count_batch(batch: DataFrame, batch_id: int, layout: CountLayout, blocks: int,
                publish_late: Callable[[DataFrame], None] | None = None) -> None:
    """Process one micro-batch of topic-log rows (steps 1-7 above)."""
    spark = batch.sparkSession
    tag = F.lit(batch_id).cast("bigint").alias("batch_id")
    parsed = parse_messages(new_records(spark, batch, batch_id, layout.positions)).persist()
    found = {}
    try:
        parsed.count()

        def judge():
            events = parsed.filter("countable").select(*EVENT_COLUMNS)
            found["seed"] = _largest_before(spark, layout, batch_id)
            found["classified"] = classify(events, seed_ms=found["seed"], blocks=blocks, cached=True).persist()

        # Windows that no timestamp can hold have no key in the count table.
        unstorable = F.col("countable") & millis_to_ts(window_start_ms("ts_ms")).isNull()
        refused = parsed.filter(~F.col("countable") | unstorable).withColumn(
            "reason", F.when(unstorable, OUT_OF_RANGE).otherwise(F.col("reason")))
        run_concurrently(
            lambda: overwrite_partitions(quarantine_rows(refused).select("*", tag),
                                         layout.quarantine, ["batch_id"]),
            judge)
        seed, classified = found["seed"], found["classified"]
        stored = classified.filter(F.col("window_start").isNotNull())
        per_window = (stored.groupBy(F.col("postcode").alias("postCode"), F.col("window_start").alias("timestamp"))
                      .agg(F.count(F.when(F.col("status") != "too_late", 1)).alias("added"),
                           F.count(F.when(F.col("status") == "too_late", 1)).alias("too_late")))
        late = stored.filter(F.col("status") == "too_late").select("kafka_partition", "kafka_offset", encode_event().alias("value"))
        run_concurrently(
            lambda: overwrite_partitions(late.select("*", tag), layout.late, ["batch_id"]),
            lambda: publish_late and publish_late(late.select("value")),
            lambda: overwrite_partitions(per_window.select("*", tag), layout.increments, ["batch_id"]),
            lambda: found.update(batch_max=classified.agg(F.max("ts_ms")).first()[0]))
        new_max = max((x for x in (seed, found["batch_max"]) if x is not None), default=None)
        overwrite_partitions(spark.createDataFrame([(new_max, batch_id)], PROGRESS_SCHEMA),
                             layout.progress, ["batch_id"])
        if new_max is not None:
            windows = live_windows(spark, layout, batch_id).persist()
            fired = F.col("timestamp") <= _instant(new_max - WINDOW_MS - DISORDER_MS)
            newly = F.lit(True) if seed is None else F.col("timestamp") > _instant(seed - WINDOW_MS - DISORDER_MS)
            staged = folder(layout.staged, str(batch_id))
            upsert_count_table(spark, layout.counts, windows.filter(fired & (F.col("touched") | newly)), staged)
            layout.written[staged] = batch_id
            version = snapshot_version(spark, layout, batch_id)
            if batch_id - (-1 if version is None else version) >= SNAPSHOT_EVERY:
                save_snapshot(spark, layout, batch_id, windows.filter(is_live(new_max)))
            windows.unpersist()
            # A retry of this batch still needs the snapshot before it.
            old = [path for path, written in layout.written.items() if written < (batch_id if version is None else version)]
            for path in old:
                remove_folder(spark, path)
                del layout.written[path]
        log_positions(parsed, batch_id, layout.positions, layout.logged)
    finally:
        parsed.unpersist()
        if "classified" in found:
            found["classified"].unpersist()


def run_count_job(stream: DataFrame, layout: CountLayout, checkpoint: str, initial: DataFrame | None = None,
                  trigger_seconds: int | None = None, publish_late: Callable[[DataFrame], None] | None = None,
                  first_batch: int = 0) -> None:
    """Run the counting query; with no trigger interval, drain what is available and stop.

    A new checkpoint over the folders of an earlier run, or over a restored state, goes on with ``first_batch``.

    ``publish_late`` gets each batch's too-late events as messages (``value``), for example to send them with
    ``source.kafka_publish``; a retried batch sends them again.
    """
    spark = stream.sparkSession
    ensure_count_table(spark, layout, initial)
    blocks = scan_blocks(spark)
    writer = (stream.writeStream.foreachBatch(lambda df, i: count_batch(df, first_batch + i, layout, blocks, publish_late))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds
              else writer.trigger(availableNow=True))
    q = writer.start()
    if not trigger_seconds:
        q.awaitTermination()


def published_late_events(spark: SparkSession, layout: CountLayout) -> DataFrame:
    return read_or_empty(spark, layout.late, LATE_SCHEMA)
