"""Repairing the count table after late events, with a log of what each run has repaired.

Late events are not counted when they arrive, so the stored counts of their windows are too low.  A run recounts the windows
of all late events that no earlier run covers, and logs the windows with the time at which it read the views.  A late event
is repaired once a finished run has recounted its window at or after the event's arrival.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktally.functions.time import US_PER_HOUR, trunc_utc
from clicktally.plans.late_topic import decode_late, late_topic, recount_windows, repaired_counts, windows_to_repair
from clicktally.plans.reference_sql import with_records
from clicktally.settings import scratch_dir
from clicktally.sources.tables import read_table
from clicktally.streaming.count_job import CountLayout, ensure_count_table, read_counts, upsert_count_table
from clicktally.streaming.tables import children, exists, finished_write, folder, overwrite_partitions

LOG_SCHEMA = T.StructType([
    T.StructField("postCode", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("read_at", T.TimestampType()),
    T.StructField("committed", T.BooleanType()),
    T.StructField("run_id", T.LongType()),
])


def unrepaired_events(late: DataFrame, log: DataFrame) -> DataFrame:
    """Late-topic records whose window no finished run has recounted since they arrived."""
    repairs = log.filter("committed").groupBy("postCode", "timestamp").agg(F.max("read_at").alias("_repaired_at"))
    events = decode_late(late).select(F.col("postcode").alias("postCode"), F.col("window_start").alias("timestamp"), "ts_ms", "ingest_ts")
    return (events.join(repairs, ["postCode", "timestamp"], "left")
            .filter(F.col("_repaired_at").isNull() | (F.col("_repaired_at") < F.col("ingest_ts"))).drop("_repaired_at"))


def late_event_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Unrepaired late events, and their windows, by the hour in which they arrived."""
    due = unrepaired_events(late_topic(spark, root), read_table(spark, root, "backfill_log"))
    hour = trunc_utc("ingest_ts", US_PER_HOUR).alias("arrival_hour")
    windows = due.groupBy(hour, "postCode", "timestamp").agg(F.count("*").alias("late_events"))
    return windows.groupBy("arrival_hour").agg(F.sum("late_events").alias("late_events"), F.count("*").alias("windows"))


class BackfillLayout(CountLayout):
    """The count table, the log of the runs that repair it, and what each run has to do."""

    def __init__(self, root: str):
        super().__init__(root)
        self.log = folder(root, "backfill_log")
        self.plans = folder(root, "backfill_plans")


def start_log(spark: SparkSession, layout: BackfillLayout, earlier: DataFrame) -> None:
    """Take over the log of earlier runs, if there is none yet."""
    if not exists(spark, folder(layout.log, "_SUCCESS")):
        earlier.select(*LOG_SCHEMA.names).write.mode("overwrite").partitionBy("run_id").parquet(layout.log)


def read_log(spark: SparkSession, layout: BackfillLayout) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(layout.log)


def _carry_out(spark: SparkSession, layout: BackfillLayout, run_id: int) -> DataFrame:
    """Do what a run has planned: log it, store its counts, then mark it as committed.  Can be repeated after a stop."""
    plan = spark.read.parquet(finished_write(spark, folder(layout.plans, str(run_id))))
    if not plan.isEmpty():
        def log(committed: bool) -> None:
            rows = plan.select("postCode", "timestamp", "read_at", F.lit(committed).alias("committed"), F.lit(run_id).cast("bigint").alias("run_id"))
            overwrite_partitions(rows, layout.log, ["run_id"])

        log(False)
        # A window without views keeps what is stored.
        upsert_count_table(spark, layout.counts, plan.filter("count > 0"), folder(layout.staged, f"backfill-{run_id}"))
        log(True)
    return plan.select("postCode", "timestamp", "late_events", "count")


def run_backfill(spark: SparkSession, late: DataFrame, page_view: DataFrame, layout: BackfillLayout) -> DataFrame:
    """Recount the windows of all unrepaired late events and correct the count table.

    Returns these windows with their unrepaired events and new counts.  A run that was broken off is finished first.
    Running again without new late events returns nothing and changes nothing.
    """
    runs = read_log(spark, layout)
    for run_id in map(int, children(spark, layout.plans)):
        if finished_write(spark, folder(layout.plans, str(run_id))) and not runs.filter((F.col("run_id") == run_id) & F.col("committed")).count():
            _carry_out(spark, layout, run_id)
    runs = read_log(spark, layout)
    latest, now = runs.agg(F.max("run_id"), F.current_timestamp()).first()
    planned = [int(r) for r in children(spark, layout.plans)]
    run_id = max([-1 if latest is None else latest, *planned]) + 1
    # Events stamped ahead of this clock are covered as well: they are in the topic that this run reads.
    read_at = F.greatest(F.lit(now), F.lit(late.agg(F.max("ingest_ts")).first()[0]))
    due = unrepaired_events(late, runs).filter(F.col("timestamp").isNotNull()).groupBy("postCode", "timestamp").agg(F.count("*").alias("late_events"))
    due = due.persist()
    counts = recount_windows(page_view, due.select("postCode", "timestamp"))
    (due.join(counts, ["postCode", "timestamp"]).withColumn("read_at", read_at)
     .write.parquet(folder(layout.plans, f"{run_id}/{uuid.uuid4().hex}")))
    due.unpersist()
    return _carry_out(spark, layout, run_id)


def _layout(spark: SparkSession, root: str, out_dir: str | None) -> BackfillLayout:
    """A count table that starts as the stored counts of a data folder."""
    layout = BackfillLayout(out_dir or scratch_dir(spark, "backfill"))
    ensure_count_table(spark, layout, read_table(spark, root, "view_count_state"))
    return layout


def backfill_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The next run after those in the backfill log: the windows it repairs, with their new counts."""
    layout = _layout(spark, root, out_dir)
    start_log(spark, layout, read_table(spark, root, "backfill_log"))
    return run_backfill(spark, late_topic(spark, root), read_table(spark, root, "page_view_history"), layout)


def backfill_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The count table after recounting every window that the late-event topic names."""
    layout = _layout(spark, root, out_dir)
    counts = repaired_counts(read_table(spark, root, "page_view_history"), windows_to_repair(late_topic(spark, root)))
    upsert_count_table(spark, layout.counts, counts, folder(layout.staged, "backfill"))
    return read_counts(spark, layout)


# Reference statements (DuckDB) of what the queries above return.
_DUE = """
e AS (SELECT postcode AS postCode, make_timestamp((ts_ms - (((ts_ms % 60000) + 60000) % 60000)) * 1000) AS timestamp, ingest_ts
      FROM countable_records),
due AS (SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM backfill_log b WHERE b.committed AND b.postCode = e.postCode
                                          AND b.timestamp = e.timestamp AND b.read_at >= e.ingest_ts))
"""
LATE_EVENT_BACKLOG_SQL = with_records(_DUE + """
SELECT date_trunc('hour', ingest_ts) AS arrival_hour, count(*) AS late_events, count(DISTINCT (postCode, timestamp)) AS windows
FROM due GROUP BY ALL
""", table="late_event_topic")
BACKFILL_RUN_SQL = with_records(_DUE + """
, w AS (SELECT postCode, timestamp, count(*) AS late_events FROM due GROUP BY ALL)
SELECT w.*, count(p.postCode) AS count FROM w LEFT JOIN page_view_history p
ON p.postCode = w.postCode AND p.timestamp >= w.timestamp AND p.timestamp < w.timestamp + INTERVAL 60 SECOND GROUP BY ALL
""", table="late_event_topic")
