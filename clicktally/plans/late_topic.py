"""The late-event topic and the backfill that repairs windows which lost events.

The late-event topic holds events the count job judged too late, as compact
JSON.  Each names a window (postcode, minute) whose stored count misses it;
the backfill recounts those windows from the page_view table and writes
absolute counts, so running it twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.functions.records import parse_messages
from clicktally.functions.time import US_PER_MINUTE, millis_to_ts, trunc_utc, utc_day, window_start_ms
from clicktally.sources.tables import read_table, read_topic
from clicktally.plans.reference_sql import with_records

POS = ["kafka_partition", "kafka_offset"]


def late_topic(spark: SparkSession, root: str) -> DataFrame:
    return read_topic(spark, root, "late_event_topic")


def decode_late(late: DataFrame) -> DataFrame:
    """Late-topic records that decode to an event (userId may be null)."""
    dec = parse_messages(late).filter("countable")
    return dec.select(*POS, "ingest_ts", "value", "valid", "userId", "postcode", "webpage", "ts_ms",
                      millis_to_ts(window_start_ms("ts_ms")).alias("window_start"))


def decode_late_topic(spark: SparkSession, root: str) -> DataFrame:
    """Each late event with its window and how long after its event time it arrived."""
    dec = decode_late(late_topic(spark, root))
    return dec.select(*POS, "ingest_ts", "userId", "postcode", "webpage", "ts_ms", "window_start",
                      (F.unix_millis("ingest_ts") - F.col("ts_ms")).alias("lag_ms"))


def late_windows_to_repair(spark: SparkSession, root: str) -> DataFrame:
    """Windows named by the late-event topic with their lost events and arrivals."""
    dec = decode_late(late_topic(spark, root))
    return (dec.groupBy(F.col("postcode").alias("postCode"), F.col("window_start").alias("timestamp"))
            .agg(F.count("*").alias("late_events"), F.countDistinct("value").alias("distinct_messages"),
                 F.min("ingest_ts").alias("first_arrival"), F.max("ingest_ts").alias("last_arrival")))


def late_topic_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Whether every late event equals a row of page_view_history, field by field."""
    dec = decode_late(late_topic(spark, root))
    hist = (read_table(spark, root, "page_view_history")
            .groupBy("userId", "postCode", "webpage", F.unix_millis("timestamp").alias("ts_ms"))
            .agg(F.count("*").alias("_n")))
    j = dec.join(hist, (dec.userId == hist.userId) & (dec.postcode == hist.postCode)
                 & (dec.webpage == hist.webpage) & (dec.ts_ms == hist.ts_ms), "left")
    matches = F.coalesce(hist["_n"], F.lit(0))
    return j.select(dec.kafka_partition, dec.kafka_offset, (matches > 0).alias("matched"), matches.alias("matches"))


def windows_to_repair(late: DataFrame) -> DataFrame:
    """Distinct (postCode, timestamp = window start) of late events, those without a userId included."""
    events = parse_messages(late).filter("countable")
    windows = events.select(F.col("postcode").alias("postCode"), millis_to_ts(window_start_ms("ts_ms")).alias("timestamp"))
    return windows.filter(F.col("timestamp").isNotNull()).distinct()


def repaired_counts(page_view: DataFrame, windows: DataFrame) -> DataFrame:
    """Absolute page_view counts of the given windows that hold at least one view.

    page_view is matched on postcode, UTC day and window start in one
    semi-join: a day-partitioned page_view is pruned to the days that need
    repair, and the window list is read once.
    """
    w = windows.select("postCode", F.col("timestamp").alias("_ws"), utc_day("timestamp").alias("timestamp_day"))
    pv = page_view.select("postCode", "timestamp_day", trunc_utc("timestamp", US_PER_MINUTE).alias("_ws"))
    return (pv.join(w, ["postCode", "timestamp_day", "_ws"], "left_semi")
            .groupBy("postCode", F.col("_ws").alias("timestamp")).agg(F.count("*").alias("count")))


def recount_windows(page_view: DataFrame, windows: DataFrame) -> DataFrame:
    """Absolute page_view counts of the given windows, 0 where a window has no views."""
    counts = repaired_counts(page_view, windows)
    return (windows.join(counts, ["postCode", "timestamp"], "left")
            .select("postCode", "timestamp", F.coalesce("count", F.lit(0)).alias("count")))


def backfill_changes(spark: SparkSession, root: str) -> DataFrame:
    """For each repaired window: stored count before, recount after and the action."""
    state = read_table(spark, root, "view_count_state")
    windows = windows_to_repair(late_topic(spark, root)).persist()
    recounts = recount_windows(read_table(spark, root, "page_view_history"), windows)
    j = (recounts.withColumnRenamed("count", "new_count")
         .join(state.withColumnRenamed("count", "old_count"), ["postCode", "timestamp"], "left"))
    action = (F.when(F.col("new_count") == 0, "none")
               .when(F.col("old_count").isNull(), "insert")
               .when(F.col("old_count") != F.col("new_count"), "update")
               .otherwise("same"))
    return j.select("postCode", "timestamp", "old_count", "new_count", action.alias("action"))


# Reference statements (DuckDB) of what the queries above return.
_LATE = "make_timestamp((ts_ms - (((ts_ms % 60000) + 60000) % 60000)) * 1000)"
DECODE_LATE_TOPIC_SQL = with_records(f"""
SELECT kafka_partition, kafka_offset, ingest_ts, userId, postcode, webpage, ts_ms, {_LATE} AS window_start,
       epoch_us(ingest_ts) // 1000 - ts_ms AS lag_ms
FROM countable_records
""", table="late_event_topic")
LATE_WINDOWS_TO_REPAIR_SQL = with_records(f"""
SELECT postcode AS postCode, {_LATE} AS timestamp, count(*) AS late_events, count(DISTINCT value) AS distinct_messages,
       min(ingest_ts) AS first_arrival, max(ingest_ts) AS last_arrival
FROM countable_records GROUP BY ALL
""", table="late_event_topic")
LATE_TOPIC_ROUND_TRIP_SQL = with_records("""
h AS (SELECT userId, postCode, webpage, epoch_us(timestamp) // 1000 AS ts_ms, count(*) AS n
      FROM page_view_history GROUP BY ALL)
SELECT c.kafka_partition, c.kafka_offset, coalesce(h.n, 0) > 0 AS matched, coalesce(h.n, 0) AS matches
FROM countable_records c LEFT JOIN h ON h.userId = c.userId AND h.postCode = c.postcode
     AND h.webpage = c.webpage AND h.ts_ms = c.ts_ms
""", table="late_event_topic")
_RECOUNT = f"""
w AS (SELECT DISTINCT postcode AS postCode, {_LATE} AS timestamp FROM countable_records),
rc AS (SELECT w.postCode, w.timestamp, count(p.postCode) AS new_count FROM w LEFT JOIN page_view_history p
       ON p.postCode = w.postCode AND p.timestamp >= w.timestamp AND p.timestamp < w.timestamp + INTERVAL 60 SECOND
       GROUP BY ALL)
"""
BACKFILL_COUNTS_SQL = with_records(_RECOUNT + """
SELECT postCode, timestamp, new_count AS count FROM rc WHERE new_count >= 1
UNION ALL
SELECT s.postCode, s.timestamp, s.count FROM view_count_state s
WHERE NOT EXISTS (SELECT 1 FROM rc WHERE rc.new_count >= 1 AND rc.postCode = s.postCode AND rc.timestamp = s.timestamp)
""", table="late_event_topic")
BACKFILL_CHANGES_SQL = with_records(_RECOUNT + """
SELECT rc.postCode, rc.timestamp, s.count AS old_count, rc.new_count,
       CASE WHEN rc.new_count = 0 THEN 'none' WHEN s.count IS NULL THEN 'insert'
            WHEN s.count <> rc.new_count THEN 'update' ELSE 'same' END AS action
FROM rc LEFT JOIN view_count_state s ON s.postCode = rc.postCode AND s.timestamp = rc.timestamp
""", table="late_event_topic")
