"""Queries about event-time lateness and the counts the count job emits.

All start from the countable topic records (valid, or failing only by an
absent or null userId), one per position, judged in arrival order against
the watermark of earlier arrivals (see ``operators.lateness``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.functions.time import US_PER_HOUR, millis_to_ts, trunc_utc, utc_day, utc_day_of_ms, window_start_ms
from clicktally.operators.lateness import (COUNTED_COLUMNS, EVENT_COLUMNS, classify, countable_events,
                                           firing_records, largest_event_ms, late_ranks, window_status_counts)
from clicktally.operators.upsert import upsert
from clicktally.settings import DISORDER_MS, scan_blocks
from clicktally.sources.tables import read_table, read_topic
from clicktally.plans.reference_sql import with_classified, with_records

POS = ["kafka_partition", "kafka_offset"]


def _events(spark, root) -> DataFrame:
    return countable_events(read_topic(spark, root))


def classified_topic(spark: SparkSession, root: str, columns: list[str] = COUNTED_COLUMNS) -> DataFrame:
    """Countable records with their lateness; only ``columns`` of the events go through the sort by arrival."""
    return classify(_events(spark, root).select(*columns), blocks=scan_blocks(spark))


def classify_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Status of every countable record: on time, late or too late."""
    c = classified_topic(spark, root)
    return c.select(*POS, "postcode", "ts_ms", "window_start",
                    (F.col("prev_max_ms") - F.lit(DISORDER_MS + 1)).alias("watermark_ms"), "status")


def watermark_trace(spark: SparkSession, root: str) -> DataFrame:
    """The watermark after each countable record in arrival order."""
    c = classified_topic(spark, root)
    return c.select(*POS, "ts_ms", "max_seen_ms",
                    (F.col("max_seen_ms") - F.lit(DISORDER_MS + 1)).alias("watermark_ms"))


def too_late_rows(classified: DataFrame) -> DataFrame:
    return (classified.filter(F.col("status") == "too_late")
            .select(*POS, "ingest_ts", "userId", "postcode", "webpage", "ts_ms", "window_start"))


def too_late_events(spark: SparkSession, root: str) -> DataFrame:
    """Events whose window had expired when they arrived, so they are not counted."""
    return too_late_rows(classified_topic(spark, root, EVENT_COLUMNS))


def postcode_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Views per postcode and event-time minute over every countable record.

    Minutes that no timestamp can hold keep a row each, with a null timestamp.
    """
    ev = _events(spark, root).select(*POS, "postcode", "ts_ms").distinct()
    return (ev.groupBy(F.col("postcode").alias("postCode"), window_start_ms("ts_ms").alias("ws_ms"))
            .agg(F.count("*").alias("count"))
            .select("postCode", millis_to_ts("ws_ms").alias("timestamp"), "count"))


def _windows(spark, root):
    events = _events(spark, root).select(*COUNTED_COLUMNS)
    c = classify(events, blocks=scan_blocks(spark))
    return c, window_status_counts(c, largest_event_ms(c))


def window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per (postcode, window): records by status and whether the window fired."""
    return _windows(spark, root)[1]


def flushed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted counts per window when the bounded input is flushed."""
    _, w = _windows(spark, root)
    return (w.filter(F.col("accepted") >= 1)
            .select(F.col("postcode").alias("postCode"), F.col("window_start").alias("timestamp"),
                    F.col("accepted").alias("count"), "fired"))


def on_time_counts(spark: SparkSession, root: str) -> DataFrame:
    """First emission of each fired window: its on-time records."""
    _, w = _windows(spark, root)
    return (w.filter(F.col("fired") & (F.col("on_time") >= 1))
            .select(F.col("postcode").alias("postCode"), F.col("window_start").alias("timestamp"),
                    F.col("on_time").alias("count")))


def emission_log(classified: DataFrame, windows: DataFrame, blocks: int) -> DataFrame:
    """Every count emission: first emissions at firing, then one per late record."""
    first = windows.filter(F.col("fired") & (F.col("on_time") >= 1))
    fired = firing_records(classified, first.select("ws_ms"), blocks=blocks)
    first_rows = (first.join(fired, "ws_ms")
                  .select("postcode", "ws_ms", F.col("on_time").alias("count"),
                          F.col("fired_partition").alias("emitted_by_partition"),
                          F.col("fired_offset").alias("emitted_by_offset"),
                          F.lit(1).alias("revision")))
    late = late_ranks(classified, blocks).join(windows.select("postcode", "ws_ms", "on_time"), ["postcode", "ws_ms"])
    has_first = F.when(F.col("on_time") >= 1, 1).otherwise(0)
    late_rows = late.select("postcode", "ws_ms", (F.col("on_time") + F.col("late_rank")).alias("count"),
                            F.col("kafka_partition").alias("emitted_by_partition"),
                            F.col("kafka_offset").alias("emitted_by_offset"),
                            (has_first + F.col("late_rank")).cast("int").alias("revision"))
    return (first_rows.unionByName(late_rows)
            .select(F.col("postcode").alias("postCode"), millis_to_ts("ws_ms").alias("timestamp"),
                    F.col("count").cast("bigint").alias("count"), "emitted_by_partition", "emitted_by_offset",
                    "revision"))


def count_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The log of count emissions: first counts, then a revised total per late record."""
    c, w = _windows(spark, root)
    return emission_log(c, w, scan_blocks(spark))


def window_revision_depth(spark: SparkSession, root: str) -> DataFrame:
    """How many count emissions windows receive: windows and views per number of emissions.

    Each emission after the first is a correction the count table must
    absorb by upsert, so this sizes the one-day correction workload.
    """
    c, w = _windows(spark, root)
    log = emission_log(c, w, scan_blocks(spark))
    per_window = log.groupBy("postCode", "timestamp").agg(F.max("revision").alias("emissions"),
                                                          F.max("count").alias("final_count"))
    return (per_window.groupBy("emissions")
            .agg(F.count("*").alias("windows"), F.sum("final_count").cast("bigint").alias("views")))


def emit_latency(spark: SparkSession, root: str) -> DataFrame:
    """How long after its end each fired window first emitted, in arrival time."""
    c, w = _windows(spark, root)
    first = w.filter(F.col("fired") & (F.col("on_time") >= 1))
    fired = firing_records(c, first.select("ws_ms"), blocks=scan_blocks(spark))
    j = first.join(fired, "ws_ms")
    return j.select(F.col("postcode").alias("postCode"), F.col("window_start").alias("timestamp"), "fired_at",
                    (F.unix_millis("fired_at") - (F.col("ws_ms") + F.lit(60_000))).alias("latency_ms"))


def lost_views_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Windows that lost too-late events: all views against accepted ones."""
    _, w = _windows(spark, root)
    return (w.filter(F.col("too_late") >= 1)
            .select(F.col("postcode").alias("postCode"), F.col("window_start").alias("timestamp"),
                    "all_views", "accepted", "too_late", "fired"))


def late_rate_per_postcode(spark: SparkSession, root: str) -> DataFrame:
    """Share of each postcode's daily views that arrived late or too late."""
    c = classified_topic(spark, root)
    s = F.col("status")
    return (c.groupBy(utc_day_of_ms("ts_ms").alias("event_day"), F.col("postcode").alias("postCode"))
            .agg(F.count("*").alias("records"), F.count(F.when(s == "on_time", 1)).alias("on_time"),
                 F.count(F.when(s == "late", 1)).alias("late"), F.count(F.when(s == "too_late", 1)).alias("too_late"))
            .withColumn("late_share", (F.col("late") + F.col("too_late")) / F.col("records")))


def _lag_ms() -> F.Column:
    return F.unix_millis("ingest_ts") - F.col("ts_ms")


def lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Records per arrival day and lateness band, with how many were too late."""
    c = classified_topic(spark, root)
    lag = _lag_ms()
    band = (F.when(lag < 0, "ahead").when(lag < 20_000, "0-20s").when(lag < 3_600_000, "20s-1h")
             .when(lag < 86_400_000, "1h-1d").when(lag < 172_800_000, "1d-2d").otherwise("2d+"))
    return (c.groupBy(utc_day("ingest_ts").alias("ingest_day"), band.alias("band"))
            .agg(F.count("*").alias("records"), F.count(F.when(F.col("status") == "too_late", 1)).alias("too_late")))


def approx_lateness_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival lag per arrival day."""
    ev = _events(spark, root).select(*POS, "ingest_ts", "ts_ms").distinct()
    q = F.percentile_approx(_lag_ms(), [0.5, 0.9, 0.99], 10_000)
    return (ev.groupBy(utc_day("ingest_ts").alias("ingest_day"))
            .agg(F.count("*").alias("records"), q.alias("_q"))
            .select("ingest_day", "records", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
                    F.col("_q")[2].alias("p99_ms")))


def hot_key_share(spark: SparkSession, root: str) -> DataFrame:
    """Per event hour: records, postcodes, and the busiest postcodes' share."""
    ev = _events(spark, root).select(*POS, "postcode", "ts_ms").distinct()
    hour = trunc_utc(millis_to_ts("ts_ms"), US_PER_HOUR)
    per = ev.groupBy(hour.alias("hour"), "postcode").agg(F.count("*").alias("n"))
    totals = per.groupBy("hour").agg(F.sum("n").alias("records"), F.count("*").alias("postcodes"),
                                     F.max("n").alias("top_count"))
    tops = (per.join(totals.select("hour", "top_count"), "hour").filter(F.col("n") == F.col("top_count"))
            .groupBy("hour").agg(F.sort_array(F.collect_list("postcode")).alias("top_postcodes")))
    return (totals.join(tops, "hour")
            .select("hour", F.col("records").cast("bigint").alias("records"), "postcodes", "top_count",
                    "top_postcodes", (F.col("top_count") / F.col("records")).alias("top_share")))


def partition_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: largest event time and watermark, and the combined watermark."""
    ev = _events(spark, root).select(*POS, "ingest_ts", "ts_ms").distinct()
    per = (ev.groupBy("kafka_partition")
           .agg(F.count("*").alias("records"), F.max("ts_ms").alias("max_event_ms"),
                F.max("ingest_ts").alias("last_ingest_ts"))
           .withColumn("watermark_ms", F.col("max_event_ms") - F.lit(DISORDER_MS + 1)))
    combined = per.agg(F.min("watermark_ms")).first()[0]
    return per.select("kafka_partition", "records", "max_event_ms", "watermark_ms", "last_ingest_ts",
                      F.lit(combined).cast("bigint").alias("combined_watermark_ms"))


def fired_counts(windows: DataFrame) -> DataFrame:
    """Count rows (postCode, timestamp, count) of fired windows with accepted records."""
    return (windows.filter(F.col("fired") & (F.col("accepted") >= 1))
            .select(F.col("postcode").alias("postCode"), F.col("window_start").alias("timestamp"),
                    F.col("accepted").alias("count")))


def upsert_counts(spark: SparkSession, root: str) -> DataFrame:
    """view_count_state after upserting the last emitted count of every window."""
    _, w = _windows(spark, root)
    state = read_table(spark, root, "view_count_state")
    return upsert(state, fired_counts(w))


# Reference statements (DuckDB) of what the queries above return.

_TS = "make_timestamp(ws * 1000)"
CLASSIFY_LATENESS_SQL = with_classified(
    f"SELECT kafka_partition, kafka_offset, postcode, ts_ms, {_TS} AS window_start, m - 20001 AS watermark_ms, status "
    "FROM classified")
WATERMARK_TRACE_SQL = with_classified(
    "SELECT kafka_partition, kafka_offset, ts_ms, max_seen AS max_seen_ms, max_seen - 20001 AS watermark_ms "
    "FROM classified")
TOO_LATE_EVENTS_SQL = with_classified(
    f"SELECT kafka_partition, kafka_offset, ingest_ts, userId, postcode, webpage, ts_ms, {_TS} AS window_start "
    "FROM classified WHERE status = 'too_late'")
POSTCODE_MINUTE_COUNTS_SQL = with_classified(
    f"SELECT postcode AS postCode, {_TS} AS timestamp, count(*) AS count FROM classified GROUP BY ALL")
FLUSHED_COUNTS_SQL = with_classified(
    f"SELECT postcode AS postCode, {_TS} AS timestamp, accepted AS count, fired FROM windows WHERE accepted >= 1")
ON_TIME_COUNTS_SQL = with_classified(
    f"SELECT postcode AS postCode, {_TS} AS timestamp, on_time AS count FROM windows WHERE fired AND on_time >= 1")
LOST_VIEWS_PER_WINDOW_SQL = with_classified(
    f"SELECT postcode AS postCode, {_TS} AS timestamp, all_views, accepted, too_late, fired "
    "FROM windows WHERE too_late >= 1")
LATE_RATE_PER_POSTCODE_SQL = with_classified("""
SELECT DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS event_day, postcode AS postCode,
       count(*) AS records, count(*) FILTER (WHERE status = 'on_time') AS on_time,
       count(*) FILTER (WHERE status = 'late') AS late, count(*) FILTER (WHERE status = 'too_late') AS too_late,
       (count(*) FILTER (WHERE status <> 'on_time')) / count(*) AS late_share
FROM classified GROUP BY ALL
""")
LATENESS_PROFILE_SQL = with_classified("""
b AS (SELECT *, epoch_us(ingest_ts) // 1000 - ts_ms AS lag FROM classified)
SELECT CAST(ingest_ts AS DATE) AS ingest_day,
       CASE WHEN lag < 0 THEN 'ahead' WHEN lag < 20000 THEN '0-20s' WHEN lag < 3600000 THEN '20s-1h'
            WHEN lag < 86400000 THEN '1h-1d' WHEN lag < 172800000 THEN '1d-2d' ELSE '2d+' END AS band,
       count(*) AS records, count(*) FILTER (WHERE status = 'too_late') AS too_late
FROM b GROUP BY ALL
""")
HOT_KEY_SHARE_SQL = with_classified("""
h AS (SELECT make_timestamp((ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000)) * 1000) AS hour, postcode
      FROM classified),
per AS (SELECT hour, postcode, count(*) AS n FROM h GROUP BY ALL),
tot AS (SELECT hour, sum(n) AS records, count(*) AS postcodes, max(n) AS top_count FROM per GROUP BY hour)
SELECT t.hour, t.records, t.postcodes, t.top_count,
       list_sort(list(p.postcode) FILTER (WHERE p.n = t.top_count)) AS top_postcodes,
       t.top_count / t.records AS top_share
FROM tot t JOIN per p USING (hour) GROUP BY t.hour, t.records, t.postcodes, t.top_count
""")
PARTITION_WATERMARKS_SQL = with_records("""
p AS (SELECT kafka_partition, count(*) AS records, max(ts_ms) AS max_event_ms, max(ts_ms) - 20001 AS watermark_ms,
             max(ingest_ts) AS last_ingest_ts FROM countable_records GROUP BY kafka_partition)
SELECT *, min(watermark_ms) OVER () AS combined_watermark_ms FROM p
""")
_FIRING = """
highs AS (SELECT max_seen, kafka_partition AS fp, kafka_offset AS fo, ingest_ts AS fired_at FROM classified
          WHERE ts_ms = max_seen AND (m IS NULL OR ts_ms > m)),
first_w AS (SELECT * FROM windows WHERE fired AND on_time >= 1),
thresholds AS (SELECT DISTINCT ws + 80000 AS t FROM first_w),
fire AS (SELECT thresholds.t, highs.* FROM thresholds ASOF JOIN highs ON thresholds.t <= highs.max_seen)
"""
EMIT_LATENCY_SQL = with_classified(_FIRING + f"""
SELECT postcode AS postCode, {_TS} AS timestamp, fired_at, epoch_us(fired_at) // 1000 - (ws + 60000) AS latency_ms
FROM first_w JOIN fire ON fire.t = first_w.ws + 80000
""")
COUNT_REVISIONS_SQL = with_classified(_FIRING + f""",
late_rows AS (SELECT c.postcode, c.ws, c.kafka_partition, c.kafka_offset,
                     row_number() OVER (PARTITION BY c.postcode, c.ws ORDER BY c.arrival) AS r, w.on_time
              FROM classified c JOIN windows w USING (postcode, ws) WHERE c.status = 'late')
SELECT postcode AS postCode, {_TS} AS timestamp, on_time AS count, fp AS emitted_by_partition,
       fo AS emitted_by_offset, 1 AS revision
FROM first_w JOIN fire ON fire.t = first_w.ws + 80000
UNION ALL
SELECT postcode, {_TS}, on_time + r, kafka_partition, kafka_offset, (CASE WHEN on_time >= 1 THEN 1 ELSE 0 END) + r
FROM late_rows
""")
UPSERT_COUNTS_SQL = with_classified(f"""
new_rows AS (SELECT postcode AS postCode, {_TS} AS timestamp, accepted AS count FROM windows
             WHERE fired AND accepted >= 1)
SELECT postCode, timestamp, count FROM new_rows
UNION ALL
SELECT s.postCode, s.timestamp, s.count FROM view_count_state s
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.postCode = s.postCode AND n.timestamp = s.timestamp)
""")
APPROX_LATENESS_QUANTILES_RECORDS_SQL = with_records("""
SELECT CAST(ingest_ts AS DATE) AS ingest_day, count(*) AS records FROM countable_records GROUP BY ALL
""")
WINDOW_REVISION_DEPTH_SQL = with_classified(_FIRING + """,
late_rows AS (SELECT c.postcode, c.ws, row_number() OVER (PARTITION BY c.postcode, c.ws ORDER BY c.arrival) AS r
              FROM classified c WHERE c.status = 'late'),
emissions AS (SELECT postcode, ws, on_time AS count, 1 AS revision FROM first_w JOIN fire ON fire.t = first_w.ws + 80000
              UNION ALL
              SELECT l.postcode, l.ws, w.on_time + l.r, (CASE WHEN w.on_time >= 1 THEN 1 ELSE 0 END) + l.r
              FROM late_rows l JOIN windows w USING (postcode, ws)),
per AS (SELECT postcode, ws, max(revision) AS emissions, max(count) AS final_count FROM emissions GROUP BY ALL)
SELECT emissions, count(*) AS windows, sum(final_count) AS views FROM per GROUP BY emissions
""")
