"""Queries over the typed, day-partitioned page_view table and the count table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktally.functions.records import encode_event
from clicktally.functions.time import US_PER_HOUR, US_PER_MINUTE, trunc_utc, utc_day
from clicktally.operators.ordered_scan import row_numbers
from clicktally.settings import scan_blocks, scratch_dir
from clicktally.sources.tables import read_table
from clicktally.streaming.source import publish_to_folder
from clicktally.streaming.tables import read_version, write_version


def history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_view_history")


def postcode_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Views, distinct users and first/last view per event day and postcode."""
    return (history(spark, root).groupBy("timestamp_day", "postCode")
            .agg(F.count("*").alias("views"), F.countDistinct("userId").alias("users"),
                 F.min("timestamp").alias("first_view"), F.max("timestamp").alias("last_view")))


def postcode_hour_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly views per postcode with per-postcode, per-hour and overall subtotals.

    ``level`` is 3 for (postCode, hour), 2 for postCode, 1 for hour, 0 overall.
    """
    pv = history(spark, root).select("postCode", trunc_utc("timestamp", US_PER_HOUR).alias("hour"))
    return (pv.cube("postCode", "hour")
            .agg(F.count("*").alias("views"), F.grouping_id().alias("_gid"))
            .select("postCode", "hour", (F.lit(3) - F.col("_gid")).cast("int").alias("level"), "views"))


def top_postcodes_per_day(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed postcodes of each day; ties at the boundary are all kept."""
    per = history(spark, root).groupBy("timestamp_day", "postCode").agg(F.count("*").alias("views"))
    rank = F.rank().over(Window.partitionBy("timestamp_day").orderBy(F.col("views").desc()))
    return per.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)


def webpage_daily_views(spark: SparkSession, root: str) -> DataFrame:
    """Views, distinct users and distinct postcodes per day and web page."""
    return (history(spark, root).groupBy("timestamp_day", "webpage")
            .agg(F.count("*").alias("views"), F.countDistinct("userId").alias("users"),
                 F.countDistinct("postCode").alias("postcodes")))


def user_daily_views(spark: SparkSession, root: str) -> DataFrame:
    """Views, distinct pages, distinct postcodes and first/last view per user and day."""
    return (history(spark, root).groupBy("timestamp_day", "userId")
            .agg(F.count("*").alias("views"), F.countDistinct("webpage").alias("pages"),
                 F.countDistinct("postCode").alias("postcodes"),
                 F.min("timestamp").alias("first_view"), F.max("timestamp").alias("last_view")))


def with_tumbling_window(df: DataFrame, ts: str = "timestamp", size_us: int = US_PER_MINUTE) -> DataFrame:
    """Add the epoch-aligned tumbling window [window_start, window_end) of ``ts``."""
    start = trunc_utc(ts, size_us)
    return (df.withColumn("window_start", start)
              .withColumn("window_end", F.timestamp_micros(F.unix_micros("window_start") + F.lit(size_us))))


def tumbling_window(spark: SparkSession, root: str) -> DataFrame:
    """Each page view with its 60-second event-time window."""
    pv = history(spark, root).select("userId", "postCode", "webpage", "timestamp")
    return with_tumbling_window(pv)


def minute_counts(page_view: DataFrame) -> DataFrame:
    """Absolute views per (postCode, minute window) of a page_view table."""
    return (page_view.groupBy("postCode", trunc_utc("timestamp", US_PER_MINUTE).alias("timestamp"))
            .agg(F.count("*").alias("count")))


def rebuild_counts(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Recompute the per-postcode minute count table from page_view and replace the one at ``table_path`` as a whole."""
    path = table_path or scratch_dir(spark, "rebuilt-counts")
    write_version(minute_counts(history(spark, root)).withColumn("timestamp_day", utc_day("timestamp")), path, ["timestamp_day"])
    return read_version(spark, path).select("postCode", "timestamp", "count")


def count_drift(spark: SparkSession, root: str) -> DataFrame:
    """Windows where the stored count and a fresh recount disagree.

    Only windows inside the stored table's time range are compared.
    """
    state = read_table(spark, root, "view_count_state")
    lo, hi = state.agg(F.min("timestamp"), F.max("timestamp")).first()
    recount = minute_counts(history(spark, root))
    if lo is None:
        recount = recount.limit(0)
    else:
        recount = recount.filter(F.col("timestamp").between(F.lit(lo), F.lit(hi)))
    joined = (state.select("postCode", "timestamp", F.col("count").alias("stored"))
              .join(recount.select("postCode", "timestamp", F.col("count").alias("recounted")),
                    ["postCode", "timestamp"], "full"))
    return (joined.filter(~F.col("stored").eqNullSafe(F.col("recounted")))
            .withColumn("diff", F.coalesce("recounted", F.lit(0)) - F.coalesce("stored", F.lit(0))))


def inject_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Disordered test input: event times moved back by the standard lateness mix.

    Rows are numbered 1.. by (timestamp, userId, postCode, webpage) with a
    distributed row numbering.  With ``h1 = (seq * 2654435761) mod 2^32 mod
    100`` and ``h2 = (seq * 1103515245 + 12345) mod 2^31``, 80% of rows move
    back by up to 10 s, 10% by up to a day and 10% by up to two days:
    ``ts_ms = arrival_ms - 1 - h2 mod bound``.  Arithmetic is exact decimal.
    """
    pv = history(spark, root).select("userId", F.col("postCode").alias("postcode"), "webpage",
                                     F.unix_millis("timestamp").alias("arrival_ms"))
    numbered = row_numbers(pv, ["arrival_ms", "userId", "postcode", "webpage"], "seq", blocks=scan_blocks(spark))
    seq = F.col("seq").cast("decimal(38,0)")
    h1 = F.pmod(F.pmod(seq * F.lit(2654435761), F.lit(4294967296)), F.lit(100))
    h2 = F.pmod(seq * F.lit(1103515245) + F.lit(12345), F.lit(2147483648))
    bound = F.when(h1 < 80, F.lit(10_000)).when(h1 < 90, F.lit(86_400_000)).otherwise(F.lit(172_800_000))
    delay = F.pmod(h2, bound).cast("bigint")
    return numbered.select("seq", "userId", "postcode", "webpage", "arrival_ms",
                           (F.col("arrival_ms") - F.lit(1) - delay).alias("ts_ms"))


def republish_messages(page_view: DataFrame) -> DataFrame:
    """page_view rows as the JSON messages a producer would send, one per row."""
    rows = page_view.select("userId", F.col("postCode").alias("postcode"), "webpage",
                            F.unix_millis("timestamp").alias("ts_ms"))
    return rows.withColumn("value", encode_event())


def republish_history(spark: SparkSession, root: str, topic_folder: str | None = None) -> DataFrame:
    """Publish every page_view_history row as a page-view message (repeats included).

    Messages go to ``topic_folder`` (a new folder by default); the rows sent
    are returned.
    """
    messages = republish_messages(history(spark, root))
    publish_to_folder(messages, topic_folder or scratch_dir(spark, "republished"))
    return messages


def replay_to_topic(spark: SparkSession, root: str, topic_folder: str | None = None) -> DataFrame:
    """Append every page_view_history row to the page-view topic; returns the new records with their positions.

    ``topic_folder`` (a new folder by default) continues the stored topic, which is left as it is.
    """
    messages = republish_messages(history(spark, root))
    return publish_to_folder(messages, topic_folder or scratch_dir(spark, "replayed"), read_table(spark, root, "pageview_topic"))


# Reference statements (DuckDB) of what the queries above return.
POSTCODE_DAILY_COUNTS_SQL = """
SELECT timestamp_day, postCode, count(*) AS views, count(DISTINCT userId) AS users,
       min(timestamp) AS first_view, max(timestamp) AS last_view
FROM page_view_history GROUP BY ALL
"""
POSTCODE_HOUR_ROLLUP_SQL = """
WITH h AS (SELECT postCode, date_trunc('hour', timestamp) AS hour FROM page_view_history)
SELECT postCode, hour, CAST(3 - grouping(postCode, hour) AS INTEGER) AS level, count(*) AS views
FROM h GROUP BY CUBE (postCode, hour)
"""
TOP_POSTCODES_PER_DAY_SQL = """
WITH v AS (SELECT timestamp_day, postCode, count(*) AS views FROM page_view_history GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY timestamp_day ORDER BY views DESC) AS INTEGER) AS rank FROM v)
WHERE rank <= 10
"""
WEBPAGE_DAILY_VIEWS_SQL = """
SELECT timestamp_day, webpage, count(*) AS views, count(DISTINCT userId) AS users,
       count(DISTINCT postCode) AS postcodes
FROM page_view_history GROUP BY ALL
"""
USER_DAILY_VIEWS_SQL = """
SELECT timestamp_day, userId, count(*) AS views, count(DISTINCT webpage) AS pages, count(DISTINCT postCode) AS postcodes,
       min(timestamp) AS first_view, max(timestamp) AS last_view
FROM page_view_history GROUP BY ALL
"""
TUMBLING_WINDOW_SQL = """
SELECT userId, postCode, webpage, timestamp,
       make_timestamp((epoch_us(timestamp) - (epoch_us(timestamp) % 60000000 + 60000000) % 60000000)) AS window_start,
       make_timestamp((epoch_us(timestamp) - (epoch_us(timestamp) % 60000000 + 60000000) % 60000000) + 60000000) AS window_end
FROM page_view_history
"""
REBUILD_COUNTS_SQL = """
SELECT postCode, date_trunc('minute', timestamp) AS timestamp, count(*) AS count FROM page_view_history GROUP BY ALL
"""
COUNT_DRIFT_SQL = """
WITH r AS (SELECT postCode, date_trunc('minute', timestamp) AS timestamp, count(*) AS recounted
           FROM page_view_history GROUP BY ALL),
b AS (SELECT min(timestamp) AS lo, max(timestamp) AS hi FROM view_count_state),
rr AS (SELECT r.* FROM r, b WHERE r.timestamp BETWEEN b.lo AND b.hi),
j AS (SELECT coalesce(s.postCode, rr.postCode) AS postCode, coalesce(s.timestamp, rr.timestamp) AS timestamp,
             s.count AS stored, rr.recounted
      FROM view_count_state s FULL OUTER JOIN rr ON s.postCode = rr.postCode AND s.timestamp = rr.timestamp)
SELECT *, coalesce(recounted, 0) - coalesce(stored, 0) AS diff FROM j WHERE stored IS DISTINCT FROM recounted
"""
INJECT_LATENESS_SQL = """
WITH s AS (SELECT row_number() OVER (ORDER BY timestamp, userId, postCode, webpage) AS seq, userId,
                  postCode AS postcode, webpage, epoch_us(timestamp) // 1000 AS arrival_ms FROM page_view_history),
h AS (SELECT *, ((CAST(seq AS HUGEINT) * 2654435761) % 4294967296) % 100 AS h1,
             (CAST(seq AS HUGEINT) * 1103515245 + 12345) % 2147483648 AS h2 FROM s)
SELECT seq, userId, postcode, webpage, arrival_ms,
       CAST(arrival_ms - 1 - h2 % CASE WHEN h1 < 80 THEN 10000 WHEN h1 < 90 THEN 86400000 ELSE 172800000 END AS BIGINT)
         AS ts_ms
FROM h
"""
