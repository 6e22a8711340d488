"""Queries about visitors: their visits, their way through the sites, and whether they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktally.functions.records import page_view_columns, parse_messages
from clicktally.functions.time import US_PER_HOUR, trunc_utc, utc_day
from clicktally.operators.shared_counts import shared_members
from clicktally.operators.visits import with_visits
from clicktally.plans.history import history
from clicktally.plans.reference_sql import with_records
from clicktally.settings import scan_blocks
from clicktally.sources.tables import read_topic


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's visits, parted by pauses of more than 30 minutes, with length, pages, entry and exit page."""
    views = with_visits(history(spark, root), scan_blocks(spark))
    # Counting per page first keeps distinct pages out of any one task.
    pages = views.groupBy("userId", "visit_us", "webpage").agg(F.count("*").alias("views"), F.min("at_us").alias("first"), F.max("at_us").alias("last"))
    return (pages.groupBy("userId", "visit_us")
            .agg(F.max("last").alias("end_us"), F.sum("views").alias("views"), F.count("*").alias("pages"),
                 F.min(F.struct("first", "webpage")).alias("entry"), F.max(F.struct("last", "webpage")).alias("exit"))
            .select("userId", F.timestamp_micros("visit_us").alias("session_start"), F.timestamp_micros("end_us").alias("session_end"),
                    "views", "pages", F.col("entry.webpage").alias("entry_page"), F.col("exit.webpage").alias("exit_page")))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Which page visitors view after each page; null where they leave."""
    views = with_visits(history(spark, root), scan_blocks(spark))
    step = [F.col("webpage").alias("from_page"), F.col("next_page").alias("to_page")]
    per_user = views.groupBy(*step, "userId").agg(F.count("*").alias("steps"))
    steps = per_user.groupBy("from_page", "to_page").agg(F.sum("steps").alias("transitions"), F.count("*").alias("users"))
    totals = steps.groupBy("from_page").agg(F.sum("transitions").alias("all_steps"))
    return steps.join(totals, "from_page").select("from_page", "to_page", "transitions", "users",
                                                  (F.col("transitions") / F.col("all_steps")).alias("share"))


def active_days(page_view: DataFrame) -> DataFrame:
    """The distinct days on which each user viewed pages, as day numbers; one row per user."""
    return page_view.groupBy("userId").agg(F.collect_set(F.unix_date("timestamp_day")).alias("days"))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users first seen on each day, how many are active on each later day."""
    seen = active_days(history(spark, root)).select(F.array_min("days").alias("first"), F.explode("days").alias("day"))
    users = seen.groupBy("first", (F.col("day") - F.col("first")).alias("day_number")).agg(F.count("*").alias("users"))
    # All of a cohort is active on its first day.  A cohort has a row for each day at most.
    size = F.max(F.when(F.col("day_number") == 0, F.col("users"))).over(Window.partitionBy("first"))
    return users.withColumn("cohort_size", size).select(
        F.date_from_unix_date("first").alias("cohort_day"), "day_number", "users", "cohort_size",
        (F.col("users") / F.col("cohort_size")).alias("retention"))


def active_users(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Distinct users of each day and of the week up to it, over stored views and those still in the topic."""
    new = parse_messages(read_topic(spark, root)).filter("valid").select(*page_view_columns())
    users = active_days(history(spark, root).select("userId", "timestamp_day").unionByName(new.select("userId", "timestamp_day")))
    daily = users.select(F.explode("days").alias("day")).groupBy("day").agg(F.count("*").alias("daily_users"))
    # A day of activity counts for itself and the six days behind it, once for each user.
    reach = F.array_distinct(F.flatten(F.transform("days", lambda d: F.sequence(d, d + F.lit(days - 1)))))
    weekly = users.select(F.explode(reach).alias("day")).groupBy("day").agg(F.count("*").alias("weekly_users"))
    return daily.join(weekly, "day").select(F.date_from_unix_date("day").alias("day"), "daily_users", "weekly_users",
                                            (F.col("daily_users") / F.col("weekly_users")).alias("stickiness"))


def postcode_surges(spark: SparkSession, root: str) -> DataFrame:
    """Each postcode's hourly views against its mean for that hour of the day on all earlier days.

    Days without a view in that hour count as 0: the sum over earlier rows is divided by the days since the table began.
    """
    views = history(spark, root)
    hours = views.groupBy("postCode", trunc_utc("timestamp", US_PER_HOUR).alias("hour")).agg(F.count("*").alias("views"))
    first_day = F.lit(views.agg(F.unix_date(utc_day(F.min("timestamp")))).first()[0]).cast("int")
    # One row for each day at most.
    earlier = (Window.partitionBy("postCode", F.pmod(F.unix_micros("hour") / F.lit(US_PER_HOUR), F.lit(24)).cast("int")).orderBy("hour")
               .rowsBetween(Window.unboundedPreceding, -1))
    age = F.unix_date(utc_day("hour")) - first_day
    usual = F.when(age > 0, F.coalesce(F.sum("views").over(earlier), F.lit(0)) / age)
    return hours.withColumn("usual", usual).withColumn("surge", F.when(F.col("usual") > 0, F.col("views") / F.col("usual")))


def related_pages(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` pages whose visitors overlap most with those of each page; ties go to the page that sorts first.

    Pages that differ only behind the first ``?`` are one page.  The overlap is the share of common visitors among all
    visitors of the two pages.  Views without a user or a page don't count.
    """
    views = history(spark, root).select(F.substring_index("webpage", "?", 1).alias("group"), F.col("userId").alias("member"))
    sizes, pairs = shared_members(views)
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("group").alias(side), F.col("members").alias(f"of_{side}")), side)
    pairs = pairs.withColumn("similarity", F.col("shared") / (F.col("of_a") + F.col("of_b") - F.col("shared")))
    both = F.inline(F.array(*(F.struct(F.col(x).alias("page"), F.col(y).alias("related_page")) for x, y in ("ab", "ba"))))
    # Spark drops all but the first k rows of a page before they are shuffled.
    place = F.row_number().over(Window.partitionBy("page").orderBy(F.desc("similarity"), "related_page"))
    return (pairs.select(both, F.col("shared").alias("shared_users"), "similarity").withColumn("rank", place).where(F.col("rank") <= k)
            .select("page", "rank", "related_page", "shared_users", "similarity"))


# Reference statements (DuckDB) of what the queries above return.
_VISITS = """
WITH v AS (SELECT *, lag(timestamp) OVER w AS before FROM page_view_history WINDOW w AS (PARTITION BY userId ORDER BY timestamp, webpage)),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR timestamp - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                    OVER (PARTITION BY userId ORDER BY timestamp, webpage ROWS UNBOUNDED PRECEDING) AS visit FROM v)
"""
USER_SESSIONS_SQL = _VISITS + """
SELECT userId, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS views, count(DISTINCT webpage) AS pages,
       min(struct_pack(t := timestamp, p := webpage)).p AS entry_page, max(struct_pack(t := timestamp, p := webpage)).p AS exit_page
FROM s GROUP BY userId, visit
"""
PAGE_TRANSITIONS_SQL = _VISITS + """,
n AS (SELECT userId, webpage AS from_page, lead(webpage) OVER (PARTITION BY userId, visit ORDER BY timestamp, webpage) AS to_page FROM s)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT userId) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share FROM n GROUP BY from_page, to_page
"""
USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT userId, timestamp_day AS day FROM page_view_history),
c AS (SELECT userId, day, min(day) OVER (PARTITION BY userId) AS cohort_day FROM d),
sizes AS (SELECT cohort_day, count(DISTINCT userId) AS cohort_size FROM c GROUP BY ALL)
SELECT cohort_day, CAST(day - cohort_day AS INT) AS day_number, count(*) AS users, cohort_size, count(*) / cohort_size AS retention
FROM c JOIN sizes USING (cohort_day) GROUP BY cohort_day, day, cohort_size
"""
ACTIVE_USERS_SQL = with_records("""
d AS (SELECT userId, timestamp_day AS day FROM page_view_history
      UNION SELECT userId, CAST(make_timestamp(ts_ms * 1000) AS DATE) FROM valid_records),
days AS (SELECT day, count(*) AS daily_users FROM d GROUP BY ALL)
SELECT days.day, daily_users, count(DISTINCT userId) AS weekly_users, daily_users / count(DISTINCT userId) AS stickiness
FROM days JOIN d ON d.day BETWEEN days.day - 6 AND days.day GROUP BY days.day, daily_users
""")
POSTCODE_SURGES_SQL = """
WITH h AS (SELECT postCode, date_trunc('hour', timestamp) AS hour, count(*) AS views FROM page_view_history GROUP BY ALL),
f AS (SELECT CAST(min(timestamp) AS DATE) AS first_day FROM page_view_history),
u AS (SELECT h.*, CASE WHEN CAST(h.hour AS DATE) > first_day THEN
        coalesce((SELECT sum(e.views) FROM h e WHERE e.postCode = h.postCode AND e.hour < h.hour AND hour(e.hour) = hour(h.hour)), 0)
        / (CAST(h.hour AS DATE) - first_day) END AS usual FROM h, f)
SELECT *, CASE WHEN usual > 0 THEN views / usual END AS surge FROM u
"""
RELATED_PAGES_SQL = """
WITH v AS (SELECT DISTINCT split_part(webpage, '?', 1) AS page, userId FROM page_view_history WHERE webpage IS NOT NULL AND userId IS NOT NULL),
n AS (SELECT page, count(*) AS users FROM v GROUP BY page),
s AS (SELECT a.page, b.page AS related_page, count(*) AS shared_users FROM v a JOIN v b ON a.userId = b.userId AND a.page <> b.page GROUP BY ALL),
r AS (SELECT s.*, shared_users / (n.users + m.users - shared_users) AS similarity
      FROM s JOIN n ON n.page = s.page JOIN n m ON m.page = s.related_page)
SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related_page) AS INT) AS rank, related_page, shared_users, similarity
FROM r QUALIFY rank <= 10
"""
