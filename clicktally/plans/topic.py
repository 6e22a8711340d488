"""Queries over the page-view topic log: record quality, decoding and layout.

A record is one (kafka_partition, kafka_offset); rows sharing a position are
copies read twice.  Every query works on distinct records.  Where only a few
columns are needed they are decoded first and the narrow rows deduplicated,
so the raw message bytes are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktally.functions.records import (apply_contract, encode_event, parse_messages, parse_object,
                                          page_view_columns)
from clicktally.functions.time import US_PER_MINUTE, trunc_utc, utc_day, utc_day_of_ms
from clicktally.operators.ordered_scan import ordered_scan
from clicktally.settings import scan_blocks, scratch_dir
from clicktally.sources.tables import read_topic
from clicktally.plans.reference_sql import with_records
from clicktally.streaming.tables import overwrite_partitions, read_version, write_version

POS = ["kafka_partition", "kafka_offset"]


def topic(spark: SparkSession, root: str) -> DataFrame:
    return read_topic(spark, root)


def _decoded(spark, root, *cols) -> DataFrame:
    """Distinct records with the chosen decoded columns."""
    return parse_messages(topic(spark, root)).select(*POS, *cols).distinct()


def validate_events(spark: SparkSession, root: str) -> DataFrame:
    """Validity verdict and first failing reason of every distinct record."""
    return _decoded(spark, root, "valid", "reason")


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Decoded fields of every distinct record; a field is null where unusable."""
    return _decoded(spark, root, "userId", "postcode", "webpage", "ts_ms")


def page_view_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid records projected onto the typed page_view schema."""
    rows = parse_messages(topic(spark, root)).filter("valid")
    return rows.select(*POS, *page_view_columns()[:4]).distinct()


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Records that have a reason to be refused, with their raw bytes, reason and quarantine day."""
    return (parsed.filter(F.col("reason").isNotNull())
            .select(*POS, "ingest_ts", "value", "reason", utc_day("ingest_ts").alias("quarantine_day")))


def quarantine_bad_messages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct record that fails the record contract, with its reason, as stored in the quarantine table."""
    path = out_dir or scratch_dir(spark, "quarantine")
    write_version(quarantine_rows(parse_messages(topic(spark, root))).distinct(), path, ["quarantine_day"])
    return read_version(spark, path)


def encode_events(spark: SparkSession, root: str) -> DataFrame:
    """Decoded fields re-encoded as compact JSON with all four keys, nulls as null."""
    dec = decode_events(spark, root)
    return dec.select(*POS, encode_event().alias("value"))


def dedupe_consumed_records(spark: SparkSession, root: str) -> DataFrame:
    """Each topic record once, with how many times it was read."""
    return (topic(spark, root).groupBy(*POS, "ingest_ts", "value").count()
            .withColumnRenamed("count", "times_read"))


def duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Identical message bytes stored at two or more offsets of one partition."""
    records = (topic(spark, root).filter(F.col("value").isNotNull())
               .groupBy("kafka_partition", "value", "kafka_offset").agg(F.min("ingest_ts").alias("ingest_ts")))
    return (records.groupBy("kafka_partition", "value")
            .agg(F.count("*").alias("copies"),
                 F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
                 (F.unix_millis(F.max("ingest_ts")) - F.unix_millis(F.min("ingest_ts"))).alias("span_ms"))
            .filter(F.col("copies") >= 2))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of missing offsets inside each partition's offset range.

    A gap starts after a present offset whose successor is absent and ends
    before a present offset whose predecessor is absent (excluding each
    partition's first offset).  Starts and ends alternate along
    (partition, offset), so each end is paired with the last start before it
    by an ordered scan, which splits even the busiest partition over tasks.
    """
    present = topic(spark, root).select(*POS, "ingest_ts").distinct()
    bounds = present.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("_lo"),
                                                     F.max("kafka_offset").alias("_hi"))
    nxt = present.select("kafka_partition", (F.col("kafka_offset") - 1).alias("kafka_offset"))
    prv = present.select("kafka_partition", (F.col("kafka_offset") + 1).alias("kafka_offset"))
    starts = (present.join(nxt, POS, "left_anti").join(bounds, "kafka_partition")
              .filter(F.col("kafka_offset") < F.col("_hi"))
              .select("kafka_partition", (F.col("kafka_offset") + 1).alias("pos"), F.lit(0).alias("kind"),
                      (F.col("kafka_offset") + 1).alias("start"), F.col("ingest_ts").alias("before_ts")))
    ends = (present.select(*POS).join(prv, POS, "left_anti").join(bounds, "kafka_partition")
            .filter(F.col("kafka_offset") > F.col("_lo"))
            .select("kafka_partition", (F.col("kafka_offset") - 1).alias("pos"), F.lit(1).alias("kind"),
                    F.lit(None).cast("bigint").alias("start"), F.lit(None).cast("timestamp").alias("before_ts")))
    marks = starts.drop("before_ts").unionByName(ends.drop("before_ts"))
    paired = ordered_scan(marks, ["kafka_partition", "pos", "kind"], "start", "last",
                          exclusive="gap_start", blocks=scan_blocks(spark))
    gaps = (paired.filter(F.col("kind") == 1)
            .select("kafka_partition", "gap_start", F.col("pos").alias("gap_end")))
    return (gaps.join(starts.select("kafka_partition", F.col("start").alias("gap_start"), "before_ts"),
                      ["kafka_partition", "gap_start"])
            .select("kafka_partition", "gap_start", "gap_end",
                    (F.col("gap_end") - F.col("gap_start") + 1).alias("missing"), "before_ts"))


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records per arrival day, partition and verdict, with their share of the day's partition."""
    rec = _decoded(spark, root, "ingest_ts", "reason")
    counts = (rec.groupBy(utc_day("ingest_ts").alias("ingest_day"), "kafka_partition",
                          F.coalesce("reason", F.lit("valid")).alias("reason"))
              .agg(F.count("*").alias("records")))
    total = F.sum("records").over(Window.partitionBy("ingest_day", "kafka_partition"))
    return counts.withColumn("share", F.col("records") / total)


def arrival_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Records, valid records and bytes per partition and arrival minute."""
    rec = (parse_messages(topic(spark, root))
           .select(*POS, "ingest_ts", "valid", F.octet_length("value").alias("_bytes")).distinct())
    return (rec.groupBy("kafka_partition", trunc_utc("ingest_ts", US_PER_MINUTE).alias("minute"))
            .agg(F.count("*").alias("records"), F.count(F.when(F.col("valid"), 1)).alias("valid"),
                 F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("bytes")))


def implausible_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Valid events whose time is far ahead of arrival, in seconds, or very old.

    ``lag_ms`` is null where it lies beyond the 64-bit range.
    """
    rec = parse_messages(topic(spark, root)).filter("valid").select(*POS, "ingest_ts", "ts_ms").distinct()
    arrival = F.unix_millis("ingest_ts")
    t = F.col("ts_ms")
    problem = (F.when(t > arrival + F.lit(60_000), "future")
                .when((t >= 0) & (t < F.lit(100_000_000_000)), "seconds_unit")
                .when(t < arrival - F.lit(172_800_000 + 60_000), "ancient"))
    return (rec.select(*POS, "ts_ms", F.try_subtract(arrival, t).alias("lag_ms"), problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


def _valid_events(spark, root, *cols) -> DataFrame:
    """Distinct valid records with only the chosen columns (so long pages are not shuffled)."""
    return parse_messages(topic(spark, root)).filter("valid").select(*POS, *cols).distinct()


def distinct_users_per_postcode_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users and views per postcode and event day."""
    ev = _valid_events(spark, root, "userId", "postcode", "ts_ms")
    return (ev.groupBy(utc_day_of_ms("ts_ms").alias("event_day"), "postcode")
            .agg(F.countDistinct("userId").alias("users"), F.count("*").alias("views")))


def approx_distinct_users_per_postcode_day(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct users (about 1% error) and exact views."""
    ev = _valid_events(spark, root, "userId", "postcode", "ts_ms")
    return (ev.groupBy(utc_day_of_ms("ts_ms").alias("event_day"), "postcode")
            .agg(F.approx_count_distinct("userId", 0.01).cast("bigint").alias("users_approx"),
                 F.count("*").alias("views")))


def postcode_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Postcodes whose spellings differ only in case or white space."""
    ev = parse_messages(topic(spark, root)).filter("valid").select(*POS, "postcode").distinct()
    norm = F.regexp_replace(F.upper("postcode"), r"(?U)\s", "")
    per = ev.groupBy(norm.alias("norm"), "postcode").agg(F.count("*").alias("records"))
    spellings = F.count("*").over(Window.partitionBy("norm"))
    return per.withColumn("spellings", spellings).filter(F.col("spellings") >= 2)


def page_view_partition_impact(spark: SparkSession, root: str) -> DataFrame:
    """Which event-day partitions each processing day's ingest appends to."""
    ev = parse_messages(topic(spark, root)).filter("valid").select(*POS, "ingest_ts", "ts_ms").distinct()
    return (ev.groupBy(utc_day("ingest_ts").alias("ingest_day"), utc_day_of_ms("ts_ms").alias("timestamp_day"))
            .agg(F.count("*").alias("rows"))
            .withColumn("days_back", F.datediff("ingest_day", "timestamp_day")))


def recover_aliased(parsed_objects: DataFrame) -> DataFrame:
    """Records that become valid when the documented ``user_id`` alias is renamed.

    Takes rows of ``parse_object`` and returns the recovered ones as typed
    page_view rows with their position.  Only the alias is repaired.
    """
    source = [c for c in parsed_objects.columns if not c.startswith("_")]
    base = (parsed_objects.withColumn("src_obj", F.col("_obj"))
            .withColumn("src_text", F.col("_text")))
    judged = apply_contract(base, base.columns)
    aliased = (judged.filter(~F.col("valid"))
               .filter(F.expr("map_contains_key(src_obj, 'user_id') AND NOT map_contains_key(src_obj, 'userId')")))
    renamed = aliased.select(
        *source, F.col("src_text").alias("_text"),
        F.expr("map_concat(map_filter(src_obj, (k, v) -> k != 'user_id'), "
               "map('userId', src_obj['user_id']))").alias("_obj"))
    fixed = apply_contract(renamed, source).filter("valid")
    return fixed.select(*POS, *page_view_columns())


def recover_quarantined(spark: SparkSession, quarantine_path: str, page_view_path: str, batch_id: int) -> DataFrame:
    """Move quarantined records that only use the ``user_id`` alias to page_view; returns them with their positions.

    The rows go to partitions of their own under ``batch_id``, so a repeated call adds nothing twice.  The quarantine
    table is then replaced by a version without them.
    """
    held = read_version(spark, quarantine_path)
    recovered = recover_aliased(parse_object(held.select("kafka_partition", "kafka_offset", "ingest_ts", "value")))
    overwrite_partitions(recovered.drop(*POS).withColumn("batch_id", F.lit(batch_id).cast("bigint")), page_view_path, ["timestamp_day", "batch_id"])
    write_version(held.join(recovered.select(*POS), POS, "left_anti"), quarantine_path, ["quarantine_day"])
    return recovered


def recover_aliased_events(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Invalid records recovered by reading ``user_id`` as ``userId`` (opt-in)."""
    out = out_dir or scratch_dir(spark, "recovered")
    quarantine_bad_messages(spark, root, f"{out}/quarantine")
    return recover_quarantined(spark, f"{out}/quarantine", f"{out}/page_view", 0)


def reconcile_sinks(spark: SparkSession, root: str) -> DataFrame:
    """Per processing day: records, archive lines, typed rows and quarantined records."""
    rec = (parse_messages(topic(spark, root))
           .select(*POS, "ingest_ts", "valid",
                   F.size(F.split(F.coalesce(F.col("value").cast("string"), F.lit("")), "\n", -1)).alias("_lines"))
           .distinct())
    return (rec.groupBy(utc_day("ingest_ts").alias("ingest_day"))
            .agg(F.count("*").alias("records"), F.sum("_lines").cast("bigint").alias("archived_lines"),
                 F.count(F.when(F.col("valid"), 1)).alias("valid_rows"),
                 F.count(F.when(~F.col("valid"), 1)).alias("quarantined"))
            .withColumn("balanced", F.col("valid_rows") + F.col("quarantined") == F.col("records")))


# Reference statements (DuckDB) of what the queries above return.

VALIDATE_EVENTS_SQL = with_records(
    "SELECT kafka_partition, kafka_offset, reason IS NULL AS valid, reason FROM records")
DECODE_EVENTS_SQL = with_records(
    "SELECT kafka_partition, kafka_offset, userId, postcode, webpage, ts_ms FROM records")
PAGE_VIEW_ROWS_SQL = with_records(
    "SELECT kafka_partition, kafka_offset, userId, postcode AS postCode, webpage, "
    "make_timestamp(ts_ms * 1000) AS timestamp FROM valid_records")
QUARANTINE_BAD_MESSAGES_SQL = with_records(
    "SELECT kafka_partition, kafka_offset, ingest_ts, value, reason, CAST(ingest_ts AS DATE) AS quarantine_day "
    "FROM records WHERE reason IS NOT NULL")
DEDUPE_CONSUMED_RECORDS_SQL = """
SELECT kafka_partition, kafka_offset, ingest_ts, value, count(*) AS times_read
FROM pageview_topic GROUP BY kafka_partition, kafka_offset, ingest_ts, value
"""
DUPLICATE_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, ingest_ts, value FROM pageview_topic WHERE value IS NOT NULL)
SELECT kafka_partition, value, count(*) AS copies, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       epoch_us(max(ingest_ts)) // 1000 - epoch_us(min(ingest_ts)) // 1000 AS span_ms
FROM r GROUP BY kafka_partition, value HAVING count(*) >= 2
"""
OFFSET_GAPS_SQL = """
WITH p AS (SELECT DISTINCT kafka_partition, kafka_offset, ingest_ts FROM pageview_topic),
l AS (SELECT *, lead(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS nxt FROM p)
SELECT kafka_partition, kafka_offset + 1 AS gap_start, nxt - 1 AS gap_end, nxt - kafka_offset - 1 AS missing,
       ingest_ts AS before_ts
FROM l WHERE nxt > kafka_offset + 1
"""
VALIDATION_SUMMARY_SQL = with_records("""
c AS (SELECT CAST(ingest_ts AS DATE) AS ingest_day, kafka_partition, coalesce(reason, 'valid') AS reason,
             count(*) AS records FROM records GROUP BY ALL)
SELECT *, records / sum(records) OVER (PARTITION BY ingest_day, kafka_partition) AS share FROM c
""")
ARRIVAL_THROUGHPUT_SQL = with_records("""
SELECT kafka_partition, date_trunc('minute', ingest_ts) AS minute, count(*) AS records,
       count(*) FILTER (WHERE reason IS NULL) AS valid, coalesce(sum(octet_length(value)), 0) AS bytes
FROM records GROUP BY ALL
""")
IMPLAUSIBLE_TIMESTAMPS_SQL = with_records("""
x AS (SELECT kafka_partition, kafka_offset, ts_ms, epoch_us(ingest_ts) // 1000 AS arrival FROM valid_records)
SELECT kafka_partition, kafka_offset, ts_ms, arrival - ts_ms AS lag_ms, problem FROM (
  SELECT *, CASE WHEN ts_ms > arrival + 60000 THEN 'future'
                 WHEN ts_ms >= 0 AND ts_ms < 100000000000 THEN 'seconds_unit'
                 WHEN ts_ms < arrival - 172800000 - 60000 THEN 'ancient' END AS problem FROM x)
WHERE problem IS NOT NULL
""")
DISTINCT_USERS_PER_POSTCODE_DAY_SQL = with_records("""
SELECT DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS event_day, postcode,
       count(DISTINCT userId) AS users, count(*) AS views
FROM valid_records GROUP BY ALL
""")
POSTCODE_SPELLING_VARIANTS_SQL = with_records(r"""
n AS (SELECT regexp_replace(upper(postcode), '[\s\x0B\x{85}\p{Z}]', '', 'g') AS norm, postcode FROM valid_records),
c AS (SELECT norm, postcode, count(*) AS records FROM n GROUP BY ALL)
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY norm) AS spellings FROM c) WHERE spellings >= 2
""")
PAGE_VIEW_PARTITION_IMPACT_SQL = with_records("""
x AS (SELECT CAST(ingest_ts AS DATE) AS ingest_day,
             DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS timestamp_day FROM valid_records)
SELECT ingest_day, timestamp_day, count(*) AS rows, datediff('day', timestamp_day, ingest_day) AS days_back
FROM x GROUP BY ALL
""")
RECONCILE_SINKS_SQL = with_records("""
x AS (SELECT CAST(ingest_ts AS DATE) AS ingest_day, reason,
             1 + coalesce(list_count(list_filter(regexp_extract_all(hex(value), '..'), lambda b: b = '0A')), 0) AS lines
      FROM records)
SELECT ingest_day, count(*) AS records, sum(lines) AS archived_lines,
       count(*) FILTER (WHERE reason IS NULL) AS valid_rows, count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined,
       count(*) FILTER (WHERE reason IS NULL) + count(*) FILTER (WHERE reason IS NOT NULL) = count(*) AS balanced
FROM x GROUP BY ingest_day
""")
