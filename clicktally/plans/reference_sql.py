"""Reference SQL (DuckDB) shared by the reference statements of the topic queries.

``RECORDS_CTE`` restates the record contract independently of the Spark
expressions: one row per distinct topic record with its decoded fields,
``reason`` (null when valid), ``valid`` and ``countable``.  Statements that
use it start with ``WITH`` followed by this text and their own CTEs.
"""

RECORDS_CTE = r"""
rec0 AS (SELECT DISTINCT kafka_partition, kafka_offset, ingest_ts, value FROM {table}),
rec1 AS (SELECT *, try(decode(value)) AS txt FROM rec0),
rec2 AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                  AND len(json_keys(txt::JSON)) = len(list_distinct(json_keys(txt::JSON)))
             THEN txt::JSON END AS j
  FROM rec1),
rec3 AS (
  SELECT *,
    json_type(j, '$.userId') AS tu, json_type(j, '$.postcode') AS tp,
    json_type(j, '$.webpage') AS tw, json_type(j, '$.timestamp') AS tt,
    len(list_filter(json_keys(j), lambda k: k NOT IN ('userId', 'postcode', 'webpage', 'timestamp'))) > 0 AS unknown
  FROM rec2),
rec4 AS (
  SELECT *,
    CASE WHEN tu IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.userId')::VARCHAR AS INTEGER)
         WHEN tu = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.userId'), '-?[0-9]+')
           THEN TRY_CAST(json_extract_string(j, '$.userId') AS INTEGER) END AS userId,
    CASE WHEN tp = 'VARCHAR' THEN json_extract_string(j, '$.postcode')
         WHEN tp IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(j, '$.postcode')::VARCHAR END AS postcode,
    CASE WHEN tw = 'VARCHAR' THEN json_extract_string(j, '$.webpage') END AS webpage,
    CASE WHEN tt IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.timestamp')::VARCHAR AS BIGINT)
         WHEN tt = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'), '-?[0-9]+')
           THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS ts_ms
  FROM rec3),
records AS (
  SELECT kafka_partition, kafka_offset, ingest_ts, value, userId, postcode, webpage, ts_ms,
    CASE WHEN j IS NULL THEN 'malformed'
         WHEN unknown THEN 'unknown_field'
         WHEN coalesce(tu, 'NULL') = 'NULL' OR coalesce(tp, 'NULL') = 'NULL'
           OR coalesce(tw, 'NULL') = 'NULL' OR coalesce(tt, 'NULL') = 'NULL' THEN 'missing_field'
         WHEN userId IS NULL OR postcode IS NULL OR webpage IS NULL OR ts_ms IS NULL THEN 'bad_type'
    END AS reason,
    (j IS NOT NULL AND NOT unknown AND coalesce(tp, 'NULL') <> 'NULL' AND coalesce(tw, 'NULL') <> 'NULL'
      AND coalesce(tt, 'NULL') <> 'NULL' AND postcode IS NOT NULL AND webpage IS NOT NULL AND ts_ms IS NOT NULL
      AND (userId IS NOT NULL OR coalesce(tu, 'NULL') = 'NULL')) AS countable
  FROM rec4),
valid_records AS (SELECT * FROM records WHERE reason IS NULL),
countable_records AS (SELECT * FROM records WHERE countable)
"""


def with_records(body: str, table: str = "pageview_topic") -> str:
    """A statement over ``records``, ``valid_records`` and ``countable_records`` of a topic table."""
    sep = "\n" if body.lstrip().upper().startswith("SELECT") else ",\n"
    return "WITH " + RECORDS_CTE.strip().replace("{table}", table) + sep + body.strip()


# Countable records judged in arrival order against the watermark of earlier arrivals.
CLASSIFIED_CTE = r"""
ordered AS (
  SELECT *, ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS ws,
         max(ts_ms) OVER (ORDER BY ingest_ts, kafka_partition, kafka_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         max(ts_ms) OVER (ORDER BY ingest_ts, kafka_partition, kafka_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_seen,
         row_number() OVER (ORDER BY ingest_ts, kafka_partition, kafka_offset) AS arrival
  FROM countable_records),
classified AS (
  SELECT *, CASE WHEN m >= ws + 60000 + 20000 + 86400000 THEN 'too_late'
                 WHEN m >= ws + 60000 + 20000 THEN 'late' ELSE 'on_time' END AS status
  FROM ordered),
input_max AS (SELECT max(ts_ms) AS mx FROM countable_records),
windows AS (
  SELECT postcode, ws, count(*) AS all_views,
         count(*) FILTER (WHERE status = 'on_time') AS on_time,
         count(*) FILTER (WHERE status = 'late') AS late,
         count(*) FILTER (WHERE status = 'too_late') AS too_late,
         count(*) FILTER (WHERE status <> 'too_late') AS accepted,
         coalesce(max(input_max.mx) >= ws + 80000, false) AS fired
  FROM classified, input_max GROUP BY postcode, ws)
"""


def with_classified(body: str) -> str:
    """A statement over ``classified`` records and per-window ``windows`` counts."""
    sep = "\n" if body.lstrip().upper().startswith("SELECT") else ",\n"
    return with_records(CLASSIFIED_CTE.strip() + sep + body.strip())
