"""Valid events may carry any 64-bit time; none of them may stop a job or a report."""

import datetime
import json

from boundary import BASE_MS, TOPIC_DDL
from clicktally.plans import lateness, topic
from clicktally.streaming import count_job as cj

# Nanoseconds and microseconds sent as milliseconds, and both ends of the range.
TIMES = [BASE_MS, BASE_MS * 1_000_000, BASE_MS * 1_000, 2**63 - 1, -(2**63), -(2**63) + 60_000, BASE_MS + 1]


def _rows(times, first=0):
    at = datetime.datetime(2024, 1, 3, tzinfo=datetime.timezone.utc)
    return [(0, first + i, at + datetime.timedelta(seconds=first + i), bytearray(json.dumps(
        {"userId": 1, "postcode": "A", "webpage": "w", "timestamp": t}).encode())) for i, t in enumerate(times)]


def test_the_count_job_goes_on_after_any_time(spark, tmp_path):
    layout = cj.CountLayout(str(tmp_path / "out"))
    cj.ensure_count_table(spark, layout)
    batches = [[BASE_MS, BASE_MS + 1], TIMES[1:3] + [BASE_MS + 2], TIMES[3:6], [BASE_MS + 3]]
    for i, times in enumerate(batches):
        cj.count_batch(spark.createDataFrame(_rows(times, 10 * i), TOPIC_DDL), i, layout, blocks=2)
    counts = cj.read_counts(spark, layout).selectExpr("unix_millis(timestamp) as ms", "count").collect()
    assert (BASE_MS - BASE_MS % 60_000, 2) in [tuple(r) for r in counts] and all(r.ms is not None for r in counts)
    refused = spark.read.parquet(layout.quarantine).where("reason = 'time_out_of_range'")
    assert refused.count() == 4
    assert sorted(r.kafka_offset for r in cj.published_late_events(spark, layout).collect()) == [11, 12, 30]


def test_reports_accept_any_time(spark, tmp_path):
    spark.createDataFrame(_rows(TIMES), TOPIC_DDL).write.parquet(f"{tmp_path}/pageview_topic.parquet")
    root = str(tmp_path)
    for query in (topic.distinct_users_per_postcode_day, topic.approx_distinct_users_per_postcode_day, topic.page_view_partition_impact,
                  topic.implausible_timestamps, lateness.late_rate_per_postcode, lateness.classify_lateness, lateness.postcode_minute_counts,
                  lateness.flushed_counts, lateness.on_time_counts, lateness.count_revisions, lateness.emit_latency):
        query(spark, root).write.format("noop").mode("overwrite").save()
    assert lateness.classify_lateness(spark, root).count() == len(TIMES)
    assert lateness.postcode_minute_counts(spark, root).count() == 6
