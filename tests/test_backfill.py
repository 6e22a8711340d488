"""The backfill repairs what it should, once, whatever stops it."""

import datetime

import pytest
from pyspark.sql import functions as F

from clicktally.plans import backfill
from clicktally.sources.tables import COUNT_SCHEMA, PAGE_VIEW_SCHEMA, TOPIC_SCHEMA

DAY = datetime.datetime(2025, 5, 30, tzinfo=datetime.timezone.utc)


def minute(n):
    return DAY + datetime.timedelta(minutes=n)


def late_events(spark, rows, start=0):
    """Late messages (postcode, minute of the event, hour of arrival); the user of every third is missing."""
    made = []
    for i, (code, at, hour) in enumerate(rows, start):
        user = "null" if i % 3 == 2 else i
        text = f'{{"userId":{user},"postcode":"{code}","webpage":"w","timestamp":{int(minute(at).timestamp()) * 1000 + 5}}}'
        made.append((0, i, minute(60 * hour), bytearray(text.encode())))
    return spark.createDataFrame(made, TOPIC_SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    layout = backfill.BackfillLayout(str(tmp_path / "out"))
    stored = [("A", minute(0), 1), ("A", minute(1), 5), ("B", minute(1440), 9), ("C", minute(2), 4)]
    backfill.ensure_count_table(spark, layout, spark.createDataFrame(stored, COUNT_SCHEMA))
    log = spark.createDataFrame([("A", minute(1), minute(60 * 30), True, 4), ("C", minute(2), minute(60 * 50), False, 5)], backfill.LOG_SCHEMA)
    backfill.start_log(spark, layout, log)
    views = [(1, code, "w", minute(at), minute(at).date()) for code, at in [("A", 0), ("A", 0), ("A", 1), ("B", 1440), ("C", 2), ("D", 3)]]
    return layout, spark.createDataFrame(views, PAGE_VIEW_SCHEMA)


LATE = [("A", 0, 26), ("A", 0, 27), ("A", 1, 29), ("C", 2, 40), ("D", 3, 40), ("E", 4, 41)]


def state(spark, layout):
    rows = backfill.read_counts(spark, layout).collect()
    return sorted((r.postCode, (r.timestamp - DAY.replace(tzinfo=None)).total_seconds() // 60, r["count"]) for r in rows)


REPAIRED = [("A", 0, 2), ("A", 1, 5), ("B", 1440, 9), ("C", 2, 1), ("D", 3, 1)]


def test_a_run_repairs_only_what_is_due_and_only_once(spark, table):
    layout, views = table
    found = backfill.run_backfill(spark, late_events(spark, LATE), views, layout)
    assert sorted((r.postCode, r.late_events, r["count"]) for r in found.collect()) == [("A", 2, 2), ("C", 1, 1), ("D", 1, 1), ("E", 1, 0)]
    assert state(spark, layout) == REPAIRED
    log = backfill.read_log(spark, layout).filter("run_id = 6")
    assert log.count() == 4 and log.filter("not committed").count() == 0
    assert backfill.run_backfill(spark, late_events(spark, LATE), views, layout).count() == 0
    assert state(spark, layout) == REPAIRED and backfill.read_log(spark, layout).agg(F.max("run_id")).first()[0] == 6
    # An event that arrives after the recount makes its window due again.
    ahead = late_events(spark, [*LATE, ("A", 1, 24 * 20_000)])
    assert [(r.postCode, r["count"]) for r in backfill.run_backfill(spark, ahead, views, layout).collect()] == [("A", 1)]
    assert backfill.run_backfill(spark, ahead, views, layout).count() == 0


@pytest.mark.parametrize("writes", [0, 1])
def test_a_broken_run_repairs_nothing_and_is_finished_later(spark, table, monkeypatch, writes):
    layout, views = table
    before = state(spark, layout)
    write, done = backfill.upsert_count_table, []

    def stopping(*args):
        if writes:
            write(*args)
        done.append(args)
        raise InterruptedError

    monkeypatch.setattr(backfill, "upsert_count_table", stopping)
    with pytest.raises(InterruptedError):
        backfill.run_backfill(spark, late_events(spark, LATE), views, layout)
    assert backfill.read_log(spark, layout).filter("run_id = 6 and committed").count() == 0
    assert writes or state(spark, layout) == before
    monkeypatch.setattr(backfill, "upsert_count_table", write)
    assert backfill.run_backfill(spark, late_events(spark, LATE), views, layout).count() == 0
    assert state(spark, layout) == REPAIRED


def test_backlog(spark, tmp_path):
    late_events(spark, LATE).write.parquet(f"{tmp_path}/late_event_topic.parquet")
    log = [("A", minute(0), minute(60 * 26), True, 1), ("D", minute(3), minute(60 * 99), False, 2)]
    spark.createDataFrame(log, backfill.LOG_SCHEMA).write.parquet(f"{tmp_path}/backfill_log.parquet")
    found = {r.arrival_hour.day * 24 + r.arrival_hour.hour - 30 * 24: (r.late_events, r.windows) for r in backfill.late_event_backlog(spark, str(tmp_path)).collect()}
    assert found == {27: (1, 1), 29: (1, 1), 40: (2, 2), 41: (1, 1)}
