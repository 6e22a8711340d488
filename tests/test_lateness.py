"""Lateness classification, firing and emissions on the boundary trace."""

import pytest
from pyspark.sql import functions as F

from boundary import BASE_MS, EMISSIONS, FINAL, TOPIC_DDL, TRACE, UNFIRED, topic_rows, window_ts
from clicktally.operators.lateness import (classify, countable_events, firing_records, largest_event_ms,
                                           window_status_counts)
from clicktally.plans.lateness import emission_log, fired_counts


@pytest.fixture(scope="module")
def topic(spark):
    rows = topic_rows()
    return spark.createDataFrame(rows + rows[:3], TOPIC_DDL)


@pytest.fixture(scope="module")
def classified(topic):
    return classify(countable_events(topic), blocks=3)


def test_statuses(classified):
    got = {r["kafka_offset"]: r["status"] for r in classified.collect()}
    assert got == {seq: status for seq, _, _, status in TRACE}


def test_watermark_never_decreases(classified):
    rows = sorted(classified.collect(), key=lambda r: r["kafka_offset"])
    seen = [r["max_seen_ms"] for r in rows]
    assert seen == sorted(seen)
    assert rows[0]["prev_max_ms"] is None


def test_emissions(classified):
    w = window_status_counts(classified, largest_event_ms(classified))
    log = emission_log(classified, w, blocks=3).collect()
    got = sorted((r["postCode"], r["timestamp"], r["count"], r["emitted_by_offset"], r["revision"]) for r in log)
    assert got == sorted((pc, window_ts(off), n, seq, rev) for pc, off, n, seq, rev in EMISSIONS)


def test_fired_table_and_flush(classified):
    w = window_status_counts(classified, largest_event_ms(classified))
    fired = sorted((r["postCode"], r["timestamp"], r["count"]) for r in fired_counts(w).collect())
    assert fired == sorted((pc, window_ts(off), n) for pc, off, n in FINAL)
    unfired = [(r["postcode"], r["window_start"], r["accepted"]) for r in w.filter(~F.col("fired")).collect()]
    assert unfired == [(pc, window_ts(off), n) for pc, off, n in UNFIRED]


def test_firing_records(classified):
    windows = classified.select("ws_ms").distinct()
    got = {r["ws_ms"]: r["fired_offset"] for r in firing_records(classified, windows, blocks=3).collect()}
    assert got == {BASE_MS: 6, BASE_MS + 60_000: 9}


def test_seeded_batches_equal_one_batch(spark):
    """Judging the trace in four batches, each seeded by the last, gives the same statuses."""
    seed, got = None, {}
    for part in ({1, 2, 3, 4, 5, 6}, {7, 8, 9, 10}, {11}, {12, 13, 14}):
        ev = countable_events(spark.createDataFrame(topic_rows(part), TOPIC_DDL))
        c = classify(ev, seed_ms=seed, blocks=2)
        got.update({r["kafka_offset"]: r["status"] for r in c.collect()})
        seed = max(x for x in (seed, largest_event_ms(c)) if x is not None)
    assert got == {seq: status for seq, _, _, status in TRACE}


def test_counts_leave_the_page_text_behind(spark, data_dir):
    from clicktally.plans.lateness import classified_topic
    assert not {"userId", "webpage"} & set(classified_topic(spark, f"{data_dir}/sf0.001").columns)
