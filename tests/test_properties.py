"""Properties of the lateness model against a brute-force replay in plain Python."""

import datetime
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clicktally.operators.lateness import classify, countable_events, largest_event_ms, window_status_counts

BASE = 1_704_240_000_000
DDL = "kafka_partition int, kafka_offset bigint, ingest_ts timestamp, value binary"


def brute_force(events):
    """events: (arrival, partition, offset, postcode, t) -> status per (partition, offset)."""
    out, m = {}, None
    for arrival, part, off, pc, t in sorted(events):
        end = t - t % 60_000 + 60_000
        if m is not None and m >= end + 20_000 + 86_400_000:
            status = "too_late"
        elif m is not None and m >= end + 20_000:
            status = "late"
        else:
            status = "on_time"
        out[(part, off)] = (pc, t, status)
        m = t if m is None else max(m, t)
    return out


# Made-up page views: event times drift around arrival with occasional big jumps back or ahead.
trace = st.lists(
    st.tuples(st.integers(0, 2), st.sampled_from(["A", "B", "C"]),
              st.sampled_from([0, 5_000, 30_000, 90_000, 86_400_000, 172_800_000, -120_000]),
              st.integers(0, 59_999), st.booleans()),
    min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                  HealthCheck.function_scoped_fixture])
@given(trace)
def test_classification_matches_brute_force(spark, rows):
    events, topic = [], []
    for i, (part, pc, back, jitter, copy) in enumerate(rows):
        arrival = BASE + 200_000_000 + i * 1_000
        t = arrival - back - jitter
        events.append((arrival, part, i, pc, t))
        msg = bytearray(json.dumps({"userId": 1, "postcode": pc, "webpage": "w", "timestamp": t}).encode())
        ts = datetime.datetime.fromtimestamp(arrival / 1000, datetime.timezone.utc).replace(tzinfo=None)
        topic.extend([(part, i, ts, msg)] * (2 if copy else 1))
    c = classify(countable_events(spark.createDataFrame(topic, DDL)), blocks=3)
    got = {(r["kafka_partition"], r["kafka_offset"]): (r["postcode"], r["ts_ms"], r["status"]) for r in c.collect()}
    want = brute_force(events)
    assert got == want
    w = window_status_counts(c, largest_event_ms(c)).collect()
    accepted = sum(r["accepted"] for r in w)
    too_late = sum(r["too_late"] for r in w)
    assert accepted + too_late == len(events)
    mx = max(t for *_, t in events)
    for r in w:
        assert r["fired"] == (mx >= r["ws_ms"] + 80_000)
