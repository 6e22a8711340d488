"""A small arrival-ordered trace that touches every lateness threshold to the millisecond."""

import datetime
import json

BASE_MS = 1_704_240_000_000

# (seq, postcode, offset of the event time from BASE_MS, expected status)
TRACE = [
    (1, "A", 0, "on_time"), (2, "A", 59_999, "on_time"), (3, "B", 60_000, "on_time"),
    (4, "B", 79_999, "on_time"), (5, "A", 30_000, "on_time"), (6, "B", 80_000, "on_time"),
    (7, "A", 10_000, "late"), (8, "C", 5_000, "late"), (9, "B", 86_479_999, "on_time"),
    (10, "A", 1, "late"), (11, "B", 86_480_000, "on_time"), (12, "A", 59_999, "too_late"),
    (13, "B", 60_000, "late"), (14, "B", 60_000, "late"),
]
# Emissions (postcode, window start offset, count, emitting seq, revision).
EMISSIONS = [("A", 0, 3, 6, 1), ("A", 0, 4, 7, 2), ("C", 0, 1, 8, 1), ("B", 60_000, 3, 9, 1),
             ("A", 0, 5, 10, 3), ("B", 60_000, 4, 13, 2), ("B", 60_000, 5, 14, 3)]
FINAL = [("A", 0, 5), ("C", 0, 1), ("B", 60_000, 5)]
UNFIRED = [("B", 86_460_000, 2)]


def topic_rows(seqs=None):
    """Topic-log rows of the trace: partition 0, offset = seq, one second apart."""
    out = []
    for seq, pc, off, _ in TRACE:
        if seqs is not None and seq not in seqs:
            continue
        msg = json.dumps({"userId": seq, "postcode": pc, "webpage": "w", "timestamp": BASE_MS + off})
        ts = datetime.datetime(2024, 1, 3, tzinfo=datetime.timezone.utc) + datetime.timedelta(seconds=seq)
        out.append((0, seq, ts, bytearray(msg.encode())))
    return out


def window_ts(off):
    return datetime.datetime.fromtimestamp((BASE_MS + off) / 1000, datetime.timezone.utc).replace(tzinfo=None)


TOPIC_DDL = "kafka_partition int, kafka_offset bigint, ingest_ts timestamp, value binary"
