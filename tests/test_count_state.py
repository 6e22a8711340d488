"""The count job's state: it expires, and another run can take over with it."""

import os

import pytest
from pyspark.sql import functions as F

from boundary import  window_ts
from clicktally.streaming import count_job as cj
from clicktally.streaming.tables import create_table_if_missing, read_named_table

LOG_DDL = "job string, batch_id long, kafka_partition int, start_offset long, end_offset long, max_event_ms long, committed boolean"


def counts(spark, layout):
    return sorted((r["postCode"], r["timestamp"], r["count"]) for r in cj.read_counts(spark, layout).collect())


def minutes(spark, start, rows):
    """Two views in each of some minutes, arriving in order."""
    values = [(0, 2 * i + k, i * 60 + k, f'{{"userId":1,"postcode":"A","webpage":"w","timestamp":{i * 60_000 + k}}}')
              for i in range(start, start + rows) for k in range(2)]
    return (spark.createDataFrame(values, "kafka_partition int, kafka_offset long, s long, value string")
            .select("kafka_partition", "kafka_offset", F.timestamp_seconds("s").alias("ingest_ts"), F.col("value").cast("binary").alias("value")))


def test_state_stays_bounded_over_many_batches(spark, tmp_path, monkeypatch):
    """Batches of 12 hours: the state holds a day of windows, and a batch reads no older files."""
    monkeypatch.setattr(cj, "SNAPSHOT_EVERY", 2)
    layout = cj.CountLayout(str(tmp_path / "out"))
    cj.ensure_count_table(spark, layout)
    sizes = []
    for i in range(9):
        cj.count_batch(minutes(spark, i * 720, 720), i, layout, blocks=2)
        state = cj.live_windows(spark, layout, i)
        sizes.append((state.count(), len(state.inputFiles()), sum(len(f) for _, _, f in os.walk(layout.state))))
    assert max(sizes[3:6])[0] == max(sizes[6:])[0] <= 1442 + 3 * 720
    assert max(s[1] for s in sizes[3:6]) >= max(s[1] for s in sizes[6:])
    assert max(s[2] for s in sizes[3:6]) >= max(s[2] for s in sizes[6:])
    assert cj.read_counts(spark, layout).filter("count = 2").count() == 9 * 720 - 2  # the newest windows haven't fired


def test_a_broken_copy_of_the_first_counts_is_made_again(spark, tmp_path, monkeypatch):
    layout = cj.CountLayout(str(tmp_path / "out"))
    initial = spark.createDataFrame([("A", window_ts(0), 7)], "postCode string, timestamp timestamp, count long")
    monkeypatch.setattr(cj.uuid, "uuid4", lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        cj.ensure_count_table(spark, layout, initial)
    monkeypatch.undo()
    for part in os.listdir(layout.counts):  # as if nothing but the folder had been made
        os.rename(os.path.join(layout.counts, part), str(tmp_path / f"lost-{part}"))
    cj.ensure_count_table(spark, layout, initial)
    cj.ensure_count_table(spark, layout, initial.withColumn("count", F.lit(9).cast("long")))
    assert counts(spark, layout) == [("A", window_ts(0), 7)]


def test_two_layouts_of_one_session_have_tables_of_their_own(spark, tmp_path):
    names = []
    for part in ("one", "two", "one"):
        layout = cj.CountLayout(str(tmp_path / part))
        names.append(cj.ensure_count_table(spark, layout, spark.createDataFrame([(part, window_ts(0), 1)], cj.COUNT_SCHEMA)))
        assert [r["postCode"] for r in read_named_table(spark, names[-1]).collect()] == [part]
    assert names[0] == names[2] != names[1]
    assert create_table_if_missing(spark, "postcode_view_count", cj.PUBLIC_SCHEMA, ["timestamp_day"], str(tmp_path / "two/postcode_view_count")) == names[1]
