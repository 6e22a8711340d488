"""The streaming jobs: stream equals batch, retries and restarts change nothing."""

import os

import pytest

from boundary import FINAL, TOPIC_DDL, topic_rows, window_ts
from clicktally.streaming import count_job as cj

SPLITS = ({1, 2, 3, 4, 5, 6}, {7, 8, 9, 10}, {11}, {12, 13, 14})


def write_topic_folder(spark, folder, splits):
    """One Parquet file per split, with modification times in split order."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(splits):
        tmp = os.path.join(folder + "-tmp", str(i))
        spark.createDataFrame(topic_rows(part), TOPIC_DDL).coalesce(1).write.parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
        target = os.path.join(folder, f"part-{i:05d}.parquet")
        os.link(os.path.join(tmp, name), target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))


def test_count_batch_retry_is_idempotent(spark, tmp_path):
    layout = cj.CountLayout(str(tmp_path / "out"))
    cj.ensure_count_table(spark, layout)
    batches = [spark.createDataFrame(topic_rows(p), TOPIC_DDL) for p in SPLITS]
    for i, b in enumerate(batches):
        cj.count_batch(b, i, layout, blocks=2)
        if i == 1:
            cj.count_batch(b, i, layout, blocks=2)
    got = sorted((r["postCode"], r["timestamp"], r["count"]) for r in cj.read_counts(spark, layout).collect())
    assert got == sorted((pc, window_ts(off), n) for pc, off, n in FINAL)


def test_count_batch_survives_a_stop_in_any_write(spark, tmp_path, monkeypatch):
    """A stop can come after old partitions are gone and before the new ones are in place."""
    layout = cj.CountLayout(str(tmp_path / "out"))
    cj.ensure_count_table(spark, layout)
    write = cj.overwrite_partitions
    stop_at = None

    def stopping_write(df, path, partition_cols, fmt="parquet"):
        if path != stop_at:
            return write(df, path, partition_cols, fmt)
        if partition_cols == ["timestamp_day"] and os.path.exists(path):
            os.rename(path, f"{path}-lost-{len(os.listdir(layout.root))}")
        raise InterruptedError(path)

    monkeypatch.setattr(cj, "overwrite_partitions", stopping_write)
    for i, part in enumerate(SPLITS):
        batch = spark.createDataFrame(topic_rows(part), TOPIC_DDL)
        if i == 1:
            for stop_at in (layout.quarantine, layout.late, layout.increments, layout.progress, layout.counts):
                with pytest.raises(InterruptedError):
                    cj.count_batch(batch, i, layout, blocks=2)
        stop_at = None
        cj.count_batch(batch, i, layout, blocks=2)
    got = sorted((r["postCode"], r["timestamp"], r["count"]) for r in cj.read_counts(spark, layout).collect())
    assert got == sorted((pc, window_ts(off), n) for pc, off, n in FINAL)


def test_empty_batches_and_inputs(spark, tmp_path):
    from clicktally.operators.lateness import classify, countable_events, largest_event_ms, window_status_counts
    empty = spark.createDataFrame([], TOPIC_DDL)
    c = classify(countable_events(empty), blocks=2)
    assert c.count() == 0 and largest_event_ms(c) is None
    assert window_status_counts(c, None).count() == 0
    layout = cj.CountLayout(str(tmp_path / "out"))
    cj.ensure_count_table(spark, layout)
    cj.count_batch(empty, 0, layout, blocks=2)
    cj.count_batch(spark.createDataFrame(topic_rows(SPLITS[0]), TOPIC_DDL), 1, layout, blocks=2)
    cj.count_batch(empty, 2, layout, blocks=2)
    assert [tuple(r) for r in cj.read_counts(spark, layout).collect()] == [("A", window_ts(0), 3)]
