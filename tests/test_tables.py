"""Archive compaction laws, upsert idempotence and the other table jobs."""

import datetime

from pyspark.sql import functions as F
from clicktally.plans import history
from clicktally.plans.lateness import approx_lateness_quantiles
from clicktally.plans.topic import approx_distinct_users_per_postcode_day, distinct_users_per_postcode_day
from clicktally.sources.tables import PAGE_VIEW_SCHEMA, TOPIC_SCHEMA

TS = datetime.datetime(2025, 5, 24, 12, 0)


def _archive(spark):
    rows = []
    for day in (24, 25):
        for f in range(7):
            size = 1500 if f == 3 else 200 + 30 * f
            n = 1 + f % 3
            path = f"raw/year=2025/month=05/day={day}/raw-pageviews-{f}.jsonl"
            for i in range(n):
                rows.append((path, size, TS, i, "" if i == 1 else f"line-{day}-{f}-{i}"))
        rows.append((f"raw/year=2025/month=05/day={day}/.raw-pageviews-9.jsonl.inprogress.x", 50, TS, 0, "partial"))
    return spark.createDataFrame(rows, "path string, file_size bigint, modified_ts timestamp, line_no int, line string")


def test_approx_distinct_within_tolerance(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = distinct_users_per_postcode_day(spark, root)
    approx = approx_distinct_users_per_postcode_day(spark, root)
    j = exact.join(approx.withColumnRenamed("views", "views_approx"), ["event_day", "postcode"]).collect()
    assert len(j) == exact.count()
    errs = [abs(r["users_approx"] - r["users"]) / r["users"] for r in j]
    assert sum(errs) / len(errs) <= 0.02
    for r in j:
        assert r["views"] == r["views_approx"]
        if r["users"] < 50:
            assert abs(r["users_approx"] - r["users"]) <= 2
        else:
            assert abs(r["users_approx"] - r["users"]) / r["users"] <= 0.10


def test_lateness_quantiles_are_day_values(spark, data_dir):
    q = approx_lateness_quantiles(spark, f"{data_dir}/sf0.001").collect()
    assert q and all(r["records"] > 0 and r["p50_ms"] <= r["p90_ms"] <= r["p99_ms"] for r in q)


def test_lateness_quantile_ranks(spark, data_dir):
    """Each quantile is a lag of its day whose rank is within 1% of the exact rank ceil(q * records)."""
    import math
    from clicktally.operators.lateness import countable_events
    root = f"{data_dir}/sf0.01"
    ev = (countable_events(spark.read.parquet(f"{root}/pageview_topic.parquet"))
          .select("kafka_partition", "kafka_offset", "ingest_ts", "ts_ms").distinct()
          .select(F.to_date("ingest_ts").alias("d"), (F.unix_millis("ingest_ts") - F.col("ts_ms")).alias("lag")))
    lags = {}
    for r in ev.collect():
        lags.setdefault(r["d"], []).append(r["lag"])
    for r in approx_lateness_quantiles(spark, root).collect():
        day = sorted(lags[r["ingest_day"]])
        assert r["records"] == len(day)
        for q, v in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"]), (0.99, r["p99_ms"])):
            exact = math.ceil(q * len(day))
            lo, hi = day.index(v) + 1, len(day) - day[::-1].index(v)
            assert lo - 0.01 * len(day) <= exact <= hi + 0.01 * len(day)


def test_encode_and_republish_round_trip(spark, data_dir):
    from clicktally.functions.records import parse_messages
    from clicktally.plans.history import republish_history
    from clicktally.plans.topic import decode_events, encode_events
    root = f"{data_dir}/sf0.001"
    enc = encode_events(spark, root)
    back = parse_messages(enc.withColumn("value", F.col("value").cast("binary"))).select(
        "kafka_partition", "kafka_offset", "userId", "postcode", "webpage", "ts_ms")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, decode_events(spark, root).collect()))
    rep = republish_history(spark, root)
    dec = parse_messages(rep.select(F.col("value").cast("binary").alias("value"), F.col("userId").alias("u"),
                                    F.col("postcode").alias("p"), F.col("webpage").alias("w"), F.col("ts_ms").alias("t")))
    assert dec.filter(~F.col("valid")).count() == 0
    assert dec.filter((F.col("userId") != F.col("u")) | (F.col("postcode") != F.col("p"))
                      | (F.col("webpage") != F.col("w")) | (F.col("ts_ms") != F.col("t"))).count() == 0
    assert rep.count() == spark.read.parquet(f"{root}/page_view_history.parquet").count()


def test_replay_continues_the_stored_topic(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    last = {r[0]: r[1] for r in spark.read.parquet(f"{root}/pageview_topic.parquet").groupBy("kafka_partition").agg(F.max("kafka_offset")).collect()}
    sent = history.replay_to_topic(spark, root)
    for partition, low, high, n in sent.groupBy("kafka_partition").agg(F.min("kafka_offset"), F.max("kafka_offset"), F.count("*")).collect():
        assert (low, high) == (last[partition] + 1, last[partition] + n)
    assert sent.count() == spark.read.parquet(f"{root}/page_view_history.parquet").count()


def test_rebuilt_counts_replace_the_whole_table(spark, tmp_path):
    for day in (24, 25):
        views = [(1, "A", "w", datetime.datetime(2025, 5, day), datetime.date(2025, 5, day))]
        spark.createDataFrame(views, PAGE_VIEW_SCHEMA).write.parquet(f"{tmp_path}/{day}/page_view_history.parquet")
        found = history.rebuild_counts(spark, f"{tmp_path}/{day}", f"{tmp_path}/counts").collect()
        assert [tuple(r) for r in found] == [("A", datetime.datetime(2025, 5, day), 1)]


def test_recovered_records_leave_the_quarantine(spark, tmp_path):
    from clicktally.plans import topic
    from clicktally.streaming.tables import read_version
    texts = ['{"user_id":1,"postcode":"A","webpage":"w","timestamp":5}', '{"userId":2,"postcode":"A","webpage":"w","timestamp":5}', "broken"]
    spark.createDataFrame([(0, i, TS, t.encode()) for i, t in enumerate(texts)], TOPIC_SCHEMA).write.parquet(f"{tmp_path}/pageview_topic.parquet")
    out = f"{tmp_path}/out"
    found = topic.recover_aliased_events(spark, str(tmp_path), out)
    assert [r.kafka_offset for r in found.collect()] == [0]
    assert [r.kafka_offset for r in read_version(spark, f"{out}/quarantine").collect()] == [2]
    assert topic.recover_quarantined(spark, f"{out}/quarantine", f"{out}/page_view", 0).count() == 0
    assert [r.userId for r in spark.read.parquet(f"{out}/page_view").collect()] == [1]
