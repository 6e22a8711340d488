"""Window counts from the stream engine's own watermark, for users who need no late routing.

Spark keeps one lateness threshold per query and silently drops rows behind
it.  Two simple forms follow:

* update mode with an ``86420 s`` watermark (20 s disorder plus one day):
  running counts, revised as late rows arrive, upserted into a table;
* append mode with a ``20 s`` watermark: one final count per window once the
  watermark passes its end, with no corrections.

Both remember the position of every record within the delay, to count it once.
That grows with the traffic, so it is kept on the workers' disks, not in their
memory, unless the session names a state store of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clicktally.functions.records import parse_messages
from clicktally.functions.time import millis_to_ts
from clicktally.operators.upsert import upsert
from clicktally.sources.tables import COUNT_SCHEMA
from clicktally.streaming.tables import read_or_empty

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the rows of the state would look up every position once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _event_stream(stream: DataFrame, delay: str) -> DataFrame:
    ev = (parse_messages(stream).filter("countable")
          .select("kafka_partition", "kafka_offset", "postcode", millis_to_ts("ts_ms").alias("event_ts")))
    return (ev.withWatermark("event_ts", delay)
            .dropDuplicates(["kafka_partition", "kafka_offset", "event_ts"]))


def windowed_counts(stream: DataFrame, delay: str) -> DataFrame:
    ev = _event_stream(stream, delay)
    return (ev.groupBy(F.col("postcode").alias("postCode"), F.window("event_ts", "60 seconds"))
            .count()
            .select("postCode", F.col("window.start").alias("timestamp"), F.col("count")))


def _run(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Drain what is available; a query takes over the session's settings when it starts."""
    settings = {} if spark.conf.get(STATE_STORE, None) else STATE_ON_DISK
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    q.awaitTermination()


def run_update_counts(stream: DataFrame, sink: str, checkpoint: str, delay: str = "86420 seconds") -> None:
    """Running counts in update mode, each batch upserted into the Parquet table at ``sink``.

    Each batch writes a new version folder, so a table is never overwritten
    while it is read; ``read_update_counts`` reads the newest.
    """
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = read_or_empty(spark, f"{sink}/v={batch_id - 1}", COUNT_SCHEMA) if batch_id > 0 \
            else spark.createDataFrame([], COUNT_SCHEMA)
        # The upsert reads the batch twice, and each reading would count it anew.
        batch.persist()
        try:
            upsert(current, batch).write.mode("overwrite").parquet(f"{sink}/v={batch_id}")
        finally:
            batch.unpersist()

    _run(spark, windowed_counts(stream, delay).writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def read_update_counts(spark: SparkSession, sink: str) -> DataFrame:
    versions = spark.read.parquet(sink).select(F.max("v")).first()[0] if _has(spark, sink) else None
    if versions is None:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return spark.read.parquet(f"{sink}/v={versions}")


def _has(spark, path):
    from clicktally.streaming.tables import exists
    return exists(spark, path)


def run_append_counts(stream: DataFrame, sink: str, checkpoint: str, delay: str = "20 seconds") -> None:
    """Final per-window counts in append mode, written by the file sink."""
    _run(stream.sparkSession, windowed_counts(stream, delay).writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint)
