"""Table readers.

Every table is Parquet.  ``read_table(spark, root, name)`` reads
``<root>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The topic as a message log: one row per record read from the topic.
TOPIC_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# The typed, day-partitioned page_view table.
PAGE_VIEW_SCHEMA = T.StructType([
    T.StructField("userId", T.IntegerType()),
    T.StructField("postCode", T.StringType()),
    T.StructField("webpage", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_day", T.DateType()),
])

# The keyed count table, key (postCode, timestamp).
COUNT_SCHEMA = T.StructType([
    T.StructField("postCode", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("count", T.LongType()),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores.

    Decoding messages costs far more CPU than reading them, so a small input
    held in one or two Parquet row groups would leave most cores idle.  A
    large input already has many more splits than cores and is left as is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_topic(spark: SparkSession, root: str, name: str = "pageview_topic") -> DataFrame:
    """Read a topic-log table, spread over the cluster's cores for decoding."""
    return spread(read_table(spark, root, name))
