"""Idempotent per-batch table writes for ``foreachBatch`` jobs.

Every output of micro-batch ``i`` lands in partitions that carry
``batch_id = i`` and is written with dynamic partition overwrite, so a batch
that is retried after a failure replaces what its first attempt wrote
instead of adding to it.  Tables are plain Parquet folders.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly under ``path``; none if it does not exist."""
    fs, p = _file_system(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the same run has written."""
    fs, p = _file_system(spark, path)
    fs.delete(p, True)


def finished_write(spark: SparkSession, path: str) -> str | None:
    """A folder directly under ``path`` that a Spark write has completed, if there is one."""
    found = (folder(path, name) for name in children(spark, path))
    return next((f for f in found if exists(spark, folder(f, "_SUCCESS"))), None)


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The highest number (below ``before``) that names a folder under ``path`` with a completed write in it."""
    versions = sorted((v for v in map(int, children(spark, path)) if before is None or v < before), reverse=True)
    return next((v for v in versions if finished_write(spark, folder(path, str(v)))), None)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Replace exactly the partitions present in ``df``; others stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def create_table_if_missing(spark: SparkSession, name: str, schema: T.StructType, partition_cols: list[str],
                            location: str) -> str:
    """Declare a Parquet table over ``location`` with a fixed schema and partitioning; returns its name.

    An existing table or folder is left as it is.  If the catalog already has ``name`` for another location, the
    table gets a name of its own, made from ``name`` and a digest of the location.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_cols)
    fs, path = _file_system(spark, location)
    target = fs.makeQualified(path).toUri().getPath()
    for candidate in (name, f"{name}_{hashlib.sha256(target.encode()).hexdigest()[:12]}"):
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{candidate}` ({cols}) USING parquet PARTITIONED BY ({parts}) LOCATION '{location}'")
        found = spark.sql(f"DESCRIBE TABLE EXTENDED `{candidate}`").filter("col_name = 'Location'").first()["data_type"]
        if _file_system(spark, found)[1].toUri().getPath() == target:
            return candidate
    raise ValueError(f"the catalog's table {candidate} lies in {found}, not in {location}")


def read_named_table(spark: SparkSession, name: str) -> DataFrame:
    """A table of the catalog with all partitions that jobs have written to its folder."""
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def write_version(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace a table as a whole: write it as a new version next to the earlier ones.

    Readers see the old version until the new one is complete.
    """
    version = max(map(int, children(df.sparkSession, path)), default=-1) + 1
    df.write.partitionBy(*partition_cols).parquet(folder(path, f"{version:06d}"))


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of a table that ``write_version`` has written."""
    versions = (folder(path, name) for name in reversed(children(spark, path)))
    return spark.read.parquet(next(v for v in versions if exists(spark, folder(v, "_SUCCESS"))))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table, or an empty one with ``schema`` if it does not exist yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, path: str, schema: T.StructType, batch_ids: Iterable[int]) -> DataFrame:
    """The partitions of some batches, found by name, so that older batches are not even listed."""
    found = [p for i in batch_ids if exists(spark, p := folder(path, f"batch_id={i}"))]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*found)


def run_concurrently(*writes) -> None:
    """Run independent writes of one micro-batch as concurrent Spark jobs.

    Each write alone rarely fills the cluster; submitting them together
    overlaps their scheduling and commit work.  Any failure is raised after
    all have finished, and the batch is then retried as a whole.
    """
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = [pool.submit(w) for w in writes]
    for f in futures:
        f.result()


def folder(root: str, name: str) -> str:
    return os.path.join(root.rstrip("/"), name)
