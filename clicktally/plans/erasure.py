"""Erase all page views of users who asked for it, from the typed table and from the raw archive.

Both stores are Parquet tables partitioned by day.  Only days that hold something to erase are rewritten: what stays of them
is first written aside, so that a run which was stopped can be made again, and then takes their place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.plans.archive import BUCKET, with_bucket
from clicktally.streaming.tables import finished_write, folder, overwrite_partitions, remove_folder

# A user id in a message or a piece of one: its name in quotes, a colon and a run of digits, which may be quoted too.
NAMED_USER = r"""["'](?:userId|user_id)["']\s*:\s*["']?([0-9]+)"""
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # the folder of rows without a day


def mark_views(views: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``erased``, whether a view is by one of ``users``, and ``counted``."""
    found = users.select("userId").dropna().distinct().withColumn("erased", F.lit(True))
    return views.join(found, "userId", "left").withColumns({"erased": F.coalesce("erased", F.lit(False)), "counted": F.lit(True)})


def mark_lines(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``erased``, whether a line names one of ``users``, and ``counted``; take erased lines off the file size.

    Broken messages count too.  Unfinished files are neither changed nor counted.
    """
    counted = ~F.regexp_extract("path", r"([^/]*)$", 1).startswith(".")
    ids = F.explode(F.array_distinct(F.regexp_extract_all("line", F.lit(NAMED_USER), 1))).alias("id")
    size = (F.octet_length("line") + 1).alias("size")
    named = (lines.where(counted).select("path", "line_no", size, ids)
             .join(users.select(F.col("userId").cast("string").alias("id")), "id", "left_semi").drop("id").distinct())
    less = named.groupBy("path").agg(F.sum("size").alias("less"))
    return (lines.join(named.select("path", "line_no", F.lit(True).alias("erased")), ["path", "line_no"], "left").join(less, "path", "left")
            .withColumns({"erased": F.coalesce("erased", F.lit(False)), "counted": F.coalesce(counted, F.lit(False)),
                          "file_size": F.col("file_size") - F.coalesce("less", F.lit(0))}).drop("less"))


def erase_rows(spark: SparkSession, path: str, days: list[str], mark: Callable[[DataFrame], DataFrame], work: str) -> DataFrame:
    """Remove the rows that ``mark`` calls ``erased`` from a table partitioned by ``days``.

    ``work`` is a folder for this run alone; a run that was stopped goes on from what it finds there.  Returns the rows
    ``erased`` and ``kept`` of each day, among those that are ``counted``, and how many are ``left`` in all.
    """
    table = spark.read.parquet(path)
    marked = mark(table)
    report = finished_write(spark, folder(work, "report"))
    if report is None:
        report = folder(work, f"report/{uuid.uuid4().hex}")
        marked.groupBy(*days).agg(F.count_if("erased").alias("erased"), F.count_if(F.col("counted") & ~F.col("erased")).alias("kept"),
                                  F.count_if(~F.col("erased")).alias("left")).write.parquet(report)
    counts = spark.read.parquet(report)
    touched = counts.where("erased > 0").select(*(F.col(c).alias(f"_{c}") for c in days), "left")
    if touched.isEmpty():
        return counts
    rest, own = finished_write(spark, folder(work, "rest")), None
    if rest is None:
        rest = own = folder(work, f"rest/{uuid.uuid4().hex}")
        same_day = F.lit(True)
        for c in days:
            same_day &= F.col(c).eqNullSafe(F.col(f"_{c}"))
        marked.where("not erased").join(touched, same_day, "left_semi").select(table.columns).write.partitionBy(*days).parquet(rest)
    overwrite_partitions(spark.read.schema(table.schema).parquet(rest).select(table.columns), path, days)
    # Days of which nothing is left have no rows that could take their place.
    nothing = spark.createDataFrame([], table.drop(*days).schema)
    for day in touched.where("left = 0").collect():
        values = (f"{c}={NO_VALUE if day[f'_{c}'] is None else day[f'_{c}']}" for c in days)
        nothing.write.mode("overwrite").parquet(folder(path, "/".join(values)))
    if own:
        remove_folder(spark, own)
    return counts


def store_archive(lines: DataFrame, path: str) -> None:
    """Write archive lines as a table partitioned by the day in their path."""
    with_bucket(lines).drop("file_name", "finished").write.partitionBy(*BUCKET).parquet(path)


def erase_users(spark: SparkSession, users: DataFrame, page_view: str, archive: str, work: str) -> DataFrame:
    """Erase everything about ``users`` (column ``userId``) from the two stores; returns what was removed per store and day."""

    def of(store: str, counts: DataFrame, day: Column) -> DataFrame:
        return counts.where("erased + kept > 0").select(F.lit(store).alias("store"), day.alias("day"), "erased", "kept")

    views = erase_rows(spark, page_view, ["timestamp_day"], lambda rows: mark_views(rows, users), folder(work, "page_view"))
    lines = erase_rows(spark, archive, BUCKET, lambda rows: mark_lines(rows, users), folder(work, "archive"))
    return of("page_view", views, F.col("timestamp_day")).unionByName(of("archive", lines, F.make_date(*BUCKET)))
