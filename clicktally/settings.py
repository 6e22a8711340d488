"""Defaults of the counting model and helpers for session settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Event-time model of the counting job: 60 s tumbling windows aligned to the
# epoch, 20 s of tolerated disorder, and one extra day of allowed lateness.
WINDOW_MS = 60_000
DISORDER_MS = 20_000
ALLOWED_LATENESS_MS = 86_400_000

# The four fields of a page-view message, in the order they are written.
EVENT_FIELDS = ("userId", "postcode", "webpage", "timestamp")

# A raw archive file below this many bytes is small enough to compact.
SMALL_FILE_BYTES = 1024


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, as set on the session.

    Only a local session without one gets a fresh local folder.
    """
    base = spark.sparkContext.getCheckpointDir()
    if base:
        return base
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
        conf = tempfile.mkdtemp(prefix="clicktally-")
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext.getCheckpointDir() or conf


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique folder for intermediate tables of one run.

    The folder lies under the shared checkpoint folder of the cluster
    (``spark.checkpoint.dir``).  Only a local session without that setting
    gets a fresh local folder, which is then also set as its checkpoint dir.
    """
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), f"{purpose}-{uuid.uuid4().hex[:12]}")


def scan_blocks(spark: SparkSession) -> int:
    """Number of range blocks for ordered scans: the session's shuffle width."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
