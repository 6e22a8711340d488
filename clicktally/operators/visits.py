"""Visits: runs of a user's page views without a long pause."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.operators.block_scan import scan_blocks, with_following

# Scans run in Python workers, which need not have this package
# installed: ship this module's code with the task instead of by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A longer pause between two views of a user ends the visit.
PAUSE_US = 30 * 60 * 1_000_000


def _starts(user: np.ndarray, at: np.ndarray, before: tuple[int, int] | None, pause: int) -> np.ndarray:
    """Which rows open a visit, given the user and time of the row before them."""
    starts = np.ones(len(user), bool)
    starts[1:] = (user[1:] != user[:-1]) | (at[1:] - at[:-1] > pause)
    if before:
        starts[0] = before[0] != user[0] or at[0] - before[1] > pause
    return starts


def with_visits(views: DataFrame, blocks: int, pause_us: int = PAUSE_US) -> DataFrame:
    """Add to each view the start of its visit and the page that the visit goes on with.

    ``views`` has ``userId``, ``timestamp`` and ``webpage``.  A user's views are ordered by time, then page.  Returns
    ``userId``, ``webpage``, ``at_us`` and ``visit_us`` (microseconds since the epoch) and ``next_page``, null for a
    visit's last view.  Rows are scanned in sorted blocks, so one user may hold any share of them.
    """

    def columns(batch):
        return batch.column("userId").to_numpy(), batch.column("at_us").to_numpy()

    def summarise(batches):
        """The first row; the last row's user, time and start of visit; and whether that visit starts with the block."""
        first = before = start = None
        whole = True
        for batch in batches:
            user, at = columns(batch)
            starts = np.flatnonzero(_starts(user, at, before, pause_us))
            if first is None:
                first = (int(user[0]), int(at[0]), batch.column("webpage")[0].as_py())
                start, starts = int(at[0]), starts[1:]
            if len(starts):
                start, whole = int(at[starts[-1]]), False
            before = (int(user[-1]), int(at[-1]))
        return first, (*before, start), whole

    def combine(carry, summary):
        (user, at, _), last, whole = summary
        goes_on = carry and whole and carry[0] == user and at - carry[1] <= pause_us
        return (*last[:2], carry[2]) if goes_on else last

    def scan(carry, following, batches):
        before, start = (carry[:2], carry[2]) if carry else (None, 0)
        last = dict(zip(("userId", "at_us", "webpage"), following[0] if following else (0, 0, None)))
        for batch, after in with_following(batches, last):
            user, at = columns(batch)
            starts = _starts(user, at, before, pause_us)
            latest = np.maximum.accumulate(np.where(starts, np.arange(len(at)), -1))
            visit = np.where(latest >= 0, at[latest], start)
            ends = (after["userId"].to_numpy() != user) | (after["at_us"].to_numpy() - at > pause_us)
            before, start = (int(user[-1]), int(at[-1])), int(visit[-1])
            if not following:
                # The very last row has no next one, whatever stands in for it.
                ends[-1] |= after["webpage"][-1].as_py() is None
            page = pc.if_else(pa.array(ends), pa.scalar(None, pa.string()), after["webpage"])
            yield pa.RecordBatch.from_arrays([batch.column("userId"), batch.column("webpage"), batch.column("at_us"), pa.array(visit), page],
                                             ["userId", "webpage", "at_us", "visit_us", "next_page"])

    # The row number lets exact repeats of a view lie in several blocks.
    rows = views.select("userId", F.unix_micros("timestamp").alias("at_us"), "webpage", F.monotonically_increasing_id().alias("row"))
    return scan_blocks(rows, ["userId", "at_us", "webpage", "row"], blocks, summarise=summarise, combine=combine, scan=scan,
                       summary_columns=["userId", "at_us", "webpage"],
                       schema="userId int, webpage string, at_us long, visit_us long, next_page string")
