"""Event-time lateness of countable page views, in arrival order.

For an event at time ``t`` (ms) let ``M`` be the largest event time among
*earlier arrivals* (arrival order is ``ingest_ts``, then partition, then
offset).  With window start ``s = t - pmod(t, 60000)`` and end ``s + 60000``:

* ``too_late`` if ``M >= end + 20000 + 86400000`` -- not counted, routed away;
* ``late``     if ``M >= end + 20000`` -- counted, the new total emitted at once;
* ``on_time``  otherwise, or if there is no ``M``.

A window *fires* (first emits) when the running maximum of event time first
reaches ``start + 80000``, i.e. when the watermark ``M - 20001`` passes its
last millisecond.  The running maximum is computed with ``ordered_scan``,
so no step puts all rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions.records import parse_messages
from clicktally.functions.time import millis_to_ts, window_start_ms
from clicktally.operators.ordered_scan import ordered_scan
from clicktally.settings import ALLOWED_LATENESS_MS, DISORDER_MS, WINDOW_MS

POSITION = ["kafka_partition", "kafka_offset"]
ARRIVAL = ["_arrival_us", *POSITION]
EVENT_COLUMNS = ["kafka_partition", "kafka_offset", "ingest_ts", "userId", "postcode", "webpage", "ts_ms"]
# What the lateness of an event and the counts depend on.
COUNTED_COLUMNS = [c for c in EVENT_COLUMNS if c not in ("userId", "webpage")]


def countable_events(topic: DataFrame) -> DataFrame:
    """Countable topic records (copies of one record may remain)."""
    return parse_messages(topic).filter("countable").select(*EVENT_COLUMNS)


def classify(events: DataFrame, *, seed_ms: int | None = None, blocks: int = 200,
             window_ms: int = WINDOW_MS, disorder_ms: int = DISORDER_MS,
             lateness_ms: int = ALLOWED_LATENESS_MS, cached: bool = False) -> DataFrame:
    """Judge each distinct countable record against the watermark of earlier arrivals.

    ``events`` has the columns of ``countable_events``; without ``userId`` and
    ``webpage`` these are not in the result either, and the sort by arrival
    moves less data.  Copies of a record (equal position) are removed here.  ``seed_ms`` is the largest event time
    seen before these records, e.g. by an earlier run.  ``cached`` says that the events come from persisted rows.  Adds ``ws_ms``,
    ``window_start``, ``prev_max_ms`` (``M``), ``max_seen_ms`` (the running
    maximum including the record) and ``status``.
    """
    fields = [c for c in EVENT_COLUMNS if c in events.columns and c not in (*POSITION, "ingest_ts")]
    ev = events.select(*POSITION, *fields,
                       F.unix_micros("ingest_ts").alias("_arrival_us"))
    scanned = ordered_scan(ev, ARRIVAL, "ts_ms", "max", inclusive="max_seen_ms",
                           exclusive="prev_max_ms", blocks=blocks, drop_repeats=True, cached=cached)
    if seed_ms is not None:
        seed = F.lit(int(seed_ms)).cast("bigint")
        scanned = (scanned.withColumn("prev_max_ms", F.greatest("prev_max_ms", seed))
                          .withColumn("max_seen_ms", F.greatest("max_seen_ms", seed)))
    ws = window_start_ms("ts_ms", window_ms)
    m = F.col("prev_max_ms")
    # A threshold beyond the 64-bit range is null: no event time can reach it.
    status = (F.when(m >= F.try_add("ws_ms", F.lit(window_ms + disorder_ms + lateness_ms)), "too_late")
               .when(m >= F.try_add("ws_ms", F.lit(window_ms + disorder_ms)), "late")
               .otherwise("on_time"))
    return (scanned.withColumn("ws_ms", ws)
                   .withColumn("status", status)
                   .select(*POSITION, F.timestamp_micros("_arrival_us").alias("ingest_ts"), *fields, "ws_ms",
                           millis_to_ts("ws_ms").alias("window_start"),
                           "prev_max_ms", "max_seen_ms", "status", "_arrival_us"))


def largest_event_ms(events: DataFrame) -> int | None:
    """Largest event time over the records (one number, computed on the cluster)."""
    return events.agg(F.max("ts_ms")).first()[0]


def window_status_counts(classified: DataFrame, max_event_ms: int | None,
                         window_ms: int = WINDOW_MS, disorder_ms: int = DISORDER_MS) -> DataFrame:
    """Per (postcode, window): records by status and whether the window fired.

    A window has fired once the largest event time of the input reaches
    ``start + window + disorder``.
    """
    fired_before = (F.lit(max_event_ms) >= F.try_add("ws_ms", F.lit(window_ms + disorder_ms))
                    if max_event_ms is not None else F.lit(False))
    return (classified.groupBy("postcode", "ws_ms")
            .agg(F.count("*").alias("all_views"),
                 F.count(F.when(F.col("status") == "on_time", 1)).alias("on_time"),
                 F.count(F.when(F.col("status") == "late", 1)).alias("late"),
                 F.count(F.when(F.col("status") == "too_late", 1)).alias("too_late"))
            .withColumn("accepted", F.col("on_time") + F.col("late"))
            .withColumn("fired", F.coalesce(fired_before, F.lit(False)))
            .withColumn("window_start", millis_to_ts("ws_ms")))


def firing_records(classified: DataFrame, windows: DataFrame, blocks: int = 200,
                   window_ms: int = WINDOW_MS, disorder_ms: int = DISORDER_MS) -> DataFrame:
    """For each window start ``ws_ms`` in ``windows``, the record whose arrival fired it.

    Window ``k`` (start ``k * window``) fires at threshold
    ``k * window + window + disorder``.  Only records that raise the running
    maximum can fire windows: such a record moves the maximum from ``M`` to
    ``X`` and fires every ``k`` with ``k_lo < k <= k_hi``, where
    ``k_lo = floor((M - window - disorder) / window)`` and ``k_hi`` likewise
    of ``X``.  These ranges are disjoint, so the firing record of ``k`` is
    the one with the smallest ``k_hi >= k``: found with a running minimum over
    the union of both sets in descending ``k`` order.  Returns ``ws_ms`` and
    the firing record's ``fired_partition``, ``fired_offset``, ``fired_at``.
    Windows that never fired are absent.
    """
    lag = window_ms + disorder_ms
    highs = classified.filter(
        (F.col("ts_ms") == F.col("max_seen_ms"))
        & (F.col("prev_max_ms").isNull() | (F.col("ts_ms") > F.col("prev_max_ms"))))
    def last_fired(ms: str) -> Column:
        start = window_start_ms(F.try_subtract(ms, F.lit(lag)), window_ms)
        return F.round(start / F.lit(window_ms)).cast("bigint")

    k_hi, k_lo = last_fired("max_seen_ms"), last_fired("prev_max_ms")
    firing = (highs.select("kafka_partition", "kafka_offset", "ingest_ts",
                           k_hi.alias("k_hi"), k_lo.alias("k_lo"))
              .filter(F.col("k_hi").isNotNull() & (F.col("k_lo").isNull() | (F.col("k_hi") > F.col("k_lo")))))
    wanted = windows.select(F.round(F.col("ws_ms") / F.lit(window_ms)).cast("bigint").alias("k")).distinct()
    union = (firing.select(F.col("k_hi").alias("key"), F.lit(1).alias("kind"), (-F.col("k_hi")).alias("neg"))
             .unionByName(wanted.select(F.col("k").alias("key"), F.lit(0).alias("kind"),
                                        F.lit(None).cast("bigint").alias("neg"))))
    scanned = ordered_scan(union, ["key", "kind"], "neg", "max", inclusive="best",
                           descending=True, blocks=blocks)
    fire_k = (scanned.filter(F.col("kind") == 0).filter(F.col("best").isNotNull())
              .select(F.col("key").alias("k"), (-F.col("best")).alias("k_hi")))
    return (fire_k.join(firing, "k_hi")
            .select((F.col("k") * F.lit(window_ms)).alias("ws_ms"),
                    F.col("kafka_partition").alias("fired_partition"),
                    F.col("kafka_offset").alias("fired_offset"),
                    F.col("ingest_ts").alias("fired_at")))


def late_ranks(classified: DataFrame, blocks: int = 200) -> DataFrame:
    """Late records with their 1-based arrival rank among their window's late records.

    A per-key ordered scan, so one busy window is still spread over tasks.
    """
    late = classified.filter(F.col("status") == "late").withColumn("_one", F.lit(1).cast("bigint"))
    return (ordered_scan(late, ARRIVAL, "_one", "sum", keys=["postcode", "ws_ms"], inclusive="late_rank",
                         blocks=blocks)
            .drop("_one"))
