"""Page-view stream counting on Spark.

Decodes and validates JSON page-view messages from a topic log, keeps them
in a raw archive and a day-partitioned table, counts views per postcode in
event-time minute windows with one day of corrections, routes events that
come too late to a separate sink, and backfills the affected windows.

Subpackages:

* ``sources``   -- readers for the topic log, the typed tables and the archive
* ``functions`` -- column expressions: the record contract, time helpers, JSON encoding
* ``operators`` -- reusable DataFrame operators (ordered scans, lateness, upserts)
* ``plans``     -- the batch queries, one function of ``(spark, root)`` each
* ``streaming`` -- the Structured Streaming jobs (raw ingest, counting)
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
