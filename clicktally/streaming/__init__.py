"""Structured Streaming jobs over the page-view topic.

* ``source``     -- the topic as a stream (Kafka, or a folder of Parquet log files)
* ``tables``     -- idempotent per-batch writes and the record-position log
* ``raw_ingest`` -- archive every message and append valid events to page_view
* ``count_job``  -- windowed counts with one day of corrections and late routing
* ``native``     -- the stream engine's own single-watermark window counts
"""
