"""Batch queries: each is a function of ``(spark, root)`` returning a DataFrame.

``root`` is a folder holding the tables as ``<name>.parquet``.
"""
