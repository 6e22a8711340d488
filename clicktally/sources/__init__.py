"""Readers for the topic log, typed tables and the raw archive."""

from clicktally.sources.tables import read_table, TOPIC_SCHEMA

__all__ = ["read_table", "TOPIC_SCHEMA"]
