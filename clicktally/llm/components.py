"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.batches import keep


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has the long columns ``a`` and ``b``.  Each round links every
    node's larger neighbours, then its smaller ones, to the smallest node known
    around it (the large-star and small-star steps), until nothing changes;
    the rounds grow with the logarithm of the graph's size.  Returns the
    columns ``node`` and ``root``; a root itself has no row.
    """
    stars = keep(_down(links).distinct())
    state = _fingerprint(stars)
    while state[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = _down(larger).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = keep(_down(smaller.unionByName(lowest.select("a", F.col("low").alias("b")))).distinct())
        before, state = state, _fingerprint(stars)
        if state == before:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _down(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node, without loops."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and a sum over them that tells two sets of links apart."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
