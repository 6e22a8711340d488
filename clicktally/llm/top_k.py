"""Exact top-k search by inner product, reading sorted lists without random access.

Every dimension of a block of vectors is a list sorted by value.  A query reads
its lists from the end that its own sign favours.  What has been read, with the
extremes of what has not, bounds every score from both sides; reading stops once
few vectors can still reach the top, and only their scores are resolved.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors and queries that one task compares at a time.
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 512


def top_of_block(vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and score of all that can be among each query's ``k`` best, ties included.

    Rows of both arrays are integer vectors; ``own`` marks the pairs (vector,
    query) that are left out.
    """
    count = len(vectors)
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if largest < 2 ** 53 else np.int64  # floating-point products are exact up to there
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    ordered = np.sort(vectors, axis=0)
    place = np.empty(vectors.shape, np.int64)
    np.put_along_axis(place, np.argsort(vectors, axis=0, kind="stable"), np.arange(count)[:, None], 0)
    above, below, others = np.maximum(queries, 0), np.minimum(queries, 0), ~own.T
    open_queries = np.arange(len(queries))
    found = []
    for depth in (count // 4, count // 2, count):
        if depth <= k and depth < count:
            continue
        if depth == count:
            most = queries[open_queries] @ vectors.T
            least = most.copy()
        else:
            from_top, from_bottom = place >= count - depth, place < depth
            up, down = above[open_queries], below[open_queries]
            most = up @ np.where(from_top, vectors, ordered[count - depth]).T
            most += down @ np.where(from_bottom, vectors, ordered[depth - 1]).T
            least = up @ np.where(from_top, vectors, ordered[0]).T
            least += down @ np.where(from_bottom, vectors, ordered[-1]).T
        allowed = others[open_queries]
        least[~allowed] = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
        least.partition(max(0, count - k), axis=1)
        can = (most >= least[:, [max(0, count - k)]]) & allowed
        ready = (can.sum(1) <= 8 * k) | (depth == count)
        query, vector = np.nonzero(can[ready])
        query = open_queries[ready][query]
        found.append((query, vector, np.einsum("ij,ij->i", vectors[vector], queries[query]).astype(np.int64)))
        open_queries = open_queries[~ready]
        if not len(open_queries):
            break
    return tuple(np.concatenate(x) for x in zip(*found))


def _compare(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    ids, sides = [], []
    for table in (vectors, queries):
        values, first = np.unique(table.column("vec_id").to_numpy(), return_index=True)  # repeated rows count once
        ids.append(values)
        rows = table.column("vector").take(pa.array(first)).to_pylist()
        width = max(map(len, rows), default=0)
        sides.append(np.array([r + [0] * (width - len(r)) for r in rows], np.int64).reshape(len(rows), width))
    width = max(s.shape[1] for s in sides)
    sides = [np.pad(s, ((0, 0), (0, width - s.shape[1]))) for s in sides]
    if not (len(ids[0]) and len(ids[1])):
        query = vector = score = np.zeros(0, np.int64)
    else:
        query, vector, score = top_of_block(*sides, ids[0][:, None] == ids[1][None], k)
    order = np.lexsort((ids[0][vector], -score, query)) if len(query) else query
    query, vector, score = query[order], vector[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    best = rank < k
    return pa.table({"query_id": ids[1][query[best]], "vec_id": ids[0][vector[best]], "score": score[best]})


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor holds null or non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, other than its own id.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long); shorter
    vectors count as filled up with zeros, and rows without an id take no part.
    Ties go to the smaller id.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``.
    """
    vectors, queries = (x.select("vec_id", "vector").where("vec_id is not null") for x in (vectors, queries))
    groups = [max(1, math.ceil(x.count() / size)) for x, size in ((vectors, BLOCK_VECTORS), (queries, BLOCK_QUERIES))]

    def dealt(rows: DataFrame, own: int, own_name: str, other: int, other_name: str) -> DataFrame:
        return rows.withColumn(own_name, F.pmod(F.xxhash64("vec_id"), F.lit(own))).withColumn(
            other_name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))))

    left = dealt(vectors, groups[0], "block", groups[1], "batch").groupBy("block", "batch")
    right = dealt(queries, groups[1], "batch", groups[0], "block").groupBy("block", "batch")
    best = left.cogroup(right).applyInArrow(lambda v, q: _compare(v, q, k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
