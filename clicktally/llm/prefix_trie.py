"""The trie of conversation openings: which turns conversations share, and how many tokens a shared cache saves.

A node stands for a distinct sequence of first turns.  An Euler tour enters and leaves every node once, so the nodes below
one lie between its two arcs, and prefix sums along the tour give totals of every subtree.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.llm.batches import keep, ranked
from clicktally.llm.list_ranking import rank_list
from clicktally.operators.block_scan import scan_blocks, with_following
from clicktally.settings import scan_blocks as block_count

_BASE = 0x9E3779B97F4A7C15  # odd, so its powers have inverses
_MASK = (1 << 64) - 1
_PREFIX = "conv_id long, depth long, a long, b long, parent_a long, parent_b long, words long, ends boolean"


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _extend(state: tuple[int, int, int], opens: np.ndarray, turns: np.ndarray) -> tuple[tuple, np.ndarray, np.ndarray]:
    """Depth and digests of the openings that end at each row, from the state before the first one.

    ``opens`` marks the row at which a conversation begins, before its first turn.  A digest is the sum of the turns'
    hashes, each times a power for its depth, so stretches of a conversation can be digested on their own.
    """
    n = len(opens)
    power, inverse = _powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1)
    begin = np.maximum.accumulate(np.where(opens, np.arange(n), -1))
    depth = np.where(begin >= 0, np.arange(n) - begin, np.arange(n) + 1 + state[0])
    scale = np.where(begin >= 0, inverse[begin], np.uint64(pow(_BASE, state[0] + 1, 1 << 64)))
    digests = []
    for hashes, before in zip(turns, state[1:]):
        total = np.cumsum(np.where(opens, np.uint64(0), hashes) * power[:n])
        digests.append(np.where(begin >= 0, (total - total[begin]) * scale, total * scale + np.uint64(before)))
    digests = np.stack(digests)
    return (int(depth[-1]), *map(int, digests[:, -1])), depth, digests


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (batch.column("opens").to_numpy(zero_copy_only=False),
            np.stack([batch.column(c).to_numpy().view(np.uint64) for c in ("hash_a", "hash_b")]))


def _summarise_turns(batches):
    state, began, opens = (0, 0, 0), False, None
    for batch in batches:
        starts, turns = _columns(batch)
        opens = bool(starts[0]) if opens is None else opens
        began |= bool(starts.any())
        state = _extend(state, starts, turns)[0]
    return opens, began, state


def _carry_turns(carry, summary):
    _, began, (depth, *digests) = summary
    if began or carry is None:
        return (depth, *digests)
    scale = pow(_BASE, carry[0], 1 << 64)
    return (carry[0] + depth, *((x + scale * y) & _MASK for x, y in zip(carry[1:], digests)))


def _scan_turns(carry, following, batches):
    state = carry or (0, 0, 0)
    for batch, after in with_following(batches, {"opens": following[0] if following else True}):
        opens, turns = _columns(batch)
        before = np.array([[x] for x in state[1:]], np.uint64)
        state, depth, digests = _extend(state, opens, turns)
        parents = np.concatenate([before, digests[:, :-1]], axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *(pa.array(x.astype(np.int64)) for x in (depth, *digests, *parents)), batch.column("words"), after["opens"]],
            ["conv_id", "depth", "a", "b", "parent_a", "parent_b", "words", "ends"])


def openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every first stretch of turns of every conversation, by depth and a 128-bit digest (``a``, ``b``)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(False).alias("opens"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("hash_a"), F.xxhash64(F.lit(1), text, role).alias("hash_b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    starts = ids.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().select(
        "conv_id", F.lit(True).alias("opens"), F.lit(None).cast("long").alias("turn"), zero.alias("hash_a"), zero.alias("hash_b"), zero.alias("words"))
    both = rows.unionByName(starts).withColumn("place", F.when(F.col("opens"), 0).when(F.col("turn").isNull(), 1).otherwise(2))
    return scan_blocks(both, ["conv_id", "place", "turn", "hash_a", "hash_b"], block_count(turns.sparkSession), summarise=_summarise_turns,
                       combine=_carry_turns, scan=_scan_turns, schema=_PREFIX, summary_columns=["opens", "hash_a", "hash_b"])


_FAMILY = ("key_depth", "key_a", "key_b")


def _summarise_family(batches):
    """The first row, the last parent, and whether the last row belongs to it."""
    first = parent = None
    for batch in batches:
        rows = batch.select([*_FAMILY, "child", "node", "conv_id"])
        first = first or {name: rows.column(name)[0].as_py() for name in rows.schema.names}
        parents = np.flatnonzero(rows.column("child").to_numpy() == 0)
        if len(parents):
            parent = tuple(rows.column(c)[int(parents[-1])].as_py() for c in ("node", "conv_id"))
    return first, parent


def _scan_family(carry, following, batches):
    """Link the arcs of a parent and its children: in by the parent, through each child in turn, out by the parent.

    A parent comes right before its children.  The root is a child without a parent.
    """
    node, conv = carry or (-1, 0)
    last = following[0] if following else dict.fromkeys([*_FAMILY, "node"], -2)
    for batch, after in with_following(batches, {name: last[name] for name in (*_FAMILY, "node")}):
        own = batch.column("node").to_numpy()
        child = batch.column("child").to_numpy() == 1
        kin = np.logical_and.reduce([batch.column(c).to_numpy() == after[c].to_numpy() for c in _FAMILY])
        at = np.maximum.accumulate(np.where(child, -1, np.arange(len(own))))
        parent = np.where(at >= 0, own[at], node)
        parent_conv = np.where(at >= 0, batch.column("conv_id").to_numpy()[at], conv)
        root = batch.column("key_depth").to_numpy() < 0
        # An arc's id is twice the node's, and one more on the way out.
        back = np.where(child, np.where(root, -1, 2 * parent + 1), 2 * own + 1)
        following_arc = np.where(kin, 2 * after["node"].to_numpy(), back)
        orphan = ~child | root
        yield pa.RecordBatch.from_arrays(
            [pa.array(2 * own + child), pa.array(following_arc), pa.array((~child & ~kin).astype(np.int64)), batch.column("saved"),
             pa.array(parent, mask=orphan), pa.array(parent_conv, mask=orphan)], ["id", "next", "leaves", "saved", "parent", "parent_conv_id"])
        node, conv = int(parent[-1]), int(parent_conv[-1])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations' openings, and where in it each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by ``turn``, null first, and equal ones
    by a hash.  Null roles and texts are empty; repeated rows are turns of their own; rows without ``conv_id`` and other
    columns are left out.  ``conversations`` may name further ids that have no turn at all.

    The first table has a row for each node: the smallest ``conv_id`` that passes through it, its ``depth``, the
    ``parent_conv_id`` (null for the root), the numbers ``n_convs`` and ``n_children``, the ``n_leaves`` of its subtree, the
    ``saved_tokens`` of its subtree (words that all but one of a node's conversations need not process), and its digest
    ``a``, ``b``.  The second has ``conv_id`` and the node's ``depth``, ``a`` and ``b``.  Without conversations both are empty.
    """
    found = keep(openings(turns, conversations))
    nodes = found.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("parent_a").alias("parent_a"),
        F.min("parent_b").alias("parent_b"), F.min("words").alias("words"))
    # Numbers along conversations keep most of the tour's neighbours close.
    nodes = keep(ranked(nodes, "conv_id", "depth").withColumnRenamed("rank", "node"))

    def relatives(child: int, key: list[Column], saved: Column) -> DataFrame:
        return nodes.select(*(k.cast("long").alias(name) for k, name in zip(key, _FAMILY)), F.lit(child).alias("child"),
                            "node", "conv_id", saved.cast("long").alias("saved"))

    below = F.col("depth") > 0
    families = relatives(0, [F.col("depth"), F.col("a"), F.col("b")], (F.col("n_convs") - 1) * F.col("words")).unionByName(
        relatives(1, [F.col("depth") - 1, F.when(below, F.col("parent_a")).otherwise(0), F.when(below, F.col("parent_b")).otherwise(0)], F.lit(0)))
    arcs = keep(scan_blocks(
        families, [*_FAMILY, "child", "node"], block_count(turns.sparkSession), summarise=_summarise_family,
        combine=lambda carry, summary: summary[1] or carry, scan=_scan_family,
        schema="id long, next long, leaves long, saved long, parent long, parent_conv_id long"))
    sums = rank_list(arcs.select("id", "next", "leaves", "saved"), ["leaves", "saved"])

    def part(rows: DataFrame, node: Column, **values: Column) -> DataFrame:
        names = ("leaves", "saved", "parent_conv_id", "children")
        return rows.select(node.alias("node"), *(values.get(n, F.lit(None)).cast("long").alias(n) for n in names))

    children = arcs.where("parent is not null")
    parts = (part(sums, F.shiftright("id", 1), leaves=F.col("leaves"), saved=F.col("saved"))
             .unionByName(part(children, F.shiftright("id", 1), parent_conv_id=F.col("parent_conv_id")))
             .unionByName(part(children, F.col("parent"), children=F.lit(1))))
    totals = parts.groupBy("node").agg(
        (F.max("leaves") - F.min("leaves")).alias("n_leaves"), (F.max("saved") - F.min("saved")).alias("saved_tokens"),
        F.max("parent_conv_id").alias("parent_conv_id"), F.coalesce(F.sum("children"), F.lit(0)).alias("n_children"))
    result = nodes.join(totals, "node").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "a", "b")
    return result, found.where("ends").select("conv_id", "depth", "a", "b")


def ends_digest(ends: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    Ids are first joined in ranges of 65,536; a task then reads a node's ranges in order and keeps only a running digest.
    """
    node = ["depth", "a", "b"]
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    ranges = ends.groupBy(*node, F.shiftright("conv_id", 16).alias("range")).agg(ids.alias("ids"))

    def run(batches):
        last = digest = None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*node, "ids"))):
                if key == last:
                    digest.update(b",")
                else:
                    if last:
                        done.append((*last, digest.hexdigest()))
                    last, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), [*node, "ends_sha256"])
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*last, digest.hexdigest())], [*node, "ends_sha256"])

    return (ranges.repartition(*node).sortWithinPartitions(*node, "range").select(*node, "ids")
            .mapInArrow(run, "depth long, a long, b long, ends_sha256 string"))
