"""Remove passages that a corpus holds in an earlier document already.

Every run of ``window`` consecutive words is an edge of a de Bruijn graph over
the words.  Edges are far too many to shuffle one by one, so consecutive edges
of a text that share their smallest five-word node (a minimiser) travel as one
path.  A node at which all texts follow the same path does not branch: its path
stands or falls as a whole.  Only paths at branching nodes, which lie where a
repeated passage begins or ends, are opened into single edges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.batches import map_slices
from clicktally.llm.words import Words, mix, polynomial_hash, split_words, string_buffers

WINDOW_WORDS = 13
NODE_WORDS = 5

# Texts of about so many bytes in sum are compared before anything is shuffled.
COMPARED_BYTES = 1 << 20

# What is known of a path within one slice of texts.
ASKED, COVERED, OPEN, TOLD = range(4)


def smallest_nodes(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest node hash in the window from each word on, and whether the window lies in one text."""
    size = min(NODE_WORDS, window)
    nodes, _ = words.windows(size)
    count = max(0, len(words.hash) - window + 1)
    smallest = nodes[:count].copy()
    for i in range(1, window - size + 1):
        np.minimum(smallest, nodes[i:i + count], out=smallest)
    return smallest, words.text[:count] == words.text[window - 1:window - 1 + count]


def _paths(batch: pa.RecordBatch, window: int) -> pa.RecordBatch | None:
    """The paths of each text, with what the other texts of the slice tell about them.

    Of a path that several texts of the slice share, only the smallest document
    asks the rest of the corpus.  Where paths branch within the slice, they are
    open at once, and one row tells the others.  So no passage, however common,
    sends more than a few rows of a slice to one place.
    """
    words = split_words(batch.column("text"))
    smallest, whole = smallest_nodes(words, window)
    at = np.flatnonzero(whole)
    if not len(at):
        return None
    node, text = smallest[at], words.text[at]
    begins = np.flatnonzero(np.concatenate([[True], (node[1:] != node[:-1]) | (text[1:] != text[:-1])]))
    edges = np.diff(np.append(begins, len(at)))
    at, node, text = at[begins], node[begins], text[begins]
    path = polynomial_hash(words.hash, at, at + edges + window - 1)
    doc, tag = (batch.column(c).to_numpy()[text] for c in ("doc_id", "tag"))
    at = at - words.first[text]

    order = np.lexsort((doc, path, node))
    node, path, doc, tag, at, edges = (x[order] for x in (node, path, doc, tag, at, edges))
    new_node = np.concatenate([[True], node[1:] != node[:-1]])
    new_path = new_node | np.concatenate([[True], path[1:] != path[:-1]])
    nodes, paths = np.flatnonzero(new_node), np.flatnonzero(new_path)
    in_node, in_path = np.cumsum(new_node) - 1, np.cumsum(new_path) - 1
    shared = (np.minimum.reduceat(doc, nodes) < np.maximum.reduceat(doc, nodes))[in_node]
    branches = (np.add.reduceat(new_path, nodes, dtype=np.int64) > 1)[in_node]
    state = np.where(doc > doc[paths][in_path], COVERED, np.where(shared & branches, OPEN, ASKED))
    told = np.flatnonzero(new_node & shared & branches)
    # Rows that need no answer are spread evenly instead of meeting at their node.
    meets = np.where(state == ASKED, node, path ^ (doc.astype(np.uint64) << np.uint64(20)) ^ at.astype(np.uint64))
    rows = [np.concatenate([x, x[told]]) for x in (meets, path, doc, tag, at, edges, state)]
    rows[0][len(node):], rows[-1][len(node):] = node[told], TOLD
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int8())
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64) if x.dtype == np.uint64 else x).cast(k)
                                       for x, k in zip(rows, kinds)], ["node", "path", "doc_id", "tag", "at", "edges", "state"])


def _open_edges(batch: pa.RecordBatch, window: int) -> pa.RecordBatch | None:
    """The single edges of each text's open paths, named by two independent hashes.

    An edge that a smaller document of the slice holds too is ``known`` to be
    covered; such rows are spread evenly instead of meeting at their edge.
    """
    words = split_words(batch.column("text"))
    edge, _ = words.windows(window)
    smallest, _ = smallest_nodes(words, window)
    text, start, count, state = span_arrays(batch.column("spans"))
    text, start, count = (x[state == OPEN] for x in (text, start, count))
    if not len(text):
        return None
    first = words.first[text] + start
    at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
    text = np.repeat(text, count)
    edge, doc = edge[at], batch.column("doc_id").to_numpy()[text]
    order = np.lexsort((doc, edge))
    begins = np.concatenate([[True], edge[order][1:] != edge[order][:-1]])
    known = np.empty(len(edge), bool)
    known[order] = doc[order] > doc[order][begins][np.cumsum(begins) - 1]
    edge = np.where(known, mix(edge + (doc << 20).astype(np.uint64) + at.astype(np.uint64)), edge)
    return pa.RecordBatch.from_arrays([
        pa.array(edge.view(np.int64)), pa.array(smallest[at].view(np.int64)), pa.array(doc), batch.column("tag").take(pa.array(text)),
        pa.array((at - words.first[text]).astype(np.int32)), pa.array(known)], ["edge", "node", "doc_id", "tag", "at", "known"])


def span_arrays(spans: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, first word, number of windows and state of each span of a list column."""
    values = spans.flatten()
    row = np.repeat(np.arange(len(spans)), pa.compute.list_value_length(spans).fill_null(0).to_numpy(zero_copy_only=False))
    return row, *(values.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))


def _strip(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Cut the covered words, with the white space after them, out of each text."""
    texts = batch.column("text")
    words = split_words(texts)
    change = np.zeros(len(words.hash) + 1, np.int64)
    for name in ("spans", "edges"):
        row, start, count, state = span_arrays(batch.column(name))
        row, start, count = (x[state == COVERED] for x in (row, start, count))
        np.add.at(change, words.first[row] + start, 1)
        np.add.at(change, words.first[row] + start + count + window - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
    left = texts.to_pylist()
    data, offsets = string_buffers(texts)
    for i in np.flatnonzero(removed):
        own = slice(words.first[i], words.first[i + 1])
        starts = np.append(words.start[own], offsets[i + 1])
        edge = np.diff(np.concatenate([[False], gone[own], [False]]).astype(np.int8))
        cuts = np.stack([starts[edge == 1], starts[edge == -1]], 1).ravel()
        bounds = np.concatenate([offsets[i:i + 1], cuts, offsets[i + 1:i + 2]]).reshape(-1, 2)
        left[i] = b"".join(data[x:y].tobytes() for x, y in bounds.tolist()).decode()
    return pa.RecordBatch.from_arrays([
        batch.column("doc_id"), batch.column("others"), pa.array(left, pa.string()), pa.array(np.diff(words.first)), pa.array(removed)],
        ["doc_id", "others", "text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, slice_bytes: int = COMPARED_BYTES) -> DataFrame:
    """Remove each word that lies in ``window`` words which a document with a smaller id holds too.

    Returns the rows of ``docs`` with what is left of their ``text``, and
    ``n_words`` and ``n_removed``, which replace columns of these names.  Words
    are parted by ASCII white space; repeats are judged on the given texts, not
    on what is left of them.  A null text has no words and stays null.  Rows
    without a ``doc_id`` stay whole and remove nothing; rows that repeat one are
    judged each, and do not remove from one another.  Texts of about
    ``slice_bytes`` in sum are compared before anything is shuffled.
    """
    document = ["doc_id", "tag"]  # the tag tells different texts under one id apart
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.hash("text").alias("tag"),
                       F.struct(F.lit(0).alias("_"), *others).alias("others"))
    paths = map_slices(docs.where("doc_id is not null").select("doc_id", "tag", "text"), lambda x: _paths(x, window),
                       "node long, path long, doc_id long, tag int, at int, edges int, state byte", slice_bytes)
    at_node, on_path = Window.partitionBy("node"), Window.partitionBy("node", "path")
    shared = F.min("doc_id").over(at_node) < F.max("doc_id").over(at_node)
    branches = (F.min("path").over(at_node) < F.max("path").over(at_node)) | (F.max("state").over(at_node) == TOLD)
    state = (F.when(F.col("state") != ASKED, F.col("state"))
             .when(F.col("doc_id") > F.min("doc_id").over(on_path), COVERED)
             .when(shared & branches, OPEN).otherwise(ASKED))
    spans = (paths.withColumn("state", state.cast("int")).where(F.col("state").isin(COVERED, OPEN))
             .groupBy(*document).agg(F.collect_list(F.struct("at", "edges", "state")).alias("spans")))
    texts = docs.join(spans, document, "left")

    edges = map_slices(texts, lambda x: _open_edges(x, window), "edge long, node long, doc_id long, tag int, at int, known boolean")
    sources = edges.groupBy("edge", "node").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last")
    covered = (edges.join(sources, ["edge", "node"], "left").where("known or doc_id > source").groupBy(*document)
               .agg(F.collect_list(F.struct("at", F.lit(1).alias("edges"), F.lit(COVERED).alias("state"))).alias("edges")))
    found = map_slices(texts.join(covered, document, "left"), lambda x: _strip(x, window),
                       f"doc_id long, others {dict(docs.dtypes)['others']}, text string, n_words long, n_removed long")
    return found.select("doc_id", "text", *(F.col("others").getField(c).alias(c) for c in others), "n_words", "n_removed")
