import hashlib
import random
import re
from collections import defaultdict

import pytest

from clicktally.llm import list_ranking, prefix_trie


def plainly(conversations):
    """Nodes as a dictionary of sequences to (conv_id, depth, parent, n_convs, n_children, n_leaves, saved, digest)."""
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in sorted(conversations.items()):
        ends[turns].append(str(i))
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
    result = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        result.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), sum(bool(m) and m[:-1] == node for m in members),
                       len(leaves), saved, hashlib.sha256(",".join(ends[node]).encode()).hexdigest()))
    return sorted(result, key=lambda r: r[:2])


def trie(turns, conversations=None):
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    digests = {(r.depth, r.a, r.b): r.ends_sha256 for r in prefix_trie.ends_digest(ends).collect()}
    assert all(list(digests).count(k) == 1 for k in digests)
    empty = hashlib.sha256(b"").hexdigest()
    return sorted(((*r[:7], digests.get((r.depth, r.a, r.b), empty)) for r in nodes.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("block", [1 << 18, 400])
def test_trie_equals_a_plain_version(spark, monkeypatch, block):
    """Invented chat turns: many share an opening, one conversation is very long, some have no turn."""
    monkeypatch.setattr(prefix_trie, "rank_list", lambda rows, weights: list_ranking.rank_list(rows, weights, block))
    draw = random.Random(block)
    conversations = {}
    for i in range(120):
        length = draw.choice([0, 1, 2, 3, 5])
        conversations[i * 700 - 900] = tuple((draw.choice(["user", ""]), draw.choice(["hi", "hi", "hi there", ""])) for _ in range(length))
    conversations[5] = tuple(("user", f"word {k} x" if k else "hi") for k in range(400))
    conversations[6] = conversations[5][:200] + (("user", "other"),)
    conversations[7] = conversations[5]
    rows = [(i, None if k == 0 else k, role or None, text or None, 1) for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    turns = turns.unionByName(turns.limit(1).selectExpr("cast(null as long) conv_id", "turn", "role", "text", "depth"))
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert trie(turns, ids) == plainly(conversations)


def test_repeated_rows_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a b"), (1, 1, "user", "a b"), (2, 1, "user", "a b"), (3, 4, "user", "a b")],
                                  "conv_id long, turn long, role string, text string")
    assert trie(turns) == plainly({1: (("user", "a b"),) * 2, 2: (("user", "a b"),), 3: (("user", "a b"),)})
    assert trie(turns.limit(0)) == []


@pytest.mark.parametrize("block", [150, 10_000])
def test_ranks_of_a_shuffled_list(spark, block):
    draw = random.Random(3)
    order = draw.sample(range(10_000), 900)
    weights = [draw.randrange(9) for _ in order]
    rows = list(zip(order, order[1:] + [-1], weights))
    expected = {i: sum(weights[:k]) for k, i in enumerate(order)}
    links = spark.createDataFrame(draw.sample(rows, len(rows)), "id long, next long, w long")
    assert {r.id: r.w for r in list_ranking.rank_list(links, ["w"], block).collect()} == expected
