import random

import numpy as np
import xxhash

from clicktally.llm import simhash


def _plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in lowered).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_its_definition():
    draw = random.Random(3)
    texts = ["", " \n", "one", "Two  words", "ÄPFEL und ÖL im Haus", "a b c", "x " * 40_000]
    texts += [" ".join(draw.choice("aB cD éF g\x1ch".split()) for _ in range(draw.randrange(30))) for _ in range(50)]
    for text in texts:
        assert simhash.fingerprint(text.encode()) == _plain_fingerprint(text)


def test_near_pairs_match_every_pair_compared():
    draw = np.random.default_rng(5)
    for distance in (0, 1, 2, 3, 7):
        sizes = [1, 2, 63, 64, 65, 200, 1]
        group = np.repeat(np.arange(len(sizes)), sizes)
        centre = draw.integers(0, 1 << 63, len(sizes), dtype=np.uint64)[group]
        prints = centre.copy()
        for _ in range(4):
            prints ^= np.uint64(1) << draw.integers(0, 64, len(group), dtype=np.uint64)
        row, earlier = simhash.near_pairs(group, prints, distance)
        expected = {(i, j) for i in range(len(group)) for j in range(i)
                    if group[i] == group[j] and (int(prints[i]) ^ int(prints[j])).bit_count() <= distance}
        assert set(zip(row.tolist(), earlier.tolist())) == expected


def _groups(ids, prints, distance=2):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


def test_groups_match_brute_force(documents):
    draw = random.Random(11)
    base = [draw.choice("abcdefghijklmnop") * 3 + str(draw.randrange(99)) for _ in range(400)]
    texts = ["", None, "Lone words"]
    for copy in range(60):
        words = list(base)
        for _ in range(draw.choice([0, 1, 2, 8])):
            words[draw.randrange(400)] = "changed"
        texts.append(" ".join(words))
    texts += [" ".join(draw.choice(base) for _ in range(50)) for _ in range(30)]
    draw.shuffle(texts)
    rows = list(enumerate(texts, 10))
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(*rows)).collect()}
    prints = {i: _plain_fingerprint(t) for i, t in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == _groups([i for i, _ in rows], prints)


def test_large_blocks_are_cut_into_parts_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_SIZE", 8)
    draw = random.Random(2)
    centre = draw.getrandbits(62)
    values = {centre ^ (1 << draw.randrange(62)) ^ (1 << draw.randrange(62)) for _ in range(80)} | {draw.getrandbits(62)}
    from clicktally.llm.components import connected_components
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: roots.get(v, v) for v in values} == _groups(values, {v: v for v in values})


def test_repeated_rows_null_ids_and_an_empty_table(documents):
    rows = [(4, "same text here now"), (4, "same text here now"), (None, "same text here now"), (2, None)]
    got = sorted((str(r.doc_id), r.component_id) for r in simhash.near_duplicates(documents(*rows)).collect())
    assert got == [("2", 2), ("4", 4), ("4", 4), ("None", 4)]
    assert simhash.near_duplicates(documents(*rows).limit(0)).count() == 0
