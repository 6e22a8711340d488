import random

import pytest

from clicktally.llm import substrings


def _expected(rows, window):
    first, result = {}, []
    split = [(i, (t or "").replace("\x0b", " ").replace("\x0c", " ").replace("\t", " ").replace("\n", " ").split(" ")) for i, t in rows]
    split = [(i, [w for w in ws if w]) for i, ws in split]
    for i, ws in split:
        for at in range(len(ws) - window + 1):
            key = tuple(ws[at:at + window])
            first[key] = min(first.get(key, i), i)
    for i, ws in split:
        gone = set()
        for at in range(len(ws) - window + 1):
            if first[tuple(ws[at:at + window])] < i:
                gone.update(range(at, at + window))
        result.append((i, len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone)))
    return sorted(result)


@pytest.mark.parametrize("slice_bytes", [1 << 20, 600])
def test_repeats_match_a_plain_search(documents, slice_bytes):
    draw = random.Random(9)
    pool = [f"w{i}" for i in range(3000)]
    passages = [[draw.choice(pool) for _ in range(draw.choice([12, 13, 14, 40, 90]))] for _ in range(6)]
    rows = []
    for i in range(150):
        ws = []
        for _ in range(draw.randrange(5)):
            ws += [draw.choice(pool) for _ in range(draw.choice([0, 1, 7, 30]))]
            passage = passages[0] if draw.random() < .4 else draw.choice(passages)
            cut = draw.choice([0, 0, 3])
            ws += passage[cut:len(passage) - draw.choice([0, 0, 5])]
        rows.append((i * 3, draw.choice([" ", "\n ", "\t"]).join(ws)))
    rows += [(1000 + i, rows[i][1]) for i in range(20)] + [(2000 + i, "ha " * (10 + 9 * i)) for i in range(5)]
    rows += [(3000, None), (3001, ""), (5, "é " * 30), (6, "é " * 30)]
    draw.shuffle(rows)
    found = substrings.remove_repeats(documents(*rows).repartition(5), slice_bytes=slice_bytes).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in found) == _expected(rows, 13)
    given = dict(rows)
    assert all(r.text == given[r.doc_id] and r.source == "text" for r in found if not r.n_removed and r.doc_id > 6)


def test_repeated_rows_null_ids_and_an_empty_table(documents):
    text = " ".join(f"n{i}" for i in range(20))
    found = substrings.remove_repeats(documents((1, text), (1, text), (None, text), (2, text + " more"))).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in found) == [("1", 0), ("1", 0), ("2", 20), ("None", 0)]
    assert substrings.remove_repeats(documents((1, text)).limit(0)).count() == 0
