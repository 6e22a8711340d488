import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicktally.llm import decontamination
from clicktally.llm.words import NON_ALPHANUMERIC, split_words


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(text, items):
    words, hit, names = _words(text), set(), set()
    for item, passage in items:
        terms = _words(passage)
        for i in range(max(len(terms) - 9, min(1, len(terms)))):
            window = terms[i:i + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    names.add(str(item))
    return len(words), len(hit), sorted(names)


def test_exact_passages_match_a_plain_search(documents):
    draw = random.Random(4)
    vocabulary = "the of a Ünder b2 x-ray don't rare1 RARE2 é".split()
    items = [(i, " ".join(draw.choice(vocabulary) for _ in range(draw.choice([0, 1, 3, 9, 10, 14, 30])))) for i in range(40)]
    items += [(3, items[3][1]), (50, None), (51, "...")]
    rows = [(0, None), (1, ""), (1, "")]
    for i in range(2, 80):
        words = [draw.choice(vocabulary) for _ in range(draw.randrange(80))]
        rows.append((i, " ".join(words)))
    rows += [(100 + i, f"before {text}, after") for i, text in items[:30]]
    judge = decontamination.contamination(decontamination.passages(items))
    found = documents(*rows).select("doc_id", "text", judge("text").alias("f")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.f.n_words, r.f.n_hit, r.f.items) == _expected(r.text, items)


def test_near_passages_may_have_gaps():
    wanted = decontamination.passages([("a", "one two three four five six seven eight nine ten")])
    texts = ["one two three four five six seven eight nine ten", "one two three extra four five six seven eight nine ten",
             "ten nine eight seven six five four three two one", "one two three four"]
    index = decontamination.PositionalIndex(split_words(pa.array(texts), NON_ALPHANUMERIC, lower=True), wanted.terms)
    assert index.words.text[index.find(wanted)[1]].tolist() == [0]
    assert sorted(set(index.words.text[index.find(wanted, 1)[1]].tolist())) == [0, 1]


def test_without_items_or_rows(documents):
    judge = decontamination.contamination(decontamination.passages([]))
    assert documents((1, "some words")).select(judge("text").alias("f")).first().f.asDict() == {
        "n_words": 2, "n_hit": 0, "items": [], "near_items": []}
    assert documents((1, "x")).limit(0).select(judge("text")).count() == 0


def test_what_is_near_does_not_depend_on_other_texts():
    item = "one two three four five six seven eight nine ten"
    wanted = decontamination.passages([("a", item)])
    texts = ["one two extra three four five six more seven eight nine ten", "one two three four five six seven eight nine x", "ten"]

    def near(*texts):
        index = decontamination.PositionalIndex(split_words(pa.array(texts), NON_ALPHANUMERIC, lower=True), wanted.terms)
        return set(index.words.text[index.find(wanted, 1)[1]].tolist())

    for crowd in ("one " * 5, "six " * 5, "ten " * 5):
        assert near(*texts, crowd) == {0}
    assert near(texts[0]) == {0} and not near(texts[1])


@pytest.mark.parametrize("part", [100_000, 7])
def test_the_stored_index_finds_what_a_look_into_every_text_finds(documents, spark, monkeypatch, part):
    monkeypatch.setattr(decontamination, "PART_POSTINGS", part)
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(30)]
    items = [(i % 35 or None, " ".join(draw.choices(vocabulary, k=draw.choice([0, 1, 2, 9, 10, 25])))) for i in range(40)]
    items += [(50, None), (51, "w1 " * 12), (52, "never seen before")]
    rows = [(None, None), (1, ""), (1, "w1"), (2, "w1 " * 3000)]
    for i, (_, text) in enumerate(items * 2):
        words = (text or "").split()
        words.insert(draw.randrange(len(words) + 1), "gap")
        rows.append((i, " ".join(draw.choices(vocabulary, k=9) + (words if i % 2 else [text or ""]) + draw.choices(vocabulary, k=9))))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    docs = documents(*rows).withColumn("found", F.lit(1))
    for slack in (0, 2):
        found = decontamination.judge(docs, benchmark, slack)
        assert found.columns == docs.columns
        plain = docs.withColumn("found", decontamination.contamination(decontamination.passages(items), slack)("text"))
        assert sorted(map(repr, found.collect())) == sorted(map(repr, plain.collect()))
    assert decontamination.judge(docs.limit(0), benchmark).count() == 0
    assert decontamination.judge(docs, benchmark.limit(0)).where("found.n_hit > 0").count() == 0
