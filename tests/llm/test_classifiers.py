import random

import pytest

from clicktally.llm import language, quality
from clicktally.llm.ngrams import held_out

SYLLABLES = {"north": "ska bra vin tor", "south": "lo ma re ti", "east": "zhu qin xai gong"}


def _text(draw, kind, words=30):
    parts = SYLLABLES[kind].split()
    return " ".join("".join(draw.choice(parts) for _ in range(draw.randrange(1, 4))) for _ in range(words))


@pytest.fixture
def tongues(spark):
    draw = random.Random(7)
    rows = [(i, _text(draw, kind), kind) for i, kind in enumerate(draw.choices([*SYLLABLES], [8, 1, 1], k=600))]
    rows += [(1000, None, "north"), (1001, "lo ma", None), (1002, "", "south")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_of_held_out_texts(tongues):
    model = language.train(tongues.where(~held_out("doc_id", 4, 2)))
    found = tongues.select("*", language.language(model)("text").alias("f")).collect()
    unseen = [r for r in found if r.lang and r.text]
    assert sum(r.f.lang == r.lang for r in unseen) >= 0.97 * len(unseen)
    assert all(0 <= r.f.score <= 1 for r in found)
    assert {r.f.lang for r in found if not r.text} == {"und"}


def test_texts_without_letters_and_a_model_without_examples(tongues, documents):
    model = language.train(tongues)
    odd = documents((1, "123 !?"), (2, None), (3, "я"), (3, "я"), (4, "lo " * 100_000))
    found = {r.doc_id: r.f for r in odd.select("doc_id", language.language(model)("text").alias("f")).collect()}
    assert found[1] == found[2] == ("und", 0.0)
    assert found[3].lang in SYLLABLES and found[4].lang == "south"
    empty = language.train(tongues.limit(0))
    assert {r.f.lang for r in odd.select(language.language(empty)("text").alias("f")).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    draw = random.Random(8)
    rows = []
    for i in range(600):
        good = draw.random() < 0.8
        text = _text(draw, "south")
        rows.append((i, text if good else draw.choice([text.upper() + "!!!", text.replace(" ", " | "), "tima " * 40]), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = docs.select("doc_id", "label").where(~held_out("doc_id", 5, 0)).union(
        spark.createDataFrame([(5000, 1), (1, None), (2, 7)], "doc_id long, label int"))
    model = quality.train(labels, docs)
    found = docs.where(held_out("doc_id", 5, 0)).select("label", quality.quality(model)("text").alias("score")).collect()
    assert len(found) > 80
    assert sum((r.score >= 0.3) == bool(r.label) for r in found) >= 0.95 * len(found)


def test_quality_without_labels_and_of_odd_texts(documents):
    docs = documents((1, None), (2, ""), (2, ""), (3, "word " * 50_000))
    labels = docs.selectExpr("doc_id", "1 as label")
    for given in (labels, labels.limit(0)):
        model = quality.train(given, docs)
        scores = [r.score for r in docs.select(quality.quality(model)("text").alias("score")).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
