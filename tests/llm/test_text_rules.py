import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from clicktally.llm import text_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plainly(text):
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    capitals = sum(len(re.findall("[A-Z]", w)) > 1 and not re.search("[a-z]", w) for w in words)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(lines), capitals]


def test_counts_equal_a_plain_version():
    draw = random.Random(4)
    texts = ["".join(draw.choice(["a", "a ", "b ", "\n", " \n", "é", "漢 ", "AB", "#", "|", "\t", "\r\n", "\xa0"]) for _ in range(draw.randrange(120)))
             for _ in range(2000)]
    texts += ["", None, "\n", "\n\n", " ", "a", "a\na", "a\n a\na\r\na", "x y z " * 30_000, "a\n" * 5]
    assert text_rules.count_faults(pa.array(texts)).tolist() == [plainly(t or "") for t in texts]
    assert text_rules.count_faults(pa.array([None, ""], pa.string())).tolist() == [[0] * 7] * 2


@pytest.mark.parametrize("k, n, share", [(0, 10, 0.05), (3, 60, 0.05), (40, 1000, 0.05), (59, 60, 0.5), (60, 60, 0.5)])
def test_binomial_chance(k, n, share):
    expected = sum(math.comb(n, i) * share**i * (1 - share) ** (n - i) for i in range(k + 1))
    assert math.isclose(text_rules.chance_of_at_most(k, n, share), expected, rel_tol=1e-9)


def clean(i):
    return " ".join(f"word{i}x{k}" for k in range(60))


def test_cutoffs_spare_good_documents_in_each_language(spark):
    """Texts with faults go where clean labelled ones allow it, and stay where too many good ones look alike."""
    rows, labels = [], []
    for i in range(400):
        lang = ("en", "de", None, "few")[i % 4 if i < 240 else i % 3]
        # In the second language, good texts often have symbols as well.
        faulty = i % 5 == 0 and lang != "de"
        text = clean(i) + (" ##" * 20 if faulty or lang == "de" and i % 2 else "")
        rows.append((i, text, lang, 1))
        labels.append((i, not faulty))
    rows += [(1000, clean(0) + " |||" * 9, "few", 1), (1001, "short", "en", 1), (1002, None, "en", 1), (1003, "a b c " * 40, None, 1),
             (1004, clean(7) + " $$$$" * 9, None, 1), (1004, clean(7) + " $$$$" * 9, None, 1)]
    labels += [(0, True), (None, True)]  # the first document has both labels
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, severity int")
    labels = spark.createDataFrame(labels, "doc_id long, good boolean")
    found = text_rules.judge(docs, labels).collect()
    assert len(found) == len(rows)
    kept = {r.doc_id: r.kept for r in found}
    for i, _, lang, _ in rows[:400]:
        assert kept[i] == (lang in ("de", "few") or i % 5 != 0)
    assert [kept[i] for i in range(1000, 1005)] == [True, False, False, False, False]
    assert text_rules.judge(docs.limit(0), labels).count() == 0
    assert text_rules.judge(docs, labels.limit(0)).where("kept").count() == 403


def test_guarantee_holds_on_fresh_documents():
    """Cutoffs chosen on drawn labels break the promised share of false rejections less often than stated."""
    draw = random.Random(9)
    broken = 0
    for _ in range(400):
        worse = sorted(draw.expovariate(1) for _ in range(200))  # severities of good documents
        limit = None
        for tried in text_rules.LIMITS:
            if text_rules.chance_of_at_most(sum(x > tried for x in worse), 200, 0.05) > 0.05:
                break
            limit = tried
        broken += limit is not None and math.exp(-limit) > 0.05
    assert broken <= 0.05 * 400
