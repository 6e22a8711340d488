import hashlib
import re

from clicktally.llm import infill

SENTINELS = ("<P>", "<S>", "<M>")


def plainly(doc_id, text):
    """The sample by slicing, from the drawn numbers on."""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(s in text for s in SENTINELS) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_samples_equal_slicing_and_restore(documents):
    texts = ["", None, "word", "two words", "é漢😀 x\n\ny", "<P", "S><M", "a <M> b", "<<>>", "  ", "Zoë's 12 <S", "x" * 300_000, "é," * 90_000]
    rows = [(i, t * 3 if t and len(t) < 9 and i % 2 else t) for i in range(0, 300, 13) for t in texts]
    rows += [(None, "some more text"), (5, "a b c"), (5, "a b c")]
    found = infill.rearrange(documents(*rows)).select("*", infill.restored().alias("back")).collect()
    expected = [(i, *plainly(i, t or ""), t or "") for i, t in rows]
    key = lambda r: (str(r[0]), r[-1], r[5])
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infill.rearrange(documents(*rows).limit(0)).count() == 0
