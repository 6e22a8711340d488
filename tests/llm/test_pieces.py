import os
import random

import numpy as np
import pytest
import sentencepiece

from clicktally.llm import pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(model_file):
    with open(model_file, "rb") as f:
        own = pieces.PieceModel(f.read())
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    draw = random.Random(1)
    letters = "abcdeeeiounst      ▁▁\n\t\x00.,!?:;0129ÄößéñçАбвг漢字かな😀‍\xa0()<>{}/\\=+-_\"'"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(3000)]
    texts += ["", " ", "\n", "a" * 5000, "=" * 4097, " " * 3001, "ab" * 3000, "the" * 999, "</s><s><unk><0x41>"]
    texts.append("".join(draw.choice("abcdefghijklmnoprstuvw") for _ in range(20_000)))
    expected = library.encode(texts)
    assert [np.frombuffer(x, np.int32).tolist() for x in own.encode(texts)] == expected
    assert [own.decode(x) for x in expected] == library.decode(expected)


def test_tables_round_trip(documents, model_file):
    rows = [(1, "Some text,  with blanks \n"), (1, "Some text,  with blanks \n"), (None, None), (3, ""), (4, "é" * 70_000)]
    encoded = pieces.encode(documents(*rows), model_file)
    assert encoded.where("doc_id = 3").first().tokens == [2]
    back = pieces.decode(encoded, model_file)
    assert sorted((str(r.doc_id), r.text) for r in back.collect()) == sorted((str(i), t or "") for i, t in rows)
    both = pieces.round_trip(documents(*rows), model_file)
    assert sorted(map(str, both.collect())) == sorted(map(str, back.select(both.columns).collect()))
    assert pieces.encode(documents(*rows).limit(0), model_file).count() == 0
