import random
from itertools import product

import numpy as np

from clicktally.llm import hilbert


def test_the_curve_visits_every_cell_one_step_at_a_time():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
        index = hilbert.curve_index(cells, bits)
        assert sorted(index.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_shards_are_even_gapless_and_narrow(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice(["de", "en", "fr", None]), draw.randrange(1000), "old") for i in range(1003)]
    rows += [(i, "en", 5, "old") for i in [2000] * 300]
    df = spark.createDataFrame(rows, "doc_id long, lang string, size int, slot string")
    found = hilbert.hilbert_shards(df, ["lang", "size"], "doc_id", 16)
    by_shard = {}
    for r in found.collect():
        by_shard.setdefault(r.shard, []).append(r)
    assert sorted(by_shard) == list(range(16))
    counts = [len(x) for x in by_shard.values()]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in by_shard.values())
    ranges = hilbert.shard_ranges(found, ["lang", "size"]).collect()
    assert sum(r.min_size <= 500 <= r.max_size for r in ranges) <= 8
    assert sum(r.min_lang is not None and r.min_lang <= "de" <= r.max_lang for r in ranges) <= 12


def test_few_rows_and_none(spark):
    df = spark.createDataFrame([(1, None, None)], "doc_id long, lang string, size int")
    assert [(r.shard, r.slot) for r in hilbert.hilbert_shards(df, ["lang", "size"], "doc_id").collect()] == [(0, 0)]
    assert hilbert.hilbert_shards(df.limit(0), ["lang", "size"], "doc_id").count() == 0
