import numpy as np

from clicktally.llm import top_k


def test_results_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 20)
    draw = np.random.default_rng(6)
    vectors = draw.integers(-40, 40, (600, 16))
    vectors[100:260] = vectors[100]  # a frequent vector ties with itself
    vectors[300:] *= np.where(np.arange(16) < 2, 9, 1)
    rows = [(i, v) for i, v in enumerate(vectors.tolist())] + [(7, vectors[7].tolist()), (None, vectors[7].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {}
    for r in top_k.top_k(df, df.where("vec_id % 10 = 0"), 20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    for q in range(0, 600, 10):
        best = sorted((-int(vectors[i] @ vectors[q]), i) for i in range(600) if i != q)[:20]
        assert found.pop(q) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert not found


def test_large_values_few_rows_and_unusable_vectors(spark):
    df = spark.createDataFrame([(0, [2 ** 30, 1]), (1, [2 ** 30, 3]), (2, [5])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in top_k.top_k(df, df.where("vec_id = 0"), 20).collect()] == [(0, 1, 1, 2 ** 60 + 3), (0, 2, 2, 5 * 2 ** 30)]
    assert top_k.top_k(df.limit(0), df.limit(0), 3).count() == 0
    odd = spark.createDataFrame([(0, None), (1, [1.0, None]), (2, [float("nan")]), (3, [float("-inf")]), (4, [0.5])], "i int, v array<float>")
    assert [r.i for r in odd.where(top_k.usable(odd.v)).collect()] == [4]
