import os

import corpus_pipeline
from clicktally.llm import queries


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    own = [" ".join(f"{a}{b}{n}" for n, a in enumerate(["sol", "mar", "tel", "fin"] * 10)) for b in ("a", "e", "i", "o", "u")]
    item = " ".join(f"question{n}" for n in range(12))
    shared = " ".join(f"license{n}" for n in range(15))
    rows = [(1, own[0], "en"), (2, own[0], "en"), (3, f"{own[1]}\n{shared}", "en"), (4, f"{shared}\n{own[2]}", None),
            (5, f"{own[3]} {item}.", "en"), (6, "12 34", "en"), (7, None, "en"), (8, shared, "en"), (9, own[4], "en")]
    docs = spark.createDataFrame([(i, t, lang, "x", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {i: r.text for i, r in found.items()} == {1: own[0], 3: f"{own[1]}\n{shared}", 4: own[2], 9: own[4]}
    assert all(r.tokens[-1] == 2 for r in found.values())
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns


def test_corpora_without_languages_repeated_rows_and_empty_tables(spark, tmp_path):
    texts = [" ".join(f"{start}{k}" for k in range(30)) for start in ("un", "deux", "trois")]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, texts[0]), (2, texts[1]), (2, texts[1]), (3, texts[2]), (4, "..."), (5, None), (None, texts[2] + " encore")]
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/full/benchmark.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/empty/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], schema)
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    found = corpus_pipeline.run(spark, f"{tmp_path}/full")
    assert {1, 2, 3} <= {r.doc_id for r in found.collect()} and found.where("doc_id in (4, 5)").count() == 0
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0


def test_missing_languages_are_filled_in(spark):
    rows = [(i, " ".join(f"{a}{k % 7}" for k in range(i, i + 40)), lang, None, None) for i in range(80)
            for a, lang in [(("alpha", "x"), ("omega", "y"))[i % 2]]]
    rows = [(i, t, None if i > 75 else lang, s, n) for i, t, lang, s, n in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r.lang for r in corpus_pipeline.identify_languages(spark, docs, "").collect()}
    assert [found[i] for i in range(74, 80)] == ["x", "y"] * 3


def test_queries_return_a_row_for_every_row(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    expected = spark.read.parquet(f"{root}/documents.parquet").count()
    for query in (queries.document_shards, queries.document_quality, queries.near_duplicate_documents, queries.benchmark_contamination,
                  queries.repeated_passages, queries.piece_round_trip, queries.document_languages):
        assert len(query(spark, root).collect()) == expected
    assert queries.page_verdicts(spark, root).count() == spark.read.parquet(f"{root}/pages.parquet").count()
    assert queries.nearest_embeddings(spark, root).where("rank = 1").count() > 0
