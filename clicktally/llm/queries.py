"""Jobs that apply the text operators to the tables of a corpus.

Each takes a session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm import (decontamination, hilbert, infill, language, pieces, quality, simhash, substrings, text_rules,
                            top_k, url_rules)
from clicktally.llm.ngrams import held_out
from clicktally.sources.tables import read_table

PREDICTED_GOOD = 0.3
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = [url_rules.Rule("block", "net", "/"), url_rules.Rule("allow", "example.net", "/en/"),
             url_rules.Rule("block", "example.com", "/de/"), url_rules.Rule("allow", "org", "/fr/")]
SHARDS = 16
NEIGHBOURS = 20


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in shards of equal row counts, ordered by language, source and size along a Hilbert curve."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    found = hilbert.hilbert_shards(docs, ["lang", "source", "size"], "doc_id", SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "curve")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out fifth."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(labels.where(~held_out("doc_id", 5, 0)), docs)
    scored = docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), quality.quality(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PREDICTED_GOOD).cast("int"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most two differing bits."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block each page, by its URL."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The highest inner products of every twentieth embedding with all others, in steps of 1/64."""
    rows = read_table(spark, root, "embeddings").where(top_k.usable(F.col("embedding")))
    whole = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return top_k.top_k(whole, whole.where("vec_id % 20 = 0"), NEIGHBOURS)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items."""
    found = decontamination.judge(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), "found.near_items")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that an earlier document holds."""
    found = substrings.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    encoded = pieces.encode(read_table(spark, root, "documents"), model)
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    digests = encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "tokens")
    return pieces.decode(digests, model).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out quarter."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~held_out("doc_id", 4, 2)))
    found = docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), language.language(model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def infilling_samples(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut and rearranged for learning to fill gaps, with digests of the sample and of the restored text."""
    found = infill.rearrange(read_table(spark, root, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                        F.sha2(infill.restored(), 256).alias("restored_sha256"))


def documents_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with cutoffs certified for each language by labelled documents."""
    labels = read_table(spark, root, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    found = text_rules.judge(read_table(spark, root, "documents"), labels)
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                        "severity", "limit")
