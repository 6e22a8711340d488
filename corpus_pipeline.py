"""Turn a table of documents into clean, deduplicated token sequences.

Every stage takes the documents that the one before it kept, and its result is
written as Parquet before the next one starts.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm import decontamination, language, pieces, simhash, substrings
from clicktally.settings import scratch_dir
from clicktally.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Fill in missing languages; drop the documents that have none, being null or without a letter.

    A corpus without any language to learn from keeps its nulls.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_language", language.language(model)("text")).where(F.col("_language.lang") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "_language.lang")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows without an id stay, and so do rows that repeat the id that is kept.
    """
    later = simhash.near_duplicates(docs).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out passages that earlier documents hold; documents of which nothing is left go."""
    found = substrings.remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    found = decontamination.judge(docs, read_table(spark, root, "benchmark"), slack=0)
    return found.where("found.n_hit = 0").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The tokens of each document, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return pieces.round_trip(docs, model)


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, root, "documents")
    folder = scratch_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
