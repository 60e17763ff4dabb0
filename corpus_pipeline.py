"""From raw documents to training sequences, in stages that each store their result.

    from corpus_pipeline import run
    run(spark, "/data/corpus")     # reads documents.parquet there

A stage is a function of (spark, docs, source folder) that returns the next stage's documents,
with the same columns. The last returns packed token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.llm.jaccard import one_of_each_group
from taskpulse.llm.language import UNKNOWN, identify, train_language_model
from taskpulse.llm.lines import drop_repeated_lines
from taskpulse.llm.packing import pack
from taskpulse.llm.personal import redact, train_tagger
from taskpulse.llm.text import documents, stored

LEAST_LANGUAGE_SCORE = 0.5


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """`columns` of `docs`, with n_chars brought in line with the text."""
    return docs.select(*(F.char_length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
                         else F.col(f"`{c}`") for c in columns))


def known_language(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Reject documents without a letter and those whose language stays unclear."""
    found = identify(docs, train_language_model(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep lines that many documents share in one of them."""
    found = drop_repeated_lines(docs)
    return _with_text(found.select(*(F.col("kept" if c == "text" else f"row.`{c}`").alias(c)
                                     for c in docs.columns)), docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Put placeholders for personal data."""
    return _with_text(redact(docs, train_tagger(docs)), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Tokenize and pack into sequences of 4096 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_id", known_language),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; return the packed sequences."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
