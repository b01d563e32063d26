"""Prepare a training corpus: from raw documents to packed token sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step before it kept and returns
documents again, with the same columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tally.llm.jobs import learned_languages
from tally.llm.language import identify_language
from tally.llm.lines import drop_frequent_lines, line_index
from tally.llm.mixing import mixed_documents
from tally.llm.near_duplicates import near_duplicates
from tally.llm.packing import default_vocabulary, pack, token_pieces
from tally.llm.storage import saved
from tally.sources.tables import read_table


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the input, with the length of the new text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the languages that the corpus is labelled with."""
    found = identify_language(spark, learned_languages(docs), "text")
    return docs.withColumn("__found", found).filter("__found.accepted").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten documents or more."""
    return _with_text(drop_frequent_lines(docs, line_index(docs)), docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar texts."""
    kept = near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and select documents until every source has its share of the words."""
    return _with_text(mixed_documents(docs), docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024."""
    return pack(saved(token_pieces(docs, default_vocabulary()), "pieces"))


STAGES = [
    ("language", known_languages),
    ("lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("mix", mixed_sources),
    ("pack", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table. What each keeps is written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
