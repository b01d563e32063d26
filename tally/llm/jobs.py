"""Jobs over the tables of a data folder, each ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tally.llm import token_counts
from tally.llm.filter_audit import audit_orders, failure_counts
from tally.llm.fingerprints import EDIT_SCHEMA, compare_edits, fingerprint
from tally.llm.language import (
    TEXTS_PER_LANGUAGE,
    LanguageModel,
    fit_languages,
    identify_language,
)
from tally.llm.lines import drop_frequent_lines, line_index
from tally.llm.mixing import source_cuts, with_draws, with_taken
from tally.llm.near_duplicates import near_duplicates
from tally.llm.neighbours import with_following
from tally.llm.packing import default_vocabulary, pack, token_pieces
from tally.llm.quality import TEXTS_PER_LABEL, fit_quality, quality_score
from tally.llm.samples import held_out, labelled_sample
from tally.llm.secrets import BASE_RULES, find_secrets, written_spans
from tally.llm.storage import saved
from tally.llm.token_counts import token_count
from tally.llm.toxicity import TEXTS_PER_LABEL as TEXTS_PER_TOXIC_LABEL, fit_toxicity, toxicity_score
from tally.llm.vector_codes import codebooks_sha256, compress_vectors
from tally.llm.vector_search import top_inner_products
from tally.sources.tables import read_table


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, and how alike they are.

    The edited copy keeps the first half of the text; its other ``floor(n_chars / 2)`` characters
    are replaced by the first as many of the next document (by descending id). ``near_edited`` and
    ``near_next`` compare the document's fingerprint with the copy's and with the next document's.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    docs = docs.withColumn("fingerprint", fingerprint("text"))
    return with_following(docs, "doc_id", ["text", "fingerprint"], compare_edits, EDIT_SCHEMA)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of at most 1024, one row for each piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = saved(token_pieces(docs, default_vocabulary()), "pieces")
    return pack(pieces)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.8 or more of their word pairs."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs, shingle_words=2, similarity=0.8)


def learned_languages(docs: DataFrame) -> LanguageModel:
    """Language models fitted on documents with a known ``lang`` that are not held out."""
    return fit_languages(
        *labelled_sample(docs, docs, "doc_id", "text", "lang", TEXTS_PER_LANGUAGE)
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with how sure it is and whether the text looks like it."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_language(spark, learned_languages(docs), "text")
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), found.alias("found")).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.cross_entropy",
        "found.accepted",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is a good one, learned from labelled documents not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = fit_quality(
        *labelled_sample(docs, labels, "doc_id", "text", "quality", TEXTS_PER_LABEL)
    )
    return docs.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        quality_score(spark, model, "text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", token_count(spark, "text", token_counts.default_vocabulary()).alias("n_tokens")
    )


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that occur in ten documents or more."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = drop_frequent_lines(docs, line_index(docs))
    return kept.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner products for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    docs = read_table(spark, data_dir, "documents")
    draws = saved(
        with_draws(docs, "doc_id", "text", "source").select(
            "doc_id", "mix_source", "mix_size", "mix_key", "mix_tie"
        ),
        "draws",
    )
    return with_taken(draws, source_cuts(draws)).select(
        "doc_id", F.col("mix_size").alias("size"), "source_size", "target", "taken"
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: how many of the base kinds, and where all of them are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "secrets")
    base = [r.kind for r in BASE_RULES]
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(written_spans(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        written_spans(F.col("secrets")).alias("spans"),
    )


def encode_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of eight bytes for every embedding, with its error and that of all embeddings of its label."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, codebooks = compress_vectors(vectors, "vec_id", "embedding")
    coded = saved(coded.select("vec_id", "label", "vector_code.*"), "vector_codes")
    per_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_sha256(codebooks)).alias("codebooks_sha256")
    )


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five common filters keep and remove of each language's documents, in every order."""
    return audit_orders(failure_counts(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    ))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from labelled documents not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    folds = {"folds": 5, "fold": 0}
    model = fit_toxicity(
        *labelled_sample(docs, labels, "doc_id", "text", "toxic", TEXTS_PER_TOXIC_LABEL, **folds)
    )
    return docs.select(
        "doc_id",
        held_out("doc_id", **folds).alias("held_out"),
        toxicity_score(spark, model, "text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
