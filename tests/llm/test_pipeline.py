"""The corpus pipeline's stages on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tally.llm import jobs, mixing
from tests.llm.test_operators import ODD, odd_table, prose, table

CLASHES = [
    "target", "source_size", "epochs", "cut", "cut_words", "taken", "mix_row", "mix_source", "rank", "key",
    "found", "kept", "line", "component_id", "text_hash", "row", "length", "bucket",
]


def write(docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def clashing(docs):
    return docs.withColumns({name: F.lit(name) for name in CLASHES})


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    texts = [*ODD, "word " * 250_000 + "last", *prose(21, 30), *prose(21, 2)]
    docs = clashing(table(spark, texts, ["s", None, "t"])).unionByName(clashing(odd_table(spark)).limit(3))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = jobs.saved(stage(spark, kept, scratch), name)
        assert kept.columns == docs.columns, name
        if name == "near_duplicates":
            found = {r["text"] for r in kept.select("text").collect()}
            assert set(prose(21, 30)) <= found
            assert kept.filter(F.col("text").isin(prose(21, 2))).count() == 2
    pieces = corpus_pipeline.STAGES[-1][1](spark, kept, scratch)
    assert pieces.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 1024


def test_empty_tables_give_empty_results(spark, scratch):
    docs = odd_table(spark).limit(0)
    write(docs, scratch)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
    for job in (jobs.score_quality, jobs.identify_languages, jobs.mix_documents, jobs.drop_repeated_lines):
        assert job(spark, scratch).collect() == [], job.__name__


def test_documents_without_known_languages_stay(spark, scratch):
    docs = table(spark, ["one text", None, "another"]).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_languages(spark, docs, scratch).count() == 3


@pytest.mark.parametrize("limit", [0, 100])
def test_mix_is_the_same_with_many_sources(spark, monkeypatch, limit):
    monkeypatch.setattr(mixing, "SOURCES_TO_BROADCAST", limit)
    docs = clashing(table(spark, prose(22, 60, 40), ["a", "a", "b", None]))
    own = mixing.mixed_documents(docs).groupBy("source").agg(F.sum(mixing.word_number("text")).alias("n"))
    assert {r["source"]: r["n"] for r in own.collect()} == {"a": 1500, "b": 600, None: 300}
