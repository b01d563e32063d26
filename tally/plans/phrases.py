"""Phrases and characteristic words of text files.

A word is a run of Unicode letters, marks and numbers, in lower case; everything else separates words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.ranking import top_n_per_group
from tally.plans.words import count_words_in_files
from tally.session import checkpointed
from tally.sources.tables import read_table


def plain_words(text: Column | str) -> Column:
    """The words of a text in order, without punctuation and in lower case."""
    found = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    return F.transform(found, F.lower)


def word_pair_associations(spark: SparkSession, data_dir: str, least: int = 5) -> DataFrame:
    """Neighbouring words that occur together ``least`` times or more, and how far that exceeds chance.

    ``lift`` is how much more often a pair occurs than if first and second words were dealt at random. The
    numbers behind it also count the rarer pairs. Pairs are counted once; all else is added up from them.
    """
    words = read_table(spark, data_dir, "text_lines").select(plain_words("line").alias("words"))
    n = F.size("words")
    pairs = words.where(n > 1).select(F.inline(F.arrays_zip(
        F.slice("words", 1, n - 1).alias("word"), F.slice("words", 2, n - 1).alias("next_word")
    )))
    counts = checkpointed(pairs.groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("cnt")))
    total = counts.agg(F.sum("cnt")).first()[0] or 0
    first = counts.groupBy("word").agg(F.sum("cnt").alias("as_first"))
    second = counts.groupBy("next_word").agg(F.sum("cnt").alias("as_second"))
    by_chance = F.col("as_first").cast("double") * F.col("as_second")
    return counts.where(F.col("cnt") >= least).join(first, "word").join(second, "next_word").select(
        "word", "next_word", "cnt", (F.col("cnt").cast("double") * total / by_chance).alias("lift")
    )


def distinctive_words_per_file(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` words of each file that are frequent in it and rare in other files (TF-IDF).

    Files without words count among all files; words that every file has are left out.
    """
    lines = read_table(spark, data_dir, "text_lines")
    files = lines.select("file_name").distinct().count()
    counts = checkpointed(count_words_in_files(lines, plain_words("line")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")).where(F.col("n_files") < files)
    rarity = F.log(F.lit(float(files)) / F.col("n_files"))
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("cnt") * rarity, 6))
    best = top_n_per_group(scored, ["file_name"], [F.col("score").desc(), F.col("word").asc()], n)
    return best.select("file_name", "word", "cnt", "n_files", "score", "rnk")
