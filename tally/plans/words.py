"""Word counts and per-line text functions over ``text_lines`` and ``documents``.

Tokens follow :func:`tally.functions.tokens.split_tokens`. Counting is a partial
aggregate before the shuffle, which absorbs the steep power law of word frequencies:
a frequent word reaches the exchange as one row per input split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.tokens import split_tokens
from tally.operators.positions import dense_positions
from tally.operators.ranking import top_n_per_group
from tally.operators.sinks import tuple_line, write_lines
from tally.operators.sketches import approx_distinct
from tally.operators.udfs import nfc_lower
from tally.session import checkpointed, new_output_dir
from tally.sources.tables import read_table

def by_frequency() -> list:
    """Most frequent first, ties by word in code point order."""
    return [F.col("cnt").desc(), F.col("word").asc()]

# '(word,cnt)': the word is everything up to the last comma, cnt the digits after it.
_TUPLE_LINE = r"(?s)^\((.*),(\d+)\)$"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def words_of(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: the ``keep`` columns and ``word``."""
    return df.select(*keep, F.explode(split_tokens(line_col)).alias("word"))


def count_words(words: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("cnt"))


PART_BYTES = 4 << 20


def count_words_in_files(lines: DataFrame, tokens: Column, part_bytes: int = PART_BYTES) -> DataFrame:
    """``file_name, word, cnt``: how often each of a line's ``tokens`` occurs within each file.

    Nearly every word of a file is rare in it, so the counts are almost as many as the words, and what a task
    holds depends on the text it gets. Lines are therefore dealt out by file, about ``part_bytes`` of text to
    a task. The words of a larger file are counted in pieces and then added up.
    """
    size = F.sum(F.octet_length("line")).alias("size")
    sizes = lines.groupBy("file_name").agg(size)
    is_large = F.col("size") > part_bytes
    total, n_large = sizes.agg(F.sum("size"), F.count_if(is_large)).first()
    parts = max(lines.sparkSession.sparkContext.defaultParallelism, math.ceil((total or 0) / part_bytes))

    def counted(some: DataFrame, *keys: str) -> DataFrame:
        words = some.repartition(parts, *keys).select(*keys, F.explode(tokens).alias("word"))
        return count_words(words, keys)

    if not n_large:
        return counted(lines, "file_name")
    large = F.broadcast(checkpointed(sizes.where(is_large)))  # at most total / part_bytes files
    piece = F.pmod(F.xxhash64("line_id"), F.ceil(F.col("size") / part_bytes))
    pieces = counted(lines.join(large, "file_name").withColumn("_piece", piece), "file_name", "_piece")
    added = pieces.repartition(parts, "file_name", "word").groupBy("file_name", "word").agg(
        F.sum("cnt").alias("cnt")
    )
    return counted(lines.join(large, "file_name", "left_anti"), "file_name").unionByName(added)


def word_count_of(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of every token, most frequent first, ties by word."""
    return count_words(words_of(lines, line_col)).orderBy(*by_frequency())


def save_word_count(counts: DataFrame, path: str) -> DataFrame:
    """Write ``(word,cnt)`` lines in result order to a new folder and read them back."""
    write_lines(counts, tuple_line("(", F.col("word"), ",", F.col("cnt"), ")"), path)
    spark = counts.sparkSession
    lines = spark.read.schema("value string").option("lineSep", "\n").text(path)
    parsed = lines.select(
        F.regexp_extract("value", _TUPLE_LINE, 1).alias("word"),
        F.regexp_extract("value", _TUPLE_LINE, 2).cast("bigint").alias("cnt"),
    )
    return parsed.orderBy(*by_frequency())


def word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word count of the text lines, saved as text and returned sorted by frequency.

    The lines are read as a one-column text dataset; the output folder must not exist.
    """
    path = out_dir or new_output_dir(spark, "word_count")
    lines = _lines(spark, data_dir).select("line")
    return save_word_count(word_count_of(lines), path)


def word_count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count over documents, each text first cut into lines at ``\\n``."""
    docs = read_table(spark, data_dir, "documents").select("text")
    lines = docs.select(F.explode(F.split("text", "\n", -1)).alias("line"))
    return word_count_of(lines)


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word within each file."""
    return count_words_in_files(_lines(spark, data_dir), split_tokens("line"))


def top_words_per_file(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most frequent words of each file, ties by word."""
    counts = word_count_per_file(spark, data_dir)
    return top_n_per_group(counts, ["file_name"], by_frequency(), n).select(
        "file_name", "word", "cnt", "rnk"
    )


def flat_map_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token with its 0-based position in the line."""
    lines = _lines(spark, data_dir).select("line_id", "line")
    return lines.select("line_id", F.posexplode(split_tokens("line")).alias("pos", "word")).select(
        "line_id", F.col("pos").cast("bigint").alias("pos"), "word"
    )


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words; a bounded top-k, not a full sort."""
    counts = count_words(words_of(_lines(spark, data_dir)))
    top = counts.orderBy(*by_frequency()).limit(max(int(k), 0))
    # At most k rows remain, so numbering them in one window is bounded by k.
    rank = F.row_number().over(Window.orderBy(*by_frequency())).cast("bigint")
    return top.select(rank.alias("rnk"), "word", "cnt").orderBy("rnk")


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts swapped to (cnt, word), sorted by cnt descending, then word."""
    counts = count_words(words_of(_lines(spark, data_dir)))
    positioned = dense_positions(counts, by_frequency(), "_pos")
    return positioned.select((F.col("_pos") + 1).alias("pos"), "cnt", "word").orderBy("pos")


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct tokens (0.5% standard error)."""
    return approx_distinct(words_of(_lines(spark, data_dir)), [], "word", 0.005, "est_words")


def dense_line_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line numbered 0, 1, 2, ... by file name, line number and line id."""
    lines = _lines(spark, data_dir).select("line_id", "file_name", "line_no")
    order = [F.col("file_name"), F.col("line_no"), F.col("line_id")]
    return dense_positions(lines, order, "pos").select("line_id", "pos")


def string_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: code points, a ``file:line`` label and the text before the first space."""
    lines = _lines(spark, data_dir)
    return lines.select(
        "line_id",
        F.char_length("line").cast("bigint").alias("n_chars"),
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("label"),
        F.substring_index("line", " ", 1).alias("first_word"),
    )


def array_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: the 3 largest tokens by code point, and the tokens plus ``<eol>``."""
    tokens: Column = split_tokens("line")
    lines = _lines(spark, data_dir).select("line_id", tokens.alias("_t"))
    return lines.select(
        "line_id",
        F.slice(F.sort_array("_t", asc=False), 1, 3).alias("top_words"),
        F.array_append("_t", F.lit("<eol>")).alias("extended"),
    )


def normalized_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies with spellings merged: a word's key is its Unicode NFC form,
    lower-cased, so composed and decomposed accents and capitalised words count as one.

    ``word`` is the key, ``cnt`` its occurrences over all spellings, ``n_spellings`` the
    distinct raw tokens merged into it; most frequent first, ties by word. Tokens are
    counted raw on the JVM first, so the Python normalisation runs once per distinct
    token; frequent words reach it as one row each.
    """
    raw = count_words(words_of(_lines(spark, data_dir)))
    keyed = raw.withColumn("key", nfc_lower("word"))
    merged = keyed.groupBy("key").agg(
        F.sum("cnt").cast("bigint").alias("cnt"), F.count(F.lit(1)).alias("n_spellings")
    )
    return merged.select(F.col("key").alias("word"), "cnt", "n_spellings").orderBy(*by_frequency())
