"""Physical plans: pushdown, early top-N cuts, bounded top-k, JVM-only expressions."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from tally.plans import log_counts, pairs, rankings, words


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_top_n_cuts_before_the_group_shuffle(spark, sf001):
    text = plan(rankings.group_top_n(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "ReadSchema: struct<line:string>" in text
    assert "partial_count" in text


def tree(df) -> str:
    """The physical plan as one tree with arguments, parents above children."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_top_k_is_bounded(spark, sf001):
    assert "TakeOrderedAndProject" in plan(words.top_k(spark, sf001))


def test_range_filter_reaches_the_scan(spark, sf001):
    text = plan(pairs.filter_by_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(k), GreaterThanOrEqual(k,d), LessThanOrEqual(k,m)]" in text


def test_builtin_jobs_stay_in_the_jvm(spark, sf001):
    for job in [rankings.group_top_n, words.word_count_per_file, pairs.reduce_by_key,
                log_counts.subject_hits, log_counts.group_skew_profile,
                log_counts.item_share_within_group, rankings.group_top_n_with_ties,
                log_counts.hourly_item_trend, log_counts.late_arrival_profile]:
        text = plan(job(spark, sf001))
        assert "Python" not in text and "ArrowEval" not in text, job.__name__


def test_catalog_join_is_broadcast(spark, sf001):
    text = plan(log_counts.subject_hits(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_top_n_with_ties_ranks_only_cut_rows(spark, sf001):
    text = tree(rankings.group_top_n_with_ties(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text
    # The rank window runs above the limit, so it sees at most n rows per group.
    assert text.index("rank(") < text.index("WindowGroupLimit")


def test_running_shares_never_window_a_whole_group(spark, sf001):
    text = plan(log_counts.item_share_within_group(spark, sf001))
    assert "windowspecdefinition(grp" not in text
    assert "windowspecdefinition(_part" in text


def test_normalising_udf_runs_after_the_first_count(spark, sf001):
    text = tree(words.normalized_word_count(spark, sf001))
    # The Python step sits above the raw-token aggregate, so it sees distinct tokens only.
    below = text[text.index("ArrowEvalPython"):]
    assert below.count("HashAggregate") >= 2


def test_words_of_a_file_are_counted_in_parts_that_follow_the_text(spark):
    names = F.when(F.col("id") % 2 == 0, "large").otherwise(F.concat(F.lit("f"), (F.col("id") % 40).cast("string")))
    line = F.concat_ws(" ", F.lit("the"), (F.col("id") % 7).cast("string"), F.lit("the"), F.col("id").cast("string"))
    lines = spark.range(4000).select(F.col("id").alias("line_id"), names.alias("file_name"), line.alias("line"))
    plain = lines.select("file_name", F.explode(F.split("line", " ")).alias("word")).groupBy("file_name", "word").count()
    for part_bytes in (1 << 20, 2000):  # all files in whole; the large one in pieces
        found = words.count_words_in_files(lines, F.split("line", " "), part_bytes)
        assert found.count() == plain.count() and found.exceptAll(plain).count() == 0
    small = lines.where(F.col("file_name") != "large")
    counts = words.count_words_in_files(small, F.split("line", " "), 2000)
    assert counts.rdd.getNumPartitions() == 14  # of 27,445 bytes
