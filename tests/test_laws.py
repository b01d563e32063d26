"""Invariants between jobs over the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tally.operators.urllog import group_item_counts
from tally.plans import log_counts, outputs, pairs, rankings, words
from tally.sources.tables import log_lines


def test_word_counts_add_up_to_tokens(spark, sf001):
    total = words.word_count(spark, sf001).agg(F.sum("cnt")).collect()[0][0]
    assert total == words.flat_map_tokens(spark, sf001).count()
    per_file = words.word_count_per_file(spark, sf001).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    assert per_file.exceptAll(words.word_count(spark, sf001)).count() == 0


def test_word_count_is_sorted(spark, sf001):
    rows = [(r["cnt"], r["word"]) for r in words.word_count(spark, sf001).collect()]
    assert rows == sorted(rows, key=lambda t: (-t[0], t[1].encode("utf-8")))


def test_counts_survive_repartition(spark, sf001):
    lines = log_lines(spark, sf001)
    a = group_item_counts(lines)
    b = group_item_counts(lines.repartition(17))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_nested_flattens_to_flat_and_selected_is_restricted(spark, sf001):
    flat = rankings.group_top_n(spark, sf001)
    nested = rankings.group_top_n_nested(spark, sf001).select(
        "grp", F.explode("top").alias("e")).select("grp", "e.item", "e.cnt", "e.rnk")
    assert flat.exceptAll(nested).count() == 0 and nested.exceptAll(flat).count() == 0
    selected = rankings.group_top_n_selected(spark, sf001)
    listed = [r["subject"] for r in rankings.featured_subjects(spark, sf001).collect()]
    restricted = flat.where(F.col("grp").isin(listed))
    assert selected.drop("featured_rank").exceptAll(restricted).count() == 0
    assert restricted.exceptAll(selected.drop("featured_rank")).count() == 0
    order = [(r["featured_rank"], r["rnk"]) for r in selected.collect()]
    assert order == sorted(order)


def test_map_partitions_equals_window_top_n(spark, sf001):
    a = rankings.map_partitions_top_n(spark, sf001)
    b = rankings.group_top_n(spark, sf001).drop("rnk")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_reads_back_as_counts(spark, sf001, scratch):
    path = f"{scratch}/export"
    top = outputs.group_top_n_export(spark, sf001, out_dir=path)
    assert top.exceptAll(rankings.group_top_n(spark, sf001)).count() == 0
    back = spark.read.schema("line string, grp string").option("lineSep", "\n").text(path)
    expected = group_item_counts(log_lines(spark, sf001)).select(
        "grp", outputs.count_line().alias("line"))
    assert back.select("grp", "line").exceptAll(expected).count() == 0
    assert expected.exceptAll(back.select("grp", "line")).count() == 0


def test_each_group_in_one_partition(spark, sf001):
    clustered = log_counts.reduce_clustered(spark, sf001)
    tagged = clustered.withColumn("pid", F.spark_partition_id())
    spread = tagged.groupBy("grp").agg(F.countDistinct("pid").alias("p"))
    assert spread.where("p > 1").count() == 0
    report = log_counts.cluster_by_group(spark, sf001).orderBy("gid").collect()
    assert [r["gid"] for r in report] == list(range(len(report)))
    assert [r["grp"] for r in report] == sorted((r["grp"] for r in report), key=str.encode)


def test_positions_are_dense(spark, sf001):
    pos = words.dense_line_positions(spark, sf001)
    n = pos.count()
    agg = pos.agg(F.countDistinct("pos"), F.min("pos"), F.max("pos")).collect()[0]
    assert tuple(agg) == (n, 0, n - 1)
    slices = pairs.bucket_profile(spark, sf001).collect()
    assert sum(r["n_rows"] for r in slices) == pairs.tag_buckets(spark, sf001).count()
    assert max(r["n_rows"] for r in slices) - min(r["n_rows"] for r in slices) <= 1


def test_sort_by_key_swaps_back_to_word_count(spark, sf001):
    rows = [(r["word"], r["cnt"]) for r in words.sort_by_key(spark, sf001).collect()]
    assert rows == [(r["word"], r["cnt"]) for r in words.word_count(spark, sf001).collect()]


def test_ingest_splits_every_row(spark, sf001, scratch):
    path = f"{scratch}/ingest"
    clean = outputs.log_ingest_validate(spark, sf001, out_dir=path)
    quarantine = outputs.read_quarantine(spark, path)
    total = spark.read.parquet(f"{sf001}/access_log.parquet").count()
    assert clean.count() + quarantine.count() == total
    reasons = {r["reason"] for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null", "no_slash", "no_host"}


def test_udf_and_udtf_equal_builtins(spark, sf001):
    udf = log_counts.udf_scalar(spark, sf001)
    builtin = spark.read.parquet(f"{sf001}/access_log.parquet").select(
        "rec_id", F.substring_index("line", "/", -1).alias("item"))
    assert udf.exceptAll(builtin).count() == 0
    a, b = pairs.udtf_flat_map(spark, sf001), pairs.flat_map_values(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    combined = pairs.udaf_combine(spark, sf001)
    direct = spark.read.parquet(f"{sf001}/pairs.parquet").groupBy("k").agg(
        F.count(F.lit(1)).alias("n"), F.sum("v").alias("total"), F.max("v").alias("vmax"))
    assert combined.exceptAll(direct).count() == 0 and direct.exceptAll(combined).count() == 0
