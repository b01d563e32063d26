"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tally.operators.sketches import heavy_hitters
from tally.operators.urllog import group_item_counts, valid_hits
from tally.plans import log_counts, words
from tally.sources.tables import log_lines


def test_distinct_items_per_group_within_five_percent(spark, sf001):
    est = {r["grp"]: r["est_items"] for r in log_counts.approx_distinct_items_per_group(spark, sf001).collect()}
    exact = {r["grp"]: r["n"] for r in group_item_counts(log_lines(spark, sf001)).groupBy("grp")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert est.keys() == exact.keys()
    for g, n in exact.items():
        assert abs(est[g] - n) <= 0.05 * n and est[g] >= 1, g


def test_distinct_words_within_two_percent(spark, sf001):
    est = words.approx_distinct_words(spark, sf001).collect()[0]["est_words"]
    exact = words.word_count(spark, sf001).count()
    assert abs(est - exact) <= 0.02 * exact


def _check_heavy(reported: dict, counts: dict, total: int):
    for item, cnt in counts.items():
        if cnt >= 0.01 * total:
            assert item in reported, item
        if cnt < 0.005 * total:
            assert item not in reported, item
    for item, est in reported.items():
        assert abs(est - counts[item]) <= 0.001 * total, item


def test_heavy_hitters_bounds(spark, sf001):
    hits = valid_hits(log_lines(spark, sf001))
    counts = {r["item"]: r["c"] for r in hits.groupBy("item").agg(F.count(F.lit(1)).alias("c")).collect()}
    reported = {r["item"]: r["est_cnt"] for r in log_counts.approx_heavy_hitters(spark, sf001).collect()}
    _check_heavy(reported, counts, sum(counts.values()))


def test_heavy_hitters_with_tight_memory(spark):
    # Skewed made-up items: a few heavy ones and a long tail, over many splits.
    rows = [("hot",)] * 3000 + [("warm",)] * 400 + [(f"tail{i}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "item string").repartition(16)
    counts = {}
    for (x,) in rows:
        counts[x] = counts.get(x, 0) + 1
    total = len(rows)
    reported = {r["item"]: r["est_cnt"] for r in heavy_hitters(df, "item", 0.01, 0.001).collect()}
    _check_heavy(reported, counts, total)
    assert set(reported) == {"hot", "warm"}


def test_quantiles_are_real_counts_near_their_rank(spark, sf001):
    counts = sorted(r["cnt"] for r in group_item_counts(log_lines(spark, sf001)).collect())
    m = len(counts)
    for r in log_counts.approx_item_count_quantiles(spark, sf001).collect():
        assert r["value"] in counts
        lo, hi = r["q"] * m - 0.01 * m, r["q"] * m + 0.01 * m
        ranks = [i + 1 for i, c in enumerate(counts) if c == r["value"]]
        assert any(lo <= k <= hi for k in ranks) or (ranks[0] <= hi and ranks[-1] >= lo)


def test_distinct_sketch_counts_empty_strings_and_skips_nulls(spark):
    from tally.operators.sketches import approx_distinct

    rows = [("a", ""), ("a", "x"), ("a", "x"), ("a", None), ("b", None), ("c", "")]
    rows += [("d", f"v{i}") for i in range(50)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r["g"]: r["n"] for r in approx_distinct(df, ["g"], "v", 0.01, "n").collect()}
    # Small sets are counted exactly by the sketch; a group of only nulls still reports 1.
    assert got == {"a": 2, "b": 1, "c": 1, "d": 50}
    total = approx_distinct(df, [], "v", 0.01, "n").first()["n"]
    assert total == 52
