"""Operators on the small worked examples of key/value processing, and their edge cases."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tally.operators import folds, keyed, positions
from tally.operators.ranking import nested_top_n, top_n_per_group, top_n_with_ties
from tally.operators.running import running_totals
from tally.operators.urllog import group_item_counts
from tally.plans.rankings import by_hits, item_popularity_of, top_n_for_groups
from tally.operators.sinks import write_lines, write_lines_per_group
from tally.plans.outputs import count_line
from tally.sources.collection import from_collection
from tally.sources.text import scan_grouped_text, scan_text

PETS = [("cat", 2), ("cat", 5), ("mouse", 4), ("cat", 12), ("dog", 12), ("mouse", 2)]


def numbered(spark, values, value_type="bigint", slices=None):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, f"pos bigint, v {value_type}")
    if slices:
        df = positions.tag_slices(df, [F.col("pos")], slices, pos_col="pos2").drop("pos2")
    return df


def test_even_slices_of_nine_in_two(spark):
    df = positions.tag_slices(numbered(spark, list(range(1, 10))), [F.col("v")], 2)
    got = {r["v"]: r["bucket"] for r in df.collect()}
    assert [v for v, b in sorted(got.items()) if b == 0] == [1, 2, 3, 4]
    assert [v for v, b in sorted(got.items()) if b == 1] == [5, 6, 7, 8, 9]


def test_five_rows_in_eight_slices(spark):
    df = positions.tag_slices(numbered(spark, [1, 2, 3, 4, 5]), [F.col("v")], 8)
    assert sorted(r["bucket"] for r in df.collect()) == [1, 3, 4, 6, 7]
    by_count = {r["bucket"]: r["n_rows"] for r in positions.even_slice_profile(df, 8).collect()}
    by_group = {r["bucket"]: r["n_rows"] for r in positions.slice_profile(df, "bucket", 8).collect()}
    assert by_count == by_group == {0: 0, 1: 1, 2: 0, 3: 1, 4: 1, 5: 0, 6: 1, 7: 1}


def test_aggregate_seed_enters_every_slice_and_the_merge(spark):
    df = numbered(spark, list(range(1, 10)), slices=3)
    assert folds.aggregate_max_sum(df, "v", "bucket", 3, 5).collect()[0]["total"] == 25
    five = numbered(spark, [1, 2, 3, 4, 5], slices=8)
    assert folds.aggregate_max_sum(five, "v", "bucket", 8, 5).collect()[0]["total"] == 45
    empty = spark.createDataFrame([], "v bigint, bucket bigint")
    assert folds.aggregate_max_sum(empty, "v", "bucket", 3, 5).collect()[0]["total"] == 20


def test_aggregate_concat(spark):
    df = numbered(spark, list("abcdef"), "string", slices=2)
    assert folds.aggregate_concat(df, "v", "pos", "bucket", 2, "").collect()[0][0] == "abcdef"
    assert folds.aggregate_concat(df, "v", "pos", "bucket", 2, "=").collect()[0][0] == "==abc=def"


def _pets(spark):
    rows = [(i, i // 3, k, v) for i, (k, v) in enumerate(PETS)]
    return spark.createDataFrame(rows, "pos bigint, bucket bigint, k string, v bigint")


def test_aggregate_by_key_seed_only_inside_slices(spark):
    df = _pets(spark)
    got = {r["k"]: r["total"] for r in folds.aggregate_by_key_max_sum(df, "k", "v", "bucket", 0).collect()}
    assert got == {"cat": 17, "dog": 12, "mouse": 6}
    got = {r["k"]: r["total"] for r in folds.aggregate_by_key_max_sum(df, "k", "v", "bucket", 100).collect()}
    assert got == {"cat": 200, "dog": 100, "mouse": 200}


def test_combine_by_key_sum_any_slicing(spark):
    df = _pets(spark)
    for slice_col in ["bucket", "pos"]:
        got = folds.combine_by_key(df, "k", "v", slice_col, lambda v: v, F.sum, F.sum, "total")
        assert {r["k"]: r["total"] for r in got.collect()} == {"cat": 19, "dog": 12, "mouse": 6}


def test_fold_by_key(spark):
    rows = [(0, 0, "dog"), (1, 0, "wolf"), (2, 1, "cat"), (3, 1, "bear")]
    df = spark.createDataFrame(rows, "pos bigint, bucket bigint, v string").withColumn(
        "k", F.length("v"))
    got = {r["k"]: r["folded"] for r in folds.fold_by_key_concat(df, "k", "v", "pos", "bucket", "0").collect()}
    assert got == {3: "0dog0cat", 4: "0wolf0bear"}


def test_latest_value_per_key(spark):
    df = spark.createDataFrame([(0, "a", 1), (1, "b", 2), (2, "a", 3), (3, "b", None)],
                               "seq bigint, k string, v bigint")
    got = {r["k"]: r["v"] for r in keyed.latest_by_key(df, "k", "v", "seq").collect()}
    assert got == {"a": 3, "b": None}


def test_counts_by_key_and_value(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), ("c", 2), ("c", 1), (None, None)],
                               "k string, v bigint")
    assert {r["k"]: r["cnt"] for r in keyed.count_by_key(df, "k").collect()} == {
        "a": 1, "b": 2, "c": 2, None: 1}
    assert {(r["k"], r["v"]): r["cnt"] for r in keyed.count_by_value(df, ["k", "v"]).collect()} == {
        ("a", 1): 1, ("b", 2): 2, ("c", 1): 1, ("c", 2): 1, (None, None): 1}


def test_filter_by_range_inclusive(spark):
    df = spark.createDataFrame([("e", 5), ("c", 3), ("d", 4), ("c", 2), ("a", 1), (None, 0)],
                               "k string, v bigint")
    for lo in ["b", "c"]:
        got = sorted((r["k"], r["v"]) for r in keyed.filter_by_range(df, "k", lo, "d").collect())
        assert got == [("c", 2), ("c", 3), ("d", 4)]


def test_flat_map_values(spark):
    df = spark.createDataFrame([("a", "1 2"), ("b", "3 4"), ("c", None), ("d", "")],
                               "k string, tags string")
    got = [(r["k"], r["pos"], r["tag"]) for r in keyed.flat_map_values(df, "tags", ["k"]).collect()]
    assert sorted(got) == [("a", 0, "1"), ("a", 1, "2"), ("b", 0, "3"), ("b", 1, "4"), ("d", 0, "")]


IDS = [1, 1, 2, 2, 2, 1, 2, 2, 2]
ANIMALS = ["dog", "cat", "gnu", "salmon", "rabbit", "turkey", "wolf", "bear", "bee"]


def test_zip_then_list_per_key(spark):
    left = spark.createDataFrame(list(enumerate(IDS)), "i bigint, k bigint")
    right = spark.createDataFrame(list(enumerate(ANIMALS)), "j bigint, v string")
    zipped = positions.zip_by_position(left, ["i"], right, ["j"])
    rows = sorted((r["pos"], r["k"], r["v"]) for r in zipped.collect())
    assert [(k, v) for _, k, v in rows] == list(zip(IDS, ANIMALS))
    lists = {r["k"]: r["vs"] for r in keyed.ordered_values(zipped, "k", "v", "pos", "vs").collect()}
    assert lists == {1: ["dog", "cat", "turkey"], 2: ["gnu", "salmon", "rabbit", "wolf", "bear", "bee"]}


def test_ordered_values_in_runs_match_one_sort(spark):
    # A hot key spread over many runs, a key with a null value, repeated positions.
    rows = [("hot", i, f"v{(i * 7) % 13}") for i in range(200)]
    rows += [("cold", 5, "x"), ("cold", 5, "x"), ("cold", 1, None), ("lone", 999, "z")]
    df = spark.createDataFrame(rows, "k string, pos bigint, v string").repartition(5)
    expect = {}
    for k, pos, v in sorted(rows, key=lambda r: (r[0], r[1], r[2] or "")):
        expect.setdefault(k, []).append(v)
    for run_rows in (None, 1, 16, 1000):
        got = {r["k"]: r["vs"] for r in
               keyed.ordered_values(df, "k", "v", "pos", "vs", run_rows=run_rows).collect()}
        assert got == expect, run_rows


def test_zip_of_unequal_lengths_fails(spark):
    left = spark.createDataFrame([(0, 1), (1, 2)], "i bigint, k bigint")
    right = spark.createDataFrame([(0, "x")], "j bigint, v string")
    with pytest.raises(Exception, match="differ in length"):
        positions.zip_by_position(left, ["i"], right, ["j"]).collect()


def test_dense_positions_with_gaps_and_many_partitions(spark):
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "seq")
    got = positions.dense_positions(df, [F.col("seq").desc()], num_partitions=13)
    rows = sorted((r["seq"], r["pos"]) for r in got.collect())
    assert [p for _, p in rows] == list(range(len(rows)))[::-1]


@pytest.mark.parametrize("parts", [1, 7, 64])
def test_running_totals_match_a_sequential_sum(spark, parts):
    """A hot group spread over many partitions, tiny groups, null values and ties."""
    rows = [("hot", i, i % 5 if i % 9 else None) for i in range(400)]
    rows += [("a", 0, 3), ("b", 0, None), ("c", 1, 2), ("c", 0, 2), ("zz", 5, 1)]
    rows += [("m", i, 1) for i in range(30)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    got = running_totals(df, "g", [F.col("k").desc()], ["v"], num_partitions=parts)
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: -r[1])
        total = sum(r[2] or 0 for r in members)
        acc = 0
        for r in members:
            acc += r[2] or 0
            want[(g, r[1])] = (acc, total)
    have = {(r["g"], r["k"]): (r["v_running"], r["v_total"]) for r in got.collect()}
    assert have == want
    assert got.count() == len(rows)


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10])
def test_top_n_with_ties_equals_competition_rank(spark, n):
    """All-tied groups, groups shorter than n, and ties inside and at the cut."""
    rows = [("flat", f"i{i}", 1) for i in range(20)]
    rows += [("short", "a", 4), ("short", "b", 4)]
    rows += [("mix", "a", 9), ("mix", "b", 7), ("mix", "c", 7), ("mix", "d", 5),
             ("mix", "e", 5), ("mix", "f", 5), ("mix", "g", 1)]
    df = spark.createDataFrame(rows, "g string, item string, cnt bigint")
    got = top_n_with_ties(df, ["g"], "cnt", n, [F.col("item").asc()])
    want = set()
    for g, item, cnt in rows:
        rank = 1 + sum(1 for h, _, c in rows if h == g and c > cnt)
        if rank <= n:
            want.add((g, item, cnt, rank))
    assert {(r["g"], r["item"], r["cnt"], r["rnk"]) for r in got.collect()} == want


def test_collection_round_trip(spark):
    values = ["b", "a", "b", None, "z"]
    df = from_collection(spark, values, num_slices=3)
    assert [r["v"] for r in df.orderBy("pos").collect()] == values


# Made-up log for the test: groups and items chosen to exercise ties and the cut.
HITS = {
    ("bigdata", "ana"): 3, ("bigdata", "bo"): 2, ("bigdata", "cy"): 2, ("bigdata", "di"): 1,
    ("javaee", "ed"): 4, ("javaee", "ana"): 1, ("php", "fay"): 2, ("go", "gus"): 5,
}


@pytest.fixture()
def log(spark):
    lines = [f"http://{g}.example.com/{i}" for (g, i), n in HITS.items() for _ in range(n)]
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_popularity_order(log):
    got = [(r["item"], r["cnt"]) for r in item_popularity_of(log).collect()]
    assert got == [("gus", 5), ("ana", 4), ("ed", 4), ("bo", 2), ("cy", 2), ("fay", 2), ("di", 1)]


def test_top_n_flat_nested_and_selected(spark, log):
    counts = group_item_counts(log)
    flat = top_n_per_group(counts, ["grp"], by_hits(), 2)
    got = sorted((r["grp"], r["item"], r["rnk"]) for r in flat.collect())
    assert got == [("bigdata", "ana", 1), ("bigdata", "bo", 2), ("go", "gus", 1),
                   ("javaee", "ana", 2), ("javaee", "ed", 1), ("php", "fay", 1)]
    nested = nested_top_n(counts, "grp", by_hits(), 2, ["item", "cnt"])
    flattened = sorted((r["grp"], e["item"], e["rnk"]) for r in nested.collect() for e in r["top"])
    assert flattened == got
    listed = spark.createDataFrame([(1, "bigdata"), (2, "javaee"), (3, "php"), (4, "absent")],
                                   "featured_rank int, subject string")
    selected = top_n_for_groups(log, listed, 2).collect()
    assert [(r["grp"], r["item"]) for r in selected] == [
        ("bigdata", "ana"), ("bigdata", "bo"), ("javaee", "ed"), ("javaee", "ana"), ("php", "fay")]


@pytest.mark.parametrize("n", [0, -1])
def test_top_n_of_nothing(log, n):
    counts = group_item_counts(log)
    assert top_n_per_group(counts, ["grp"], by_hits(), n).count() == 0
    nested = nested_top_n(counts, "grp", by_hits(), n, ["item", "cnt"]).collect()
    assert sorted(r["grp"] for r in nested) == ["bigdata", "go", "javaee", "php"]
    assert all(r["top"] == [] for r in nested)


def test_grouped_sink_round_trip_and_existing_target(spark, log, scratch):
    counts = group_item_counts(log).unionByName(
        log.sparkSession.createDataFrame([("01", "x", 7)], "grp string, item string, cnt bigint"))
    path = os.path.join(scratch, "out")
    write_lines_per_group(counts, "grp", count_line(), path)
    back = sorted((r["grp"], r["line"]) for r in scan_grouped_text(spark, path, "grp").collect())
    assert ("01", "((01,x),7)") in back
    assert len(back) == len(HITS) + 1
    assert sorted(f for f in os.listdir(path) if not f.startswith(".")) == ["_SUCCESS", "grp=01", "grp=bigdata", "grp=go",
                                        "grp=javaee", "grp=php"]
    with pytest.raises(AnalysisException):
        write_lines_per_group(counts, "grp", count_line(), path)


def test_text_sink_order_across_parts(spark, log, scratch):
    path = os.path.join(scratch, "pop")
    counts = item_popularity_of(log)
    write_lines(counts, F.format_string("(%s,%d)", "item", "cnt"), path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path))
                   if f.startswith("part-"))
    assert text.split("\n")[:-1] == [f"({i},{c})" for i, c in
                                      [(r["item"], r["cnt"]) for r in counts.collect()]]
    with pytest.raises(AnalysisException):
        write_lines(counts, F.lit("x"), path)


def test_text_scan_line_ends(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(os.path.join(folder, "sub"))
    # Made-up file content for the test: CRLF, a lone CR, tabs, an empty line, no final newline.
    with open(os.path.join(folder, "a.txt"), "w", newline="") as f:
        f.write("one\r\ntw\ro\n\n\tthree \nlast")
    with open(os.path.join(folder, "sub", "b.txt"), "w", newline="") as f:
        f.write("é\n")
    got = sorted(r["line"] for r in scan_text(spark, folder).collect())
    assert got == sorted(["one", "tw\ro", "", "\tthree ", "last", "é"])
