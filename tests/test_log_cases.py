"""Hand-worked logs, made up for these tests: every job gives what a reader can check by eye."""

from __future__ import annotations

import datetime as dt
import sqlite3

import pytest
from pyspark.sql import functions as F

from tally.operators import sinks
from tally.operators.folds import aggregate_concat, aggregate_max_sum
from tally.operators.positions import slice_profile
from tally.operators.sketches import hll_log_k
from tally.operators.udfs import apply_per_group
from tally.plans import log_counts, outputs, pairs, rankings
from tally.sources.tables import ACCESS_LOG_SCHEMA
from tally.streaming import jobs as streaming

START = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
LINES = [
    "http://beta.x.test/a", "https://Beta.x.test/a", "http://guest@Beta.x.test:8080/a?p=1",
    "http://beta.x.test/caf%C3%A9", "http://beta.x.test/café", "http://beta.x.test/a#top",
    "http://alpha.x.test/100%", "http://alpha.x.test/%FF", "http://alpha.x.test/a%2Fb+c", "-", None,
]


def write_log(spark, folder, lines=LINES, subjects=("alpha",)):
    rows = [(i, "f", i, START, START, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, ACCESS_LOG_SCHEMA).write.parquet(f"{folder}/access_log.parquet")
    catalog = [(i, s, f"{s}.x.test", s.title(), None) for i, s in enumerate(subjects)]
    spark.createDataFrame(
        catalog, "subject_id int, subject string, host string, title string, featured_rank int"
    ).write.parquet(f"{folder}/subjects.parquet")
    return folder


def rows(df, *columns):
    return {tuple(r[c] for c in columns) for r in df.collect()}


def test_one_page_counts_once_however_it_is_linked(spark, scratch):
    found = rankings.decoded_item_popularity(spark, write_log(spark, scratch)).collect()
    assert [tuple(r) for r in found] == [
        ("a", 4), ("café", 2), ("%FF", 1), ("-", 1), ("100%", 1), ("a/b+c", 1),
    ]


def test_host_spellings_and_profiles(spark, scratch):
    folder = write_log(spark, scratch)
    assert rows(log_counts.subject_host_variants(spark, folder), "subject", "spelling", "hits") == {
        ("beta", "beta.x.test", 4), ("beta", "Beta.x.test", 1), ("beta", "guest@Beta.x.test:8080", 1),
        ("alpha", "alpha.x.test", 3),
    }
    assert rows(log_counts.host_profile(spark, folder), "host", "grp", "hits", "items") == {
        ("beta.x.test", "beta", 4, 4), ("Beta.x.test", "Beta", 2, 2), ("alpha.x.test", "alpha", 3, 3),
    }
    assert rows(log_counts.unknown_subject_hits(spark, folder), "grp", "hits", "example_host") == {
        ("beta", 4, "beta.x.test"), ("Beta", 2, "Beta.x.test"),
    }
    assert rows(log_counts.subject_hits(spark, folder), "subject", "hits", "items") == {("alpha", 3, 3)}
    assert rows(log_counts.item_groups(spark, folder), "item", "n_groups") == {("a", 2)}
    top = rankings.daily_group_top_n(spark, folder, n=1)
    assert rows(top, "grp", "item", "cnt") == {("beta", "a", 1), ("Beta", "a", 1), ("alpha", "%FF", 1)}


@pytest.mark.parametrize("lines,clean", [(["http://a.test/x"], 1), (["-", None], 0), ([], 0)])
def test_ingest_of_only_clean_or_only_invalid_lines(spark, scratch, lines, clean):
    path = f"{scratch}/tables"
    found = outputs.log_ingest_validate(spark, write_log(spark, scratch, lines), out_dir=path)
    assert found.count() == clean
    assert outputs.read_quarantine(spark, path).count() == len(lines) - clean


def test_a_group_function_sees_the_whole_group(spark):
    from collections.abc import Iterator

    import pandas as pd

    def size(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)
        yield pd.DataFrame({"grp": [parts[0]["grp"].iloc[0]], "n": [sum(map(len, parts))]})

    size.__annotations__ = {"frames": Iterator[pd.DataFrame], "return": Iterator[pd.DataFrame]}
    df = spark.range(25_000).select(F.when(F.col("id") % 5 == 0, "b").otherwise("a").alias("grp"), "id")
    found = apply_per_group(df.repartition(8), "grp", size, "grp string, n long")
    assert rows(found, "grp", "n") == {("a", 20_000), ("b", 5_000)}


@pytest.mark.parametrize("bad", [5, -1, None])
def test_rows_outside_the_slices_raise(spark, bad):
    df = spark.createDataFrame([(0, 1, "x"), (bad, 2, "y")], "s int, v int, t string")
    for job in (
        aggregate_max_sum(df, "v", "s", 4, 0),
        aggregate_concat(df, "t", "v", "s", 4, ""),
        slice_profile(df, "s", 4),
    ):
        with pytest.raises(Exception, match="outside 0..3"):
            job.collect()


def test_an_error_bound_no_sketch_meets_is_refused():
    assert hll_log_k(0.01) == 14
    with pytest.raises(ValueError):
        hll_log_k(0.0005)


def test_plans_scan_once_and_do_not_sort_raw_rows(spark, sf0001, capsys):
    pairs.collect_as_map(spark, sf0001).explain()
    assert "SortAggregate" not in capsys.readouterr().out
    log_counts.approx_heavy_hitters(spark, sf0001).explain()
    assert "access_log" not in capsys.readouterr().out  # only the written summaries are read


def test_a_failed_and_repeated_task_stores_no_row_twice(spark, scratch):
    path = f"{scratch}/store.db"
    connect = sinks.SqliteConnector(path)
    for table in ("rows", "parts"):
        sinks.create_table(connect, table, "grp TEXT, cnt INTEGER, shard INTEGER", ["grp"])
    df = spark.createDataFrame([(f"g{i}", i, i % 2) for i in range(40)], "grp string, cnt long, shard int")

    def count(table):
        with sqlite3.connect(path) as conn:
            return conn.execute(f"SELECT count(*), sum(cnt) FROM {table}").fetchone()

    by_row = sinks.RowUpsert(connect, "rows", ["grp"], ["cnt"], 2)

    def fails(row):
        by_row(row)
        if row["cnt"] == 30:
            raise RuntimeError("lost")

    with pytest.raises(Exception, match="lost"):
        df.repartition(4).foreach(fails)
    df.repartition(3).foreach(by_row)
    assert count("rows") == (40, 780)

    broken = df.withColumn("cnt", F.when(F.col("cnt") == 30, F.raise_error(F.lit("lost"))).otherwise(F.col("cnt")))
    with pytest.raises(Exception, match="lost"):
        sinks.upsert_partitions(broken, connect, "parts", ["grp"], ["cnt", "shard"])
    sinks.upsert_partitions(df, connect, "parts", ["grp"], ["cnt", "shard"])
    assert count("parts") == (40, 780)
    read = sinks.read_sharded(spark, connect, "SELECT grp, cnt FROM parts WHERE shard = ?", 2,
                              "grp string, cnt bigint", batch_rows=7)
    assert read.count() == 40 and read.distinct().count() == 40


@pytest.mark.parametrize("job", [outputs.foreach_partition_sink, outputs.foreach_sink])
def test_counts_are_stored_in_the_shared_folder_on_a_cluster(spark, scratch, monkeypatch, job):
    folder = write_log(spark, scratch)
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.test:7077")
    found = job(spark, folder).collect()
    assert sorted(map(tuple, found)) == [
        ("Beta", "a", 1), ("Beta", "a?p=1", 1), ("alpha", "%FF", 1), ("alpha", "100%", 1),
        ("alpha", "a%2Fb+c", 1), ("beta", "a", 1), ("beta", "a#top", 1), ("beta", "caf%C3%A9", 1),
        ("beta", "café", 1),
    ]


def test_rows_and_callbacks_agree_on_the_shard(spark):
    df = spark.createDataFrame([("a", "é", 1), ("", "x", 2), (None, "y", 3), ("b", None, 4)], "g string, i string, n int")
    by_row = sinks.RowUpsert(None, "t", ["g", "i", "n"], [], 64)
    for row in df.withColumn("shard", sinks.key_shard(["g", "i", "n"], 64)).collect():
        assert row["shard"] == by_row.shard_of(row)


def test_a_record_from_the_future_drops_no_hit(spark, scratch):
    """A clock days ahead in the first file; then hits on time, one file at a time, with a restart."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = f"{scratch}/in/access_log.parquet"
    os.makedirs(folder)

    def land(i, hit, arrived):
        names = ["rec_id", "src_file", "line_no", "hit_ts", "arrived_at", "line"]
        stamp = pa.timestamp("us", "UTC")
        table = pa.table([pa.array([i]), pa.array(["f"]), pa.array([i]), pa.array([hit], stamp),
                          pa.array([arrived], stamp), pa.array(["http://a.test/x"])], names)
        pq.write_table(table, f"{folder}/{i}.parquet")
        os.utime(f"{folder}/{i}.parquet", (1_700_000_000 + i,) * 2)

    def run():
        found = streaming.stream_hourly_group_hits(
            spark, f"{scratch}/in", out_dir=f"{scratch}/out", max_files_per_trigger=1)
        return sorted(r["hits"] for r in found.collect())

    minute = dt.timedelta(minutes=1)
    land(0, START + dt.timedelta(days=5), START)
    land(1, START + minute, START + 2 * minute)
    assert run() == [1, 1]
    land(2, START + 3 * minute, START + 4 * minute)
    land(3, START + 5 * minute, START + 6 * minute)
    assert run() == [1, 3]


def test_folded_batches_give_the_same_counts(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(streaming, "BATCHES_PER_BASE", 1)
    once = streaming.stream_word_count(spark, sf0001, out_dir=f"{scratch}/a")
    again = streaming.stream_word_count(spark, sf0001, out_dir=f"{scratch}/a")
    assert spark.read.parquet(f"{scratch}/a/output-bases").count() == 1
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
