"""Visits, last clicks, order subtotals and phrases on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os

from tally.plans import phrases, users
from tally.streaming.visits import EVENTS_SCHEMA


def at(minute: float) -> dt.datetime:
    return dt.datetime(2026, 3, 8, 1, 0) + dt.timedelta(minutes=minute)


def write_events(spark, folder, rows):
    """Made-up events ``(id, minute, user, type)``."""
    full = [(i, None if m is None else at(m), u, kind, 1.0, None) for i, m, u, kind in rows]
    spark.createDataFrame(full, EVENTS_SCHEMA).write.parquet(f"{folder}/events.parquet")
    return folder


def test_a_visit_ends_after_more_than_thirty_minutes(spark, scratch):
    data = write_events(spark, scratch, [
        (1, 0, 1, "view"), (2, 30, 1, "purchase"), (3, 60, 1, "Purchase"), (4, 90.0001, 1, "purchase"),
        (4, 90.0001, 1, "purchase"), (5, 0, 2, None), (6, None, 2, "view"), (7, 5, None, "view"),
    ])
    got = sorted(tuple(r) for r in users.user_visits(spark, data).collect())
    assert got == [(1, at(0), at(60), 3, 1), (1, at(90.0001), at(90.0001), 2, 2), (2, at(0), at(0), 1, 0)]


def test_last_click_is_strictly_earlier(spark, scratch):
    data = write_events(spark, scratch, [
        (1, 0, 1, "click"), (3, 0, 1, "click"), (2, 0, 1, "click"), (10, 0, 1, "purchase"), (11, 1, 1, "purchase"),
        (12, 5000, 1, "purchase"), (4, 5000, 1, "click"), (13, 5001, 1, "purchase"), (13, 5001, 1, "purchase"),
        (5, 1, None, "click"), (14, 2, None, "purchase"), (15, None, 1, "purchase"), (16, 9, 2, "purchase"),
    ])
    got = sorted((r["event_id"], r["click_id"]) for r in users.purchase_last_click(spark, data).collect())
    assert got == [(10, None), (11, 3), (12, 3), (13, 4), (13, 4), (14, None), (15, None), (16, None)]


def write_lines(spark, folder, files):
    rows = [(i, name, i, line) for i, (name, line) in enumerate(files)]
    schema = "line_id bigint, file_name string, line_no bigint, line string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/text_lines.parquet")
    return folder


def test_lift_counts_pairs_below_the_threshold(spark, scratch):
    data = write_lines(spark, scratch, [("f", "A b, a-b"), ("f", "c"), ("f", ""), ("g", "...")])
    got = {tuple(r) for r in phrases.word_pair_associations(spark, data, least=2).collect()}
    assert got == {("a", "b", 2, 1.5)}


def test_wordless_files_count_among_all(spark, scratch):
    data = write_lines(spark, scratch, [("f", "x x y"), ("g", "y"), ("h", "--")])
    got = {(r["file_name"], r["word"]): (r["score"], r["rnk"])
           for r in phrases.distinctive_words_per_file(spark, data).collect()}
    assert got == {("f", "x"): (2.197225, 1), ("f", "y"): (0.405465, 2), ("g", "y"): (0.405465, 1)}
