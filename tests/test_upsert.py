"""The running totals table: new days, re-runs, and stops at any point."""

from __future__ import annotations

import datetime as dt

import pytest

from tally.plans import upsert
from tally.plans.upsert import merge_counts, merge_daily_counts

DAY = dt.date(2026, 3, 1)


def daily(spark, days):
    rows = [(DAY + dt.timedelta(i), g, x, c) for i in days for g, x, c in (("a", "x", i + 1), ("b", f"y{i}", 1))]
    return spark.createDataFrame(rows, "day date, grp string, item string, cnt bigint")


def totals(df):
    return {(r["grp"], r["item"]): (r["cnt"], (r["last_day"] - DAY).days) for r in df.collect()}


def expected(days):
    return {("a", "x"): (sum(i + 1 for i in days), max(days))} | {("b", f"y{i}"): (1, i) for i in days}


def test_days_that_land_later_are_merged_once(spark, scratch):
    assert totals(merge_daily_counts(spark, daily(spark, [0, 1]), scratch + "/t")) == expected([0, 1])
    assert totals(merge_daily_counts(spark, daily(spark, [0, 1, 2]), scratch + "/t")) == expected([0, 1, 2])
    assert totals(merge_daily_counts(spark, daily(spark, [0, 1, 2]), scratch + "/t")) == expected([0, 1, 2])


def test_stop_while_staging_and_between_a_merge_and_its_record(spark, scratch, monkeypatch):
    table = scratch + "/t"
    # What a stop leaves while counts are staged: a folder with one of the days and no record.
    daily(spark, [0]).write.partitionBy("day").parquet(table + "/counts/stopped")
    spark.createDataFrame([], "grp string").write.text(table + "/counts/empty")
    add, calls = upsert.add_record, []

    def stops(*args):
        if len(calls) == 1:
            raise RuntimeError("stopped")
        calls.append(args)
        add(*args)

    monkeypatch.setattr(upsert, "add_record", stops)
    with pytest.raises(RuntimeError):
        merge_daily_counts(spark, daily(spark, [0, 1, 2]), table)
    assert totals(upsert.read_totals(spark, table)) == expected([0])
    monkeypatch.setattr(upsert, "add_record", add)
    assert totals(merge_daily_counts(spark, daily(spark, [0, 1, 2]), table)) == expected([0, 1, 2])


def test_an_unfinished_day_waits_and_late_counts_are_reported(spark, scratch):
    table, grown = scratch + "/t", DAY + dt.timedelta(1)
    first = merge_daily_counts(spark, daily(spark, [0, 1]), table, last_complete=DAY)
    assert totals(first) == expected([0])
    more = daily(spark, [0, 1, 2]).unionByName(
        spark.createDataFrame([(DAY, "c", "late", 4)], "day date, grp string, item string, cnt bigint"))
    assert totals(merge_daily_counts(spark, more, table, last_complete=grown)) == expected([0, 1])
    assert [tuple(r) for r in upsert.late_counts(spark, more, table).collect()] == [(DAY, "c", "late", 4)]
    assert upsert.late_counts(spark, daily(spark, [0]), scratch + "/none").count() == 0


def test_a_new_base_keeps_the_totals(spark, scratch, monkeypatch):
    monkeypatch.setattr(upsert, "DAYS_PER_BASE", 2)
    assert totals(merge_daily_counts(spark, daily(spark, [0, 1, 2]), scratch + "/t")) == expected([0, 1, 2])
    assert totals(merge_daily_counts(spark, daily(spark, range(4)), scratch + "/t")) == expected(range(4))
    assert any(r["is_base"] for r in upsert.records(spark, scratch + "/t/merged", upsert.RECORD_SCHEMA))


def test_merge_adds_and_inserts(spark):
    prev = spark.createDataFrame([("a", "x", 2, DAY)], upsert.TOTALS_SCHEMA)
    batch = spark.createDataFrame([("a", "x", 3, DAY + dt.timedelta(1)), ("b", "y", 1, DAY)], upsert.COUNTS_SCHEMA)
    assert totals(merge_counts(prev, batch)) == {("a", "x"): (5, 1), ("b", "y"): (1, 0)}
    assert totals(merge_counts(prev, batch.limit(0))) == {("a", "x"): (2, 0)}
