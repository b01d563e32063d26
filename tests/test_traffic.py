"""Traffic jobs on small made-up logs: silent hours, weeks without hits, late records, forecasts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tally.plans import restated, traffic
from tests.test_log_timing import ts, write_log

FILE = "incoming/d/col-001/a.log"


def hits(*rows):
    """Made-up records ``(subject/item, hit time, arrival time)``, each delivered twice."""
    out = [(i, FILE, i, hit, arrived or hit, f"http://{path}") for i, (path, hit, arrived) in enumerate(rows)]
    return out + out[:1]


def local(t: dt.datetime) -> dt.datetime:
    return t.astimezone().replace(tzinfo=None)


def test_silent_hours_count_in_the_usual_level(spark, scratch):
    data = write_log(spark, scratch, hits(
        ("a.x/i", ts(2, 10), None), ("A.x/i", ts(2, 10, 5), None), ("a.x/j", ts(3, 10, 59), None),
        ("b.x/i", ts(4, 11), None), ("a.x/i", None, ts(9, 1)), ("nohost", ts(9, 1), None),
    ))
    got = {(r["subject"], r["hour"]): (r["hits"], r["usual"])
           for r in traffic.subject_traffic_baseline(spark, data).collect()}
    assert len(got) == 2 * 50  # from 10:00 on the 2nd to 11:00 on the 4th, for both subjects
    assert got["a", local(ts(2, 10))] == (2, 1.0) and got["a", local(ts(4, 10))] == (0, 1.0)
    assert got["b", local(ts(4, 11))] == (1, 0.0) and got["b", local(ts(3, 12))] == (0, 0.0)
    assert got["a", local(ts(3, 11))] == (0, 0.0)


def test_ranks_after_a_week_without_hits(spark, scratch):
    data = write_log(spark, scratch, hits(
        ("a.x/i", ts(2, 0), None), ("a.x/j", ts(8, 23, 59), None), ("a.x/j", ts(3, 1), None),
        ("a.x/k", ts(16, 0), None),
    ))
    got = {(r["week"].day, r["item"]): tuple(r)[3:] for r in traffic.weekly_rank_changes(spark, data).collect()}
    assert got == {(9, "i"): (0, 1, None, 2), (9, "j"): (0, 2, None, 1), (16, "k"): (1, 0, 1, None)}


def test_each_shared_silence_appears_once(spark, scratch):
    data = write_log(spark, scratch, hits(
        # Subject a is silent for four days; b twice within them; c for exactly an hour, which is no silence.
        ("a.x/i", ts(2, 0), None), ("a.x/i", ts(6, 0), None),
        ("b.x/i", ts(1, 20), None), ("b.x/i", ts(2, 5), None), ("b.x/i", ts(7, 0), None),
        ("c.x/i", ts(3, 5), None), ("c.x/i", ts(3, 6), None),
    ))
    got = sorted(tuple(r) for r in traffic.shared_silences(spark, data).collect())
    assert got == [("a", "b", local(ts(2, 0)), local(ts(2, 5))), ("a", "b", local(ts(2, 5)), local(ts(6, 0)))]


def test_an_arrival_day_can_run_again(spark, scratch):
    table = os.path.join(scratch, "table")
    day = lambda n: dt.date(2026, 3, n)
    counts = lambda *rows: spark.createDataFrame(rows, "arrival_day date, hit_day date, grp string, hits bigint")
    show = lambda df: {(r["hit_day"].day, r["grp"]): tuple(r)[2:] for r in df.collect()}
    early = restated.enter_arrival_days(spark, counts((day(2), day(2), "a", 3)), table)
    assert show(early) == {(2, "a"): (3, 3, None)}
    # The 2nd was run before it ended; its next run replaces it. Hits of the 2nd also come on the 4th.
    both = counts((day(2), day(2), "a", 5), (day(4), day(2), "a", 1), (day(4), day(3), "b", 2), (day(4), day(5), "c", 1))
    expected = {(2, "a"): (5, 6, day(4)), (3, "b"): (0, 2, day(4)), (5, "c"): (1, 1, None)}
    for _ in range(2):
        assert show(restated.enter_arrival_days(spark, both, table)) == expected
    # What a stopped run left without a record is ignored.
    counts((day(4), day(2), "a", 9)).write.partitionBy("arrival_day").parquet(f"{table}/counts/run=stopped")
    assert show(restated.restated_totals(spark, table)) == expected


def test_forecast_beats_the_week_before(spark, sf001):
    rows = traffic.subject_hits_forecast(spark, sf001)
    known = rows.where(F.col("hits").isNotNull())
    error = known.agg(F.sum(F.abs(F.col("forecast") - F.col("hits")))).first()[0]
    counts = traffic.subject_traffic_baseline(spark, sf001).select("subject", "hour", F.col("hits").alias("before"))
    week_before = counts.withColumn("hour", F.col("hour") + F.expr("INTERVAL 168 HOURS"))
    naive = known.join(week_before, ["subject", "hour"], "left").agg(
        F.sum(F.abs(F.coalesce("before", F.lit(0)) - F.col("hits")))
    ).first()[0]
    assert error < naive
    assert rows.where("forecast is null or forecast < 0").count() == 0
    per_subject = rows.groupBy("subject").agg(F.count("*").alias("n"), F.count("hits").alias("known"))
    assert {(r["n"], r["known"]) for r in per_subject.collect()} == {(336, 168)}


def test_empty_log(spark, scratch):
    data = write_log(spark, scratch, [])
    for job in (traffic.subject_traffic_baseline, traffic.weekly_rank_changes, traffic.shared_silences,
                traffic.subject_hits_forecast, restated.daily_totals_restated):
        assert job(spark, data).collect() == [], job.__name__
