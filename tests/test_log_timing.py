"""Event-hour and arrival-day jobs on small made-up logs: lateness boundaries, copies, nulls."""

from __future__ import annotations

import datetime as dt
import os

from tally.plans import log_counts
from tally.sources.tables import ACCESS_LOG_SCHEMA

UTC = dt.timezone.utc


def ts(day: int, hour: int, minute: int = 0, second: int = 0, micro: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, second, micro, tzinfo=UTC)


def write_log(spark, folder: str, rows) -> str:
    """Write made-up log records as the ``access_log`` table of a new data folder."""
    spark.createDataFrame(rows, ACCESS_LOG_SCHEMA).write.parquet(
        os.path.join(folder, "access_log.parquet")
    )
    return folder


# Made-up records: hits in the 10:00 hour of 2 March, arriving around the 13:00 deadline.
URL = "http://dataops.example.test/vidra"
ROWS = [
    (1, "incoming/d/col-001/a.log", 1, ts(2, 10, 5), ts(2, 10, 6), URL),
    (2, "incoming/d/col-001/a.log", 2, ts(2, 10, 59), ts(2, 12, 59, 59, 999999), URL),
    (3, "incoming/d/col-002/a.log", 1, ts(2, 10, 30), ts(2, 13), URL),
    (3, "incoming/d/col-002/a.log", 1, ts(2, 10, 30), ts(2, 13), URL),
    (4, "incoming/d/col-003/a.log", 1, None, ts(2, 11), URL),
    (5, "incoming/d/col-003/a.log", 2, ts(2, 10, 1), ts(3, 9), "http://dataops.example.test/"),
    (6, "incoming/d/col-004/a.log", 1, ts(2, 23, 0), ts(3, 0, 30), None),
]


def test_hourly_trend_counts_up_to_the_deadline_and_reports_later_rows(spark, scratch):
    data = write_log(spark, scratch, ROWS)
    got = {
        (r["grp"], r["item"], r["window_start"]): (r["hits"], r["late"])
        for r in log_counts.hourly_item_trend(spark, data).collect()
    }
    # Collected timestamps are naive local times of the Python process.
    hour = ts(2, 10).astimezone().replace(tzinfo=None)
    # Records 1 and 2 arrive before 13:00; record 3 (delivered twice) arrives at 13:00, late.
    # Record 4 has no hit time; record 5 has an empty item; record 6 has no line.
    assert got == {("dataops", "vidra", hour): (2, 1), ("dataops", "", hour): (0, 1)}


def test_late_arrival_profile_per_arrival_day(spark, scratch):
    data = write_log(spark, scratch, ROWS)
    got = {r["arrival_day"].day: r for r in log_counts.late_arrival_profile(spark, data).collect()}
    assert set(got) == {2, 3}
    first = got[2]
    # Day 2: records 1-4 once each; 2 (just over 2 h) and 3 (2 h 30 min) are late; 4 has no hit time.
    assert (first["records"], first["late"], first["no_hit_ts"]) == (4, 2, 1)
    assert first["late_collectors"] == ["col-001", "col-002"]
    assert abs(first["max_delay_hours"] - 2.5) < 1e-9
    second = got[3]
    # Day 3: record 5 (almost 23 h late) and record 6 (1 h 30 min late).
    assert (second["records"], second["late"], second["no_hit_ts"]) == (2, 2, 0)
    assert second["late_collectors"] == ["col-003", "col-004"]
