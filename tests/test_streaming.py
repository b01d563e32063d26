"""Streaming jobs: batching and a stop and restart do not change the final result."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest

from tally.plans import sql_text
from tally.streaming import jobs as streaming
from tally.streaming.silences import SILENCE_MS, join_runs, stream_silence_alerts
from tally.streaming.visits import stream_user_visits
from tests.compare import diff, duck_rows, duckdb_over, spark_rows


def land(source: str, folder: str, name: str, parts: int, first: int, last: int) -> None:
    """Copy slices ``first..last-1`` of ``parts`` equal slices of a table, in stored order,
    as files of ``<folder>/<name>.parquet/``; later slices get later modification times."""
    table = pq.read_table(source)
    size = -(-table.num_rows // parts)
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for i in range(first, last):
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        stamp = 1_700_000_000 + i
        os.utime(path, (stamp, stamp))


@pytest.fixture()
def landing(scratch):
    return os.path.join(scratch, "landing")


def _duck_over_landing(landing: str, name: str):
    con = duckdb_over_landing(landing, name)
    return con


def duckdb_over_landing(landing: str, name: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{landing}/{name}.parquet/*.parquet')")
    return con


def test_visits_in_small_batches_and_restart(spark, sf0001, landing, scratch, monkeypatch):
    monkeypatch.setattr(streaming, "BATCHES_PER_BASE", 3)
    source, out = os.path.join(sf0001, "events.parquet"), os.path.join(scratch, "out")
    land(source, landing, "events", 8, 0, 5)
    stream_user_visits(spark, landing, out_dir=out, max_files_per_trigger=1)
    land(source, landing, "events", 8, 5, 8)
    final = stream_user_visits(spark, landing, out_dir=out, max_files_per_trigger=1)
    assert diff(spark_rows(final), duck_rows(duckdb_over_landing(landing, "events"), sql_text("user_visits"))) == ""


def test_silence_alerts_in_small_batches_and_restart(spark, sf001, landing, scratch):
    from importlib import resources

    sql = resources.files("tally.streaming").joinpath("silence_alerts.sql").read_text()
    source, out = os.path.join(sf001, "access_log.parquet"), os.path.join(scratch, "out")
    land(source, landing, "access_log", 12, 0, 5)
    first = spark_rows(stream_silence_alerts(spark, landing, out_dir=out, max_files_per_trigger=1))
    assert diff(first, duck_rows(duckdb_over_landing(landing, "access_log"), sql)) == ""
    land(source, landing, "access_log", 12, 5, 12)
    final = stream_silence_alerts(spark, landing, out_dir=out, max_files_per_trigger=1)
    assert diff(spark_rows(final), duck_rows(duckdb_over_landing(landing, "access_log"), sql)) == ""


def test_runs_join_up_to_a_silence_apart():
    hour = SILENCE_MS * 1000
    runs = [(hour * 5, hour * 5, 1), (0, 10, 2), (hour + 10, hour + 20, 3), (2 * hour + 21, 2 * hour + 30, 4)]
    assert join_runs(runs, hour) == [(0, hour + 20, 5), (2 * hour + 21, 2 * hour + 30, 4), (hour * 5, hour * 5, 1)]
