"""Alerts for subjects that fall silent, raised while the access log streams in.

A subject's hits are kept as runs without a silence: first hit, last hit and number of hits. A run ends in
an alert as soon as the clock of the log, the latest hit of any subject, has moved on far enough that no hit
can turn up any more that would continue it. A timer wakes the subject's state for that, so the alert does
not wait for its next hit.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tally.operators.urllog import valid_hits
from tally.session import new_output_dir
from tally.sources.commits import read_or_empty
from tally.sources.tables import ACCESS_LOG_SCHEMA
from tally.streaming.jobs import run_available, stream_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SILENCE_MS = 60 * 60_000
LATE_MS = 10 * 60_000  # hits that arrive later than this do not count
WATERMARK_MS = LATE_MS + 1  # Spark drops rows at the watermark; a hit just in time must stay
ALERT_SCHEMA = "subject string, silent_since_us bigint, hits bigint"
RUNS_SCHEMA = "first array<bigint>, last array<bigint>, hits array<bigint>"


def join_runs(runs: list[tuple[int, int, int]], silence_us: int) -> list[tuple[int, int, int]]:
    """Join runs ``(first, last, hits)`` that are no more than a silence apart."""
    joined: list[tuple[int, int, int]] = []
    for first, last, hits in sorted(runs):
        if joined and first - joined[-1][1] <= silence_us:
            begin, end, before = joined.pop()
            first, last, hits = begin, max(end, last), before + hits
        joined.append((first, last, hits))
    return joined


def _runs_of(times: pd.Series, silence_us: int) -> list[tuple[int, int, int]]:
    times = times.sort_values()
    own = times.groupby((times.diff() > silence_us).cumsum()).agg(["min", "max", "size"])
    return [tuple(map(int, run)) for run in own.itertuples(index=False)]


def alert_when_silent(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a subject's new hits to its runs; yield those that have ended and time the next one's end."""
    runs = list(zip(*state.get)) if state.exists else []
    if not state.hasTimedOut:
        for frame in frames:
            runs = join_runs(runs + _runs_of(frame["us"], SILENCE_MS * 1000), SILENCE_MS * 1000)
    # The watermark at which the clock has passed a run's last hit by the silence and the time for late hits.
    due = lambda run: run[1] // 1000 + SILENCE_MS + LATE_MS - WATERMARK_MS
    now = state.getCurrentWatermarkMs()
    ended = [run for run in runs if due(run) < now]
    still = [run for run in runs if due(run) >= now]
    if still:
        state.update(tuple(list(values) for values in zip(*still)))
        state.setTimeoutTimestamp(min(map(due, still)))
    elif state.exists:
        state.remove()
    if ended:
        yield pd.DataFrame({
            "subject": key[0], "silent_since_us": [last for _, last, _ in ended], "hits": [n for _, _, n in ended],
        })


def stream_silence_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert for each time that a subject had no hit for an hour: since when, and its hits before that.

    Counted are hits that arrive at most ten minutes after they happened, each record once. An alert is
    raised once any subject has a hit more than 70 minutes after the silent subject's last one. Alerts are
    appended to a table whose commit log takes every batch once.
    """
    root = out_dir or new_output_dir(spark, "stream_silence_alerts")
    log = stream_table(spark, data_dir, "access_log", ACCESS_LOG_SCHEMA, max_files_per_trigger)
    delay = F.unix_micros("arrived_at") - F.unix_micros("hit_ts")
    hits = valid_hits(log.where(delay.between(0, LATE_MS * 1000)), keep=["rec_id", "hit_ts"])
    once = (
        hits.select("rec_id", "hit_ts", F.lower("grp").alias("subject"), F.unix_micros("hit_ts").alias("us"))
        .withWatermark("hit_ts", f"{WATERMARK_MS} milliseconds")
        .dropDuplicates(["rec_id", "hit_ts"])
    )
    alerts = once.select("subject", "hit_ts", "us").groupBy("subject").applyInPandasWithState(
        alert_when_silent, ALERT_SCHEMA, RUNS_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    output = f"{root}/output"
    run_available(alerts.writeStream.outputMode("append").format("parquet").option("path", output),
                  f"{root}/checkpoint", spark)
    return read_or_empty(spark, output, ALERT_SCHEMA).select(
        "subject", F.timestamp_micros("silent_since_us").alias("silent_since"), "hits"
    )
