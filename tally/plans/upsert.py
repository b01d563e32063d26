"""A running totals table that takes one arrival day at a time.

Layout under the table folder:

* ``counts/<name>/day=<day>/`` per-day counts, staged in one pass over the source for all days
                               that are not merged yet
* ``base/<name>/``             totals up to some day, written now and then
* ``merged/``                  the record of every merged day, and of every base

The totals are the newest base plus the days recorded after it, summed when they are read. A day
therefore costs the size of the day, not that of the totals. Staged counts and bases without a record
were left by a stopped run and are ignored; the next run stages those days again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.commits import add_record, records

COUNTS_SCHEMA = "grp string, item string, cnt bigint, day date"
TOTALS_SCHEMA = "grp string, item string, cnt bigint, last_day date"
RECORD_SCHEMA = "seq int, day date, path string, is_base boolean"
DAYS_PER_BASE = 90


def merge_counts(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Totals after adding counts of some days: counts add up, new keys are inserted.

    Union and aggregate rather than a full outer join: one shuffle, partially aggregated.
    """
    add = batch.select("grp", "item", "cnt", F.col("day").alias("last_day"))
    both = previous.select("grp", "item", "cnt", "last_day").unionByName(add)
    return both.groupBy("grp", "item").agg(
        F.sum("cnt").cast("bigint").alias("cnt"), F.max("last_day").alias("last_day")
    )


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """The totals after all merged days."""
    return _totals(spark, records(spark, f"{path}/merged", RECORD_SCHEMA))


def _totals(spark: SparkSession, log: list) -> DataFrame:
    newest = max((r for r in log if r["is_base"]), key=lambda r: r["seq"], default=None)
    base = (
        spark.read.schema(TOTALS_SCHEMA).parquet(newest["path"])
        if newest else spark.createDataFrame([], TOTALS_SCHEMA)
    )
    later = [r for r in log if not r["is_base"] and (newest is None or r["seq"] > newest["seq"])]
    return merge_counts(base, _merged_counts(spark, later))


def _merged_counts(spark: SparkSession, days: list) -> DataFrame:
    """The counts of merged days, given their records."""
    counts = spark.createDataFrame([], COUNTS_SCHEMA)
    for folder in sorted({r["path"] for r in days}):
        # The days are partitions of the folder, so only theirs are read.
        staged = spark.read.schema(COUNTS_SCHEMA).parquet(folder)
        counts = counts.unionByName(staged.where(F.col("day").isin([r["day"] for r in days if r["path"] == folder])))
    return counts


def late_counts(spark: SparkSession, daily: DataFrame, path: str) -> DataFrame:
    """``day, grp, item, missing``: counts of merged days that came too late for the totals.

    ``missing`` is what ``daily`` (day, grp, item, cnt) has more than was merged, or fewer if it is negative.
    """
    days = [r for r in records(spark, f"{path}/merged", RECORD_SCHEMA) if not r["is_base"]]
    merged = _merged_counts(spark, days).select("day", "grp", "item", (-F.col("cnt")).alias("cnt"))
    now = daily.where(F.col("day").isin([r["day"] for r in days])) if days else daily.limit(0)
    return (
        now.select("day", "grp", "item", "cnt").unionByName(merged)
        .groupBy("day", "grp", "item").agg(F.sum("cnt").cast("bigint").alias("missing"))
        .where("missing != 0")
    )


def merge_daily_counts(
    spark: SparkSession, daily: DataFrame, path: str, last_complete: dt.date | None = None
) -> DataFrame:
    """Merge the days of ``daily`` (day, grp, item, cnt) that the totals lack; return the totals.

    Days are merged in ascending order. A merged day is closed: counts that turn up for it later are not
    added, but :func:`late_counts` reports them. Days after ``last_complete`` are still being written and wait for a
    later call; without it, all days are taken as complete.
    """
    if last_complete is not None:
        daily = daily.where(F.col("day") <= F.lit(last_complete))
    log_path = f"{path}/merged"
    log = records(spark, log_path, RECORD_SCHEMA)
    done = [r["day"] for r in log if not r["is_base"]]
    new = daily.where(~F.col("day").isin(done)) if done else daily
    staged = f"{path}/counts/{uuid.uuid4().hex[:16]}"
    new.write.partitionBy("day").parquet(staged)
    # One row per arrival day: a calendar-bounded list, fine to bring to the driver.
    found = spark.read.schema(COUNTS_SCHEMA).parquet(staged).select("day").distinct().collect()
    seq = max((r["seq"] for r in log), default=-1)
    for day in sorted(r["day"] for r in found):
        seq += 1
        add_record(spark, log_path, RECORD_SCHEMA, (seq, day, staged, False))
    log = records(spark, log_path, RECORD_SCHEMA)
    last_base = max((r["seq"] for r in log if r["is_base"]), default=-1)
    if sum(r["seq"] > last_base for r in log) > DAYS_PER_BASE:
        base = f"{path}/base/{uuid.uuid4().hex[:16]}"
        _totals(spark, log).write.parquet(base)
        add_record(spark, log_path, RECORD_SCHEMA, (seq + 1, None, base, True))
    return read_totals(spark, path)
