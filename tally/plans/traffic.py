"""Traffic over time from the URL access log: levels, ranks from week to week, silences, forecasts.

Each record counts once, at the time of the hit; records without that time are left out. Hits are
counted per hour, week or slot before anything is compared, so what follows grows with the length of the
log and not with its hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.calendar import utc_date
from tally.operators.activity import active_slots, gaps
from tally.operators.dedup import drop_redelivered
from tally.operators.running import running_totals
from tally.operators.urllog import valid_hits
from tally.session import checkpointed
from tally.sources.tables import read_table

_HOUR_MICROS = 3_600_000_000


def timed_hits(spark: SparkSession, data_dir: str, **columns: Column) -> DataFrame:
    """Valid hits with a known time, each record once: ``rec_id`` and the given columns.

    The columns are taken from ``grp``, ``item``, ``hit_ts`` and ``arrived_at`` before copies are
    dropped, so that the shuffle carries no more than they need.
    """
    log = read_table(spark, data_dir, "access_log").where(F.col("hit_ts").isNotNull())
    hits = valid_hits(log, keep=["rec_id", "hit_ts", "arrived_at"])
    return drop_redelivered(hits.select("rec_id", *[c.alias(name) for name, c in columns.items()]))


def _hour(ts: str) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(_HOUR_MICROS))


def _hour_start(hour: Column) -> Column:
    return F.timestamp_micros(hour * F.lit(_HOUR_MICROS))


def _hourly_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per subject and hour, counted in hours since 1970 (UTC)."""
    hits = timed_hits(spark, data_dir, subject=F.lower("grp"), hour=_hour("hit_ts"))
    return hits.groupBy("subject", "hour").agg(F.count(F.lit(1)).alias("hits"))


def _each(first: Column | int, last: Column | int) -> Column:
    """One row for each number from ``first`` to ``last``."""
    ends = [F.lit(x).cast("bigint") for x in (first, last)]
    return F.explode(F.sequence(*ends))


def _every_hour(counts: DataFrame, first: int, last: int) -> DataFrame:
    """Hourly counts with a 0 for each hour from ``first`` to ``last`` in which a subject had no hit."""
    subjects = counts.select("subject").distinct()
    silent = subjects.select("subject", _each(first, last).alias("hour"), F.lit(0).alias("hits"))
    return counts.unionByName(silent).groupBy("subject", "hour").agg(F.sum("hits").alias("hits"))


def subject_traffic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per subject and hour, silent hours included, and the usual number at that time of the day.

    ``usual`` is the exact median over all days of the log; the grid runs from the earliest hit of any
    subject to the latest.
    """
    counts = checkpointed(_hourly_hits(spark, data_dir))
    first, last = counts.agg(F.min("hour"), F.max("hour")).first()
    # Without hits there are no subjects either, so any hours will do.
    grid = _every_hour(counts, first or 0, last or 0)
    same_time = Window.partitionBy("subject", F.col("hour") % 24)  # one row for each day
    return grid.select("subject", _hour_start(F.col("hour")).alias("hour"), "hits",
                       F.median("hits").over(same_time).alias("usual"))


def subject_hits_forecast(spark: SparkSession, data_dir: str, history_days: int = 28) -> DataFrame:
    """Expected hits per subject and hour for the next seven days, and for the last seven as a test.

    Each week is forecast from up to ``history_days`` before it: the subject's mean for that hour of the
    day, times how busy that weekday is beside an average day. ``hits`` are the real hits of the past
    week, null for the coming one.
    """
    counts = checkpointed(_hourly_hits(spark, data_dir).withColumns(
        {"time": F.col("hour") % 24, "day": F.floor(F.col("hour") / 24)}
    ))
    first, last = counts.agg(F.min("day"), F.max("day")).first()
    first, test_week = first or 0, (last or 0) - 6
    weeks = [F.lit(day).cast("bigint") for day in (test_week, test_week + 7)]  # by their first days
    week = F.explode(F.array(*weeks)).alias("week")
    earlier = counts.select("*", week).where("day < week")
    past = earlier.where(F.col("day") >= F.col("week") - history_days)
    sums = lambda name, *keys: past.groupBy("subject", "week", *keys).agg(F.sum("hits").alias(name))
    weekday = (F.col("day") % 7).alias("weekday")
    days = _each(F.col("week"), F.col("week") + 6).alias("day")
    grid = (
        earlier.select("subject", "week").distinct().select("subject", "week", days)
        .select("*", weekday, _each(0, 23).alias("time"))
        .join(sums("time_hits", "time"), ["subject", "week", "time"], "left")
        .join(sums("weekday_hits", weekday), ["subject", "week", "weekday"], "left")
        .join(sums("all_hits"), ["subject", "week"], "left")
        .join(counts.select("subject", "day", "time", "hits"), ["subject", "day", "time"], "left")
    )
    start = F.greatest(F.lit(first), F.col("week") - history_days)
    n_days = F.col("week") - start
    upto = lambda day: F.floor((day - 1 - F.col("weekday")) / 7)  # such weekdays before a day
    average = F.col("all_hits") * (upto(F.col("week")) - upto(start)) / n_days
    # Twenty hits on either side keep a weekday with little history near an average one.
    busy = (F.coalesce("weekday_hits", F.lit(0)) + 20) / (average + 20)
    known = F.when(F.col("week") == test_week, F.coalesce("hits", F.lit(0)))
    return grid.select(
        "subject",
        _hour_start(F.col("day") * 24 + F.col("time")).alias("hour"),
        known.cast("bigint").alias("hits"),
        F.coalesce(F.col("time_hits") / n_days * busy, F.lit(0.0)).alias("forecast"),
    )


def weekly_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's hits and rank within its group, beside those of the week before.

    An item that was hit in either week appears, so newcomers and drop-outs do, also where a week had no
    hits at all. Every ranked row speaks for its own week and for the next one; both sides then meet in
    one aggregate. Weeks start on Monday (UTC).
    """
    day = utc_date("hit_ts")
    monday = F.next_day(F.date_sub(day, 7), "Mon")
    hits = timed_hits(spark, data_dir, week=monday, grp=F.col("grp"), item=F.col("item"))
    counts = hits.groupBy("week", "grp", "item").agg(F.count(F.lit(1)).alias("cnt"))
    listed = counts.withColumns({"list": F.struct("week", "grp"), "one": F.lit(1)})
    ranked = running_totals(listed, "list", [F.col("cnt").desc(), F.col("item").asc()], ["one"])
    none, rank = F.lit(None).cast("bigint"), F.col("one_running").cast("bigint")
    sides = F.array(
        F.struct(F.col("week"), "cnt", F.lit(0).cast("bigint").alias("prev_cnt"),
                 rank.alias("rnk"), none.alias("prev_rnk")),
        F.struct(F.date_add("week", 7).alias("week"), F.lit(0).cast("bigint").alias("cnt"),
                 F.col("cnt").alias("prev_cnt"), none.alias("rnk"), rank.alias("prev_rnk")),
    )
    both = checkpointed(ranked.select("grp", "item", F.inline(sides)).groupBy("week", "grp", "item").agg(
        *[F.max(c).alias(c) for c in ("cnt", "prev_cnt", "rnk", "prev_rnk")]
    ))
    first, last = both.where("cnt > 0").agg(F.min("week"), F.max("week")).first()
    return both.where((F.col("week") > F.lit(first)) & (F.col("week") <= F.lit(last)))


def shared_silences(spark: SparkSession, data_dir: str, gap_minutes: int = 60,
                    bin_hours: int = 24) -> DataFrame:
    """Times in which two subjects both had no hits for more than ``gap_minutes``.

    A silence is entered in every bin of time that it touches, and only silences of one bin are compared.
    An overlap counts in the bin where it begins, so it appears once.
    """
    hits = timed_hits(spark, data_dir, subject=F.lower("grp"), hit_ts=F.col("hit_ts"))
    silences = gaps(active_slots(hits, "subject", "hit_ts", gap_minutes), "subject", gap_minutes)
    in_bin = lambda ts: F.floor(F.unix_micros(ts) / F.lit(bin_hours * _HOUR_MICROS))
    bins = F.explode(F.sequence(in_bin("gap_from"), in_bin("gap_until")))
    binned = checkpointed(silences.select("subject", "gap_from", "gap_until", bins.alias("bin")))
    a, b = binned.alias("a"), binned.alias("b")
    begins, ends = F.greatest("a.gap_from", "b.gap_from"), F.least("a.gap_until", "b.gap_until")
    pairs = a.join(b, (F.col("a.bin") == F.col("b.bin")) & (F.col("a.subject") < F.col("b.subject"))
                   & (begins < ends) & (in_bin(begins) == F.col("a.bin")))
    return pairs.select(F.col("a.subject").alias("subject_a"), F.col("b.subject").alias("subject_b"),
                        begins.alias("silent_from"), ends.alias("silent_until"))
