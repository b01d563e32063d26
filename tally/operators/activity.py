"""Runs of activity per key, split where a gap is too long.

Rows are first counted per key and fixed slot of time, no wider than the gap. Two rows of one slot are
never further apart than the gap, so a slot always lies inside one run. Only the slots are then put in
order: a key has at most one row per slot, so its busiest hour costs no more than a quiet one, and no task
sorts a key's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST, LAST = "first_ts", "last_ts"


def active_slots(df: DataFrame, key: str, ts: str, gap_minutes: int, **totals: Column) -> DataFrame:
    """Per key and slot of ``gap_minutes``: the first and the last time, and the ``totals``.

    Rows without a key or a time are left out.
    """
    known = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    return known.groupBy(key, F.window(ts, f"{int(gap_minutes)} minutes").alias("slot")).agg(
        F.min(ts).alias(FIRST), F.max(ts).alias(LAST), *[c.alias(name) for name, c in totals.items()]
    )


def _after_gap(key: str, gap_minutes: int) -> tuple[Column, Column]:
    """The last time before a slot, and whether the slot comes more than the gap later."""
    before = F.lag(LAST).over(Window.partitionBy(key).orderBy(FIRST))
    return before, F.col(FIRST) > before + F.make_dt_interval(mins=F.lit(int(gap_minutes)))


def runs(slots: DataFrame, key: str, gap_minutes: int, totals: list[str]) -> DataFrame:
    """Join slots into runs that end before a gap of more than ``gap_minutes``; add up the ``totals``."""
    _, apart = _after_gap(key, gap_minutes)
    ordered = Window.partitionBy(key).orderBy(FIRST)
    marked = slots.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
    numbered = marked.withColumn("run", F.sum("starts").over(ordered))
    return numbered.groupBy(key, "run").agg(
        F.min(FIRST).alias(FIRST), F.max(LAST).alias(LAST), *[F.sum(t).alias(t) for t in totals]
    ).drop("run")


def gaps(slots: DataFrame, key: str, gap_minutes: int) -> DataFrame:
    """The times between runs: ``key, gap_from, gap_until``."""
    before, apart = _after_gap(key, gap_minutes)
    marked = slots.select(key, before.alias("gap_from"), F.col(FIRST).alias("gap_until"), apart.alias("apart"))
    return marked.where("apart").drop("apart")
