"""What users do, from the table of events: visits, and the click that led to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.activity import FIRST, LAST, active_slots, runs
from tally.sources.tables import read_table

QUIET_MINUTES = 30
TOTALS = ["events", "purchases"]


def user_slots(events: DataFrame, quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """The slots of time in which a user was active, with the events and purchases of each."""
    bought = F.when(F.col("event_type") == "purchase", True)
    return active_slots(events, "user_id", "ts", quiet_minutes,
                        events=F.count(F.lit(1)), purchases=F.count(bought))


def visits_of(slots: DataFrame, quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """Visits from the active slots of users; they end before more than ``quiet_minutes`` without events."""
    return runs(slots, "user_id", quiet_minutes, TOTALS).select(
        "user_id", F.col(FIRST).alias("visit_start"), F.col(LAST).alias("visit_end"), *TOTALS
    )


def user_visits(spark: SparkSession, data_dir: str, quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """Each user's events grouped into visits, with the events and purchases of each.

    Events without a user or a time belong to no visit. ``tally.streaming.visits`` keeps the same visits up
    to date while events arrive.
    """
    events = read_table(spark, data_dir, "events").select("user_id", "ts", "event_type")
    return visits_of(user_slots(events, quiet_minutes), quiet_minutes)


def purchase_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the latest click of the same user before it, or nulls if there is none.

    A user's events are cut into hours. Within an hour the click is carried forward in time order; where an
    hour has none before the purchase, the last click of the user's earlier hours counts. A very active user
    is thus spread over as many tasks as there are hours.
    """
    events = read_table(spark, data_dir, "events").where(F.col("event_type").isin("purchase", "click"))
    bought = F.col("event_type") == "purchase"
    placed = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    no_click = F.lit(None).cast("struct<click_ts:timestamp_ntz,click_id:bigint>")
    unplaced = events.where(bought & ~placed).select("event_id", "user_id", "ts", "value", no_click.alias("click"))

    known = events.where(placed).select(
        "event_id", "user_id", "ts", "value", bought.alias("bought"),
        F.when(~bought, F.struct(F.col("ts").alias("click_ts"), F.col("event_id").alias("click_id"))).alias("click"),
        F.window("ts", "1 hour")["start"].alias("hour"),
    )
    # Purchases come before clicks of the same instant, which are not before them.
    before = (
        Window.partitionBy("user_id", "hour").orderBy("ts", F.desc("bought"), "event_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within = known.withColumn("click", F.last("click", ignorenulls=True).over(before)).where("bought")
    earlier_hours = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = known.groupBy("user_id", "hour").agg(F.max("click").alias("own")).select(
        "user_id", "hour", F.last("own", ignorenulls=True).over(earlier_hours).alias("carried")
    )
    found = within.join(carried, ["user_id", "hour"], "left").select(
        "event_id", "user_id", "ts", "value", F.coalesce("click", "carried").alias("click")
    )
    return found.unionByName(unplaced).select(
        "event_id", "user_id", "ts", "value", "click.click_id", "click.click_ts"
    )
