"""Visits of users, kept up to date while their events stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.activity import FIRST, LAST
from tally.plans.users import QUIET_MINUTES, TOTALS, user_slots, visits_of
from tally.session import new_output_dir
from tally.streaming.jobs import folded_batches, run_available, stream_table

EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
SLOTS_SCHEMA = (
    "user_id bigint, slot struct<start:timestamp_ntz,end:timestamp_ntz>, "
    f"{FIRST} timestamp_ntz, {LAST} timestamp_ntz, events bigint, purchases bigint"
)


def stream_user_visits(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None,
                       quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """The visits of all events that have streamed in so far, equal to those of the stored table.

    Each micro-batch writes the slots of time in which its events make users active. Slots of several
    batches add up, whatever order the events come in, so the stream itself needs no state and leaves out
    no late event. Visits are joined from the slots on reading, the ones still going on included.
    """
    root = out_dir or new_output_dir(spark, "stream_user_visits")
    output = f"{root}/output"
    events = stream_table(spark, data_dir, "events", EVENTS_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        user_slots(batch, quiet_minutes).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    run_available(events.writeStream.foreachBatch(write), f"{root}/checkpoint", spark)
    merged = {FIRST: F.min(FIRST), LAST: F.max(LAST)} | {t: F.sum(t) for t in TOTALS}
    return visits_of(folded_batches(spark, output, ["user_id", "slot"], merged, SLOTS_SCHEMA), quiet_minutes)
