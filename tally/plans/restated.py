"""Daily hits per group as first published, and as corrected by records that arrive later.

The totals live in a table that takes one arrival day at a time:

* ``counts/run=<name>/arrival_day=<day>/`` what each arrival day added to each day of hits
* ``days/``                                which run holds an arrival day; the newest record counts

An arrival day that is run again replaces what it added before, so nothing counts twice, and a day that was
run too early is put right by its next run. Counts without a record were left by a stopped run and are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.calendar import utc_date
from tally.plans.traffic import timed_hits
from tally.session import new_output_dir
from tally.sources.commits import add_record, read_or_empty, records

COUNTS_SCHEMA = "hit_day date, grp string, hits bigint, run string, arrival_day date"
RECORD_SCHEMA = "seq int, arrival_day date, run string"


def enter_arrival_days(spark: SparkSession, counts: DataFrame, path: str) -> DataFrame:
    """Enter counts (``arrival_day, hit_day, grp, hits``) in the table at ``path``; return its totals.

    The counts are written in one pass and entered day by day, in ascending order.
    """
    run = uuid.uuid4().hex[:16]
    folder = f"{path}/counts/run={run}"
    counts.select("hit_day", "grp", "hits", "arrival_day").write.partitionBy("arrival_day").parquet(folder)
    written = read_or_empty(spark, folder, "arrival_day date").distinct().collect()  # a row for each day
    seq = max((r["seq"] for r in records(spark, f"{path}/days", RECORD_SCHEMA)), default=-1)
    for seq, day in enumerate(sorted(r["arrival_day"] for r in written), seq + 1):
        add_record(spark, f"{path}/days", RECORD_SCHEMA, (seq, day, run))
    return restated_totals(spark, path)


def restated_totals(spark: SparkSession, path: str) -> DataFrame:
    """Per day of hits and group: hits published at the day's end, all hits, and the last day that added any."""
    entered = read_or_empty(spark, f"{path}/days", RECORD_SCHEMA)
    newest = entered.groupBy("arrival_day").agg(F.max_by("run", "seq").alias("run"))
    counts = read_or_empty(spark, f"{path}/counts", COUNTS_SCHEMA)
    late = F.col("arrival_day") > F.col("hit_day")
    return counts.join(newest, ["run", "arrival_day"], "left_semi").groupBy("hit_day", "grp").agg(
        F.sum(F.when(late, 0).otherwise(F.col("hits"))).cast("bigint").alias("published"),
        F.sum("hits").cast("bigint").alias("corrected"),
        F.max(F.when(late, F.col("arrival_day"))).alias("last_change"),
    )


def daily_totals_restated(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Enter every arrival day of the access log in the table and return its totals.

    With ``table_dir``, later calls add to the same table; without it, each call starts a new one.
    """
    hits = timed_hits(spark, data_dir, arrival_day=utc_date("arrived_at"), hit_day=utc_date("hit_ts"),
                      grp=F.col("grp"))
    counts = hits.groupBy("arrival_day", "hit_day", "grp").agg(F.count(F.lit(1)).alias("hits"))
    return enter_arrival_days(spark, counts, table_dir or new_output_dir(spark, "restated_totals"))
