"""Jobs that write: text exports, per-group folders, external stores and log tables.

Each job writes under a new folder (by default below the session's shared
``spark.checkpoint.dir``), fails if its target exists, and returns a DataFrame that
reads back what it wrote.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tally.functions.calendar import utc_date
from tally.operators.dedup import drop_redelivered
from tally.operators.positions import dense_positions
from tally.operators.ranking import top_n_per_group
from tally.operators import sinks
from tally.operators.urllog import group_item_counts, parse_lines, valid_hits
from tally.plans.rankings import by_hits, item_popularity_of
from tally.plans.upsert import merge_daily_counts
from tally.session import checkpointed, local_path, new_output_dir
from tally.sources.tables import ACCESS_LOG_SCHEMA, log_lines, read_table
from tally.sources.text import scan_grouped_text

_ITEM_LINE = r"(?s)^\((.*),(\d+)\)$"


def count_line(grp: str = "grp", item: str = "item", cnt: str = "cnt"):
    """``((grp,item),cnt)``, unescaped."""
    return sinks.tuple_line("((", F.col(grp), ",", F.col(item), "),", F.col(cnt), ")")


def group_top_n_export(spark: SparkSession, data_dir: str, n: int = 3,
                       out_dir: str | None = None) -> DataFrame:
    """Write every (grp, item) count as text, one folder per group; return the top ``n``.

    The counts are checkpointed once and feed both the export and the ranking, so the
    log is scanned a single time.
    """
    path = out_dir or new_output_dir(spark, "group_counts")
    counts = checkpointed(group_item_counts(log_lines(spark, data_dir)))
    sinks.write_lines_per_group(counts, "grp", count_line(), path)
    return top_n_per_group(counts, ["grp"], by_hits(), n).select("grp", "item", "cnt", "rnk")


def grouped_text_sink(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Write (grp, item) counts as ``((grp,item),cnt)`` lines per group folder; read back."""
    path = out_dir or new_output_dir(spark, "grouped_text")
    counts = group_item_counts(log_lines(spark, data_dir))
    sinks.write_lines_per_group(counts, "grp", count_line(), path)
    return scan_grouped_text(spark, path, "grp")


def text_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write item popularity as sorted ``(item,cnt)`` lines; read back with positions.

    The sorted counts are range-partitioned, so part files follow the sort order. Read
    back, each line is parsed (the count is the digits after the last comma) and numbered
    in that same order.
    """
    path = out_dir or new_output_dir(spark, "item_popularity")
    counts = item_popularity_of(log_lines(spark, data_dir))
    sinks.write_lines(counts, sinks.tuple_line("(", F.col("item"), ",", F.col("cnt"), ")"), path)
    lines = spark.read.schema("line string").option("lineSep", "\n").text(path)
    parsed = lines.select(
        "line",
        F.regexp_extract("line", _ITEM_LINE, 1).alias("item"),
        F.regexp_extract("line", _ITEM_LINE, 2).cast("bigint").alias("cnt"),
    )
    return dense_positions(parsed, by_hits()).select("pos", "line")


def _shared_store(spark: SparkSession, label: str) -> sinks.SqliteShards:
    """A new, empty store under the session's shared folder, which must be a mounted one."""
    folder = local_path(new_output_dir(spark, label))
    if "://" in folder:
        raise RuntimeError(
            f"SQLite cannot write to {folder}; pass connect= for a database every executor can reach"
        )
    os.makedirs(folder)
    return sinks.SqliteShards(folder, _STORE_SHARDS)


_STORE_DDL = "grp TEXT NOT NULL, item TEXT NOT NULL, cnt INTEGER NOT NULL, shard INTEGER NOT NULL"
_STORE_SCHEMA = "grp string, item string, cnt bigint"
_STORE_SHARDS = 64


def foreach_sink(spark: SparkSession, data_dir: str, connect=None,
                 table: str = "group_counts") -> DataFrame:
    """Hand every (grp, item) count to a per-row callback on the executors; read the store.

    The callback upserts on (grp, item), so a retried task stores no row twice. ``connect``
    opens the store; by default it is a new SQLite store in the shared folder.
    """
    connect = connect or _shared_store(spark, "foreach_store")
    sinks.create_table(connect, table, _STORE_DDL, ["grp", "item"])
    counts = group_item_counts(log_lines(spark, data_dir))
    by_shard = counts.repartitionById(_STORE_SHARDS, sinks.key_shard(["grp", "item"], _STORE_SHARDS))
    by_shard.foreach(sinks.RowUpsert(connect, table, ["grp", "item"], ["cnt"], _STORE_SHARDS))
    query = f"SELECT grp, item, cnt FROM {table} WHERE shard = ?"
    return sinks.read_sharded(spark, connect, query, _STORE_SHARDS, _STORE_SCHEMA)


def foreach_partition_sink(spark: SparkSession, data_dir: str, connect=None,
                           table: str = "group_counts") -> DataFrame:
    """Upsert (grp, item) counts into a database table, one connection per partition.

    ``connect`` opens the database; by default it is a new SQLite store in the shared folder.
    """
    connect = connect or _shared_store(spark, "partition_store")
    sinks.create_table(connect, table, _STORE_DDL, ["grp", "item"])
    counts = group_item_counts(log_lines(spark, data_dir)).withColumn(
        "shard", sinks.key_shard(["grp", "item"], _STORE_SHARDS)
    )
    by_shard = counts.repartitionById(_STORE_SHARDS, F.col("shard"))
    sinks.upsert_partitions(by_shard, connect, table, ["grp", "item"], ["cnt", "shard"])
    query = f"SELECT grp, item, cnt FROM {table} WHERE shard = ?"
    return sinks.read_sharded(spark, connect, query, _STORE_SHARDS, _STORE_SCHEMA)


def log_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log with one row per record id (copies dropped) and read it back."""
    path = out_dir or new_output_dir(spark, "access_log_dedup")
    log = read_table(spark, data_dir, "access_log", ACCESS_LOG_SCHEMA)
    drop_redelivered(log).write.mode("errorifexists").parquet(path)
    return spark.read.schema(ACCESS_LOG_SCHEMA).parquet(path)


CLEAN_COLUMNS = ["rec_id", "src_file", "line_no", "hit_ts", "arrived_at", "grp", "host", "item"]
QUARANTINE_COLUMNS = ["rec_id", "line", "reason"]


def validated_records(log: DataFrame) -> DataFrame:
    """Every record with its parsed fields, its reason if invalid and an ``outcome``."""
    parsed = parse_lines(log)
    return parsed.select(
        *[c for c in ACCESS_LOG_SCHEMA.fieldNames()],
        "grp", "host", "item", "reason",
        F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
        .alias("outcome"),
    )


def write_validated(records: DataFrame, path: str) -> None:
    """One pass writes both tables: ``<path>/outcome=clean`` and ``outcome=quarantine``."""
    out = records.select(
        *CLEAN_COLUMNS,
        F.when(F.col("outcome") == "quarantine", F.col("line")).alias("line"),
        "reason",
        "outcome",
    )
    out.write.mode("errorifexists").partitionBy("outcome").parquet(path)


_VALIDATED_SCHEMA = StructType(
    [f for f in ACCESS_LOG_SCHEMA.fields if f.name in CLEAN_COLUMNS]
    + [StructField(c, StringType()) for c in ("grp", "host", "item", "line", "reason", "outcome")]
)


def _read_validated(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    """One of the two tables; without a row of that outcome it is empty."""
    return spark.read.schema(_VALIDATED_SCHEMA).parquet(path).where(F.col("outcome") == outcome)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    return _read_validated(spark, path, "clean").select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return _read_validated(spark, path, "quarantine").select(*QUARANTINE_COLUMNS)


def log_ingest_validate(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Parse the log (explicit schema) into a clean table and a quarantine table.

    Both tables come from a single scan and a single write partitioned by outcome; the
    clean table is returned.
    """
    path = out_dir or new_output_dir(spark, "access_log_ingest")
    log = read_table(spark, data_dir, "access_log", ACCESS_LOG_SCHEMA)
    write_validated(validated_records(log), path)
    return read_clean(spark, path)


def daily_counts(log: DataFrame) -> DataFrame:
    """Per (arrival day, grp, item): valid lines, each record id once."""
    hits = valid_hits(log.select("rec_id", "arrived_at", "line"), keep=["rec_id", "arrived_at"])
    once = drop_redelivered(hits.select("rec_id", utc_date("arrived_at").alias("day"), "grp", "item"))
    return once.groupBy("day", "grp", "item").agg(F.count(F.lit(1)).alias("cnt"))


def group_counts_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                        last_complete: dt.date | None = None) -> DataFrame:
    """Merge each arrival day's (grp, item) counts into a running totals table.

    While a day's records still arrive, name the day before it as ``last_complete``. See
    :mod:`tally.plans.upsert` for the table layout, restart rules and late counts.
    """
    path = table_dir or new_output_dir(spark, "group_totals")
    log = read_table(spark, data_dir, "access_log", ACCESS_LOG_SCHEMA)
    return merge_daily_counts(spark, daily_counts(log), path, last_complete)
