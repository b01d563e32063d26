"""Streaming jobs: word count, item popularity, top N per group, dedup, hourly hits, ingest.

Sinks are idempotent per micro-batch: keyed results are written by ``foreachBatch`` into
a folder per batch id (a replayed batch overwrites its own folder), appends go to the
file sink, whose commit log admits each batch once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tally.functions.tokens import split_tokens
from tally.functions.urls import url_item
from tally.operators.ranking import top_n_per_group
from tally.operators.urllog import group_item_counts, valid_hits
from tally.plans.outputs import CLEAN_COLUMNS, QUARANTINE_COLUMNS, validated_records
from tally.plans.rankings import by_hits
from tally.session import new_output_dir
from tally.sources.commits import add_record, read_or_empty, records
from tally.sources.tables import ACCESS_LOG_SCHEMA

TEXT_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)

LATENESS = "2 hours"


def stream_path(spark: SparkSession, path: str, schema: StructType | str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over Parquet files at ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<data_dir>/<name>.parquet``, a single file or a folder of files.

    The path is given as a glob that matches only that name: the file source treats a
    plain path as its base folder, which must then be a folder.
    """
    return stream_path(spark, f"{data_dir.rstrip('/')}/{name}[.]parquet", schema,
                       max_files_per_trigger)


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(writer, checkpoint: str, spark: SparkSession) -> None:
    """Run a stream until the input available now is processed, then stop.

    Its state is kept in RocksDB, on disk, so it may outgrow the executors' memory.
    """
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        spark.conf.set(_STATE_STORE, before)


def batch_folders(path: str):
    """``foreachBatch`` writer: each micro-batch overwrites ``<path>/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


BATCHES_PER_BASE = 50
_BASE_SCHEMA = "upto bigint, path string"


def folded_batches(spark: SparkSession, path: str, keys: list[str], values: dict[str, Column],
                   schema: str) -> DataFrame:
    """One row per key over all batch folders, its ``values`` merged by the given aggregates.

    Every ``BATCHES_PER_BASE`` batches the merged rows are written to a base table. Later calls read that
    and only the batches after it, so a stream that runs for months stays cheap to read. An aggregate must
    therefore give the same when some rows were merged before, as a sum or a minimum does.
    """
    bases = records(spark, f"{path}-bases", _BASE_SCHEMA)
    newest = max(bases, key=lambda r: r["upto"], default=None)
    upto = newest["upto"] if newest else -1
    updates = read_or_empty(spark, path, schema + ", batch_id bigint").where(F.col("batch_id") > upto)
    rows = updates
    if newest:
        base = spark.read.schema(schema).parquet(newest["path"])
        rows = rows.unionByName(base.withColumn("batch_id", F.lit(upto)))
    merged = rows.groupBy(*keys).agg(*[value.alias(name) for name, value in values.items()])
    ids = [r["batch_id"] for r in updates.select("batch_id").distinct().collect()]
    if len(ids) < BATCHES_PER_BASE:
        return merged
    folder = f"{path}-base/{uuid.uuid4().hex[:16]}"
    merged.write.parquet(folder)
    add_record(spark, f"{path}-bases", _BASE_SCHEMA, (max(ids), folder))
    return spark.read.schema(schema).parquet(folder)


def latest_values(spark: SparkSession, path: str, keys: list[str], values: list[str],
                  schema: str) -> DataFrame:
    """The newest row of every key over all batch folders (greatest batch id wins)."""
    return folded_batches(spark, path, keys, {v: F.max_by(v, "batch_id") for v in values}, schema)


def _dirs(spark: SparkSession, out_dir: str | None, label: str) -> tuple[str, str]:
    root = out_dir or new_output_dir(spark, label)
    return f"{root}/output", f"{root}/checkpoint"


def stream_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word counts of streamed text lines; returns the final counts."""
    output, checkpoint = _dirs(spark, out_dir, "stream_word_count")
    lines = stream_table(spark, data_dir, "text_lines", TEXT_LINES_SCHEMA, max_files_per_trigger)
    counts = lines.select(F.explode(split_tokens("line")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    run_available(counts.writeStream.outputMode("update").foreachBatch(batch_folders(output)),
                  checkpoint, spark)
    return latest_values(spark, output, ["word"], ["cnt"], "word string, cnt bigint")


def stream_item_popularity(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running hits per item of the streamed log; returns the final counts."""
    output, checkpoint = _dirs(spark, out_dir, "stream_item_popularity")
    log = stream_table(spark, data_dir, "access_log", ACCESS_LOG_SCHEMA, max_files_per_trigger)
    items = log.where(F.col("line").isNotNull()).select(url_item("line").alias("item"))
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("cnt"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(batch_folders(output)),
                  checkpoint, spark)
    return latest_values(spark, output, ["item"], ["cnt"], "item string, cnt bigint")


def stream_group_top_n(spark: SparkSession, data_dir: str, n: int = 3,
                       out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running (grp, item) counts of the streamed log; returns the top ``n`` per group.

    The counts live in the streaming state; every batch writes the counts it changed,
    and the current top N is ranked from the newest count of each (grp, item).
    """
    output, checkpoint = _dirs(spark, out_dir, "stream_group_top_n")
    log = stream_table(spark, data_dir, "access_log", ACCESS_LOG_SCHEMA, max_files_per_trigger)
    counts = group_item_counts(log)
    run_available(counts.writeStream.outputMode("update").foreachBatch(batch_folders(output)),
                  checkpoint, spark)
    current = latest_values(spark, output, ["grp", "item"], ["cnt"],
                            "grp string, item string, cnt bigint")
    return top_n_per_group(current, ["grp"], by_hits(), n).select("grp", "item", "cnt", "rnk")


def stream_log_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Each record id of the streamed log emitted once, appended to a Parquet table.

    Seen ids are kept in the streaming state. Copies carry no bound on how late they
    come, so the state holds every id, on disk.
    """
    output, checkpoint = _dirs(spark, out_dir, "stream_log_dedup")
    log = stream_table(spark, data_dir, "access_log", ACCESS_LOG_SCHEMA, max_files_per_trigger)
    once = log.dropDuplicates(["rec_id"])
    run_available(once.writeStream.outputMode("append").format("parquet").option("path", output),
                  checkpoint, spark)
    return spark.read.schema(ACCESS_LOG_SCHEMA).parquet(output)


def _operator_id(spark: SparkSession, checkpoint: str, name: str) -> int | None:
    meta = spark.read.format("state-metadata").load(checkpoint)
    rows = meta.where(F.col("operatorName") == name).select("operatorId").collect()
    return rows[0]["operatorId"] if rows else None


def stream_hourly_group_hits(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Hits per (grp, UTC hour of the hit); a row counts if it arrives within two hours
    after its hour ends. Each record id counts once.

    The watermark follows the hit time or, where a clock is ahead, the arrival time, less two hours. A
    single record from the future therefore closes no window early. An hour is emitted (appended) when it
    can no longer change; records with a wrong clock are counted apart and added up on reading. The
    lateness rule is applied to every row from its own arrival time, so the result does not depend on how
    the stream is batched. Deduplication is keyed on (record id, window), which lets its state expire with
    the window. Hours still open when the input ends are read from the state store of the checkpoint.
    """
    output, checkpoint = _dirs(spark, out_dir, "stream_hourly_group_hits")
    log = stream_table(spark, data_dir, "access_log", ACCESS_LOG_SCHEMA, max_files_per_trigger)
    hits = valid_hits(log.where(F.col("hit_ts").isNotNull()),
                      keep=["rec_id", "hit_ts", "arrived_at"])
    seconds = F.unix_seconds("hit_ts")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
    windowed = (
        hits.withColumn("seen_at", F.least("hit_ts", "arrived_at"))
        .withWatermark("seen_at", LATENESS)
        .select("rec_id", "grp", "arrived_at", hour.alias("window_start"),
                F.window("seen_at", "1 hour").alias("window"))
    )
    deadline = F.col("window_start") + F.expr("INTERVAL 3 HOURS")
    on_time = windowed.where(F.col("arrived_at") < deadline)
    counts = on_time.dropDuplicates(["rec_id", "window"]).groupBy(
        "grp", "window_start", "window"
    ).agg(F.count(F.lit(1)).alias("hits"))
    emitted = counts.select("grp", "window_start", "hits")
    run_available(emitted.writeStream.outputMode("append").format("parquet")
                  .option("path", output), checkpoint, spark)
    schema = "grp string, window_start timestamp, hits bigint"
    found = read_or_empty(spark, output, schema).select("grp", "window_start", "hits")
    op = _operator_id(spark, checkpoint, "stateStoreSave")
    if op is not None:
        state = spark.read.format("statestore").option("operatorId", op).load(checkpoint)
        # The state value holds the aggregate buffer, a single count field.
        buffer_field = state.schema["value"].dataType.fieldNames()[0]
        still_open = state.select(
            F.col("key.grp").alias("grp"),
            F.col("key.window_start").alias("window_start"),
            F.col("value").getField(buffer_field).cast("bigint").alias("hits"),
        )
        found = found.unionByName(still_open)
    return found.groupBy("grp", "window_start").agg(F.sum("hits").cast("bigint").alias("hits"))


def stream_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streamed log parsed into a clean table and a quarantine table, each id once.

    Every micro-batch writes one folder ``batch_id=<id>`` partitioned by outcome, so a
    replayed batch replaces its own rows. The clean table is returned; the quarantine is
    :func:`read_stream_quarantine` of the same folder.
    """
    root = out_dir or new_output_dir(spark, "stream_log_ingest")
    output, checkpoint = f"{root}/output", f"{root}/checkpoint"
    log = stream_table(spark, data_dir, "access_log", ACCESS_LOG_SCHEMA, max_files_per_trigger)
    records = validated_records(log.dropDuplicates(["rec_id"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            *CLEAN_COLUMNS,
            F.when(F.col("outcome") == "quarantine", F.col("line")).alias("line"),
            "reason", "outcome",
        ).write.mode("overwrite").partitionBy("outcome").parquet(f"{output}/batch_id={batch_id}")

    run_available(records.writeStream.outputMode("append").foreachBatch(write), checkpoint, spark)
    return read_stream_table(spark, root, "clean")


def read_stream_table(spark: SparkSession, root: str, outcome: str) -> DataFrame:
    cols = CLEAN_COLUMNS if outcome == "clean" else QUARANTINE_COLUMNS
    schema = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in ACCESS_LOG_SCHEMA.fields
        if f.name in cols
    )
    extra = {"grp": "string", "host": "string", "item": "string", "reason": "string"}
    schema = ", ".join([schema] + [f"{c} {t}" for c, t in extra.items() if c in cols])
    data = read_or_empty(spark, f"{root}/output", schema + ", batch_id int, outcome string")
    return data.where(F.col("outcome") == outcome).select(*cols)


def read_stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_stream_table(spark, root, "quarantine")
