"""Counts, profiles and parsing reports over the URL access log.

Every job parses lines with :mod:`tally.functions.urls`, drops invalid lines right after
the scan and aggregates partially before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import keyed, layout
from tally.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from tally.operators.udfs import nfc_lower, udf_item
from tally.operators.urllog import group_item_counts, parse_lines, valid_hits
from tally.plans.rankings import by_hits, item_popularity_of
from tally.functions.calendar import utc_date
from tally.functions.urls import host_spelling
from tally.operators.dedup import drop_redelivered
from tally.operators.positions import dense_positions
from tally.operators.running import running_totals
from tally.session import checkpointed
from tally.sources.tables import log_lines, read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def reduce_by_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per (grp, item), copies included: ``grp, item, cnt``."""
    return group_item_counts(log_lines(spark, data_dir))


def reduce_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (grp, item) counts, with all rows of a group inside one partition."""
    return layout.colocate_groups(group_item_counts(log_lines(spark, data_dir)), "grp")


def filter_equals(spark: SparkSession, data_dir: str, group: str = "dataops") -> DataFrame:
    """The (grp, item) counts of one group, compared case-sensitively.

    The group test is applied to every parsed line before the aggregate.
    """
    hits = valid_hits(log_lines(spark, data_dir)).where(F.col("grp") == F.lit(group))
    return hits.groupBy("grp", "item").agg(F.count(F.lit(1)).alias("cnt"))


def group_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, all its (item, cnt) pairs by cnt descending, then item."""
    counts = group_item_counts(log_lines(spark, data_dir))
    return keyed.group_rows(counts, "grp", ["item", "cnt"], [-F.col("cnt"), F.col("item")])


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct groups among valid lines."""
    return valid_hits(log_lines(spark, data_dir)).select("grp").distinct()


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered records, copies and null lines included (answered from Parquet metadata)."""
    return _log(spark, data_dir).agg(F.count(F.lit(1)).alias("cnt"))


def _group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: hits and distinct items, from the (grp, item) counts."""
    counts = group_item_counts(log_lines(spark, data_dir))
    return counts.groupBy("grp").agg(
        F.sum("cnt").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("items")
    )


def subject_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct items of every catalog subject, 0 for subjects nobody visited."""
    subjects = read_table(spark, data_dir, "subjects").select("subject_id", "subject", "title")
    summary = _group_summary(spark, data_dir).withColumnRenamed("grp", "subject")
    joined = subjects.join(summary, "subject", "left")
    return joined.select(
        "subject_id", "subject", "title",
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
    )


def unknown_subject_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups that match no catalog subject exactly, with hits and their smallest host."""
    hits = valid_hits(log_lines(spark, data_dir))
    # A minimum of strings sorts its input, so it runs over the few hosts, not over all hits.
    per_host = hits.groupBy("grp", "host").agg(F.count(F.lit(1)).alias("hits"))
    per_group = per_host.groupBy("grp").agg(
        F.sum("hits").cast("bigint").alias("hits"), F.min("host").alias("example_host")
    )
    subjects = read_table(spark, data_dir, "subjects").select(F.col("subject").alias("grp"))
    return per_group.join(subjects, "grp", "left_anti")


def host_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host as written: its group, hits and distinct items."""
    hits = valid_hits(log_lines(spark, data_dir))
    per_item = hits.groupBy("host", "grp", "item").agg(F.count(F.lit(1)).alias("cnt"))
    return per_item.groupBy("host", "grp").agg(
        F.sum("cnt").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("items")
    )


def invalid_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid rows per reason (``null``, ``no_slash``, ``no_host``) with the smallest line."""
    parsed = parse_lines(log_lines(spark, data_dir)).where(F.col("reason").isNotNull())
    return parsed.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("line").alias("example")
    )


def item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items seen under two or more groups, with the sorted list of those groups.

    Rows are reduced to distinct (item, grp) pairs first; a list holds one entry per
    group of an item, so its size is bounded by the number of groups.
    """
    pairs = valid_hits(log_lines(spark, data_dir)).select("item", "grp").distinct()
    per_item = pairs.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_groups"), F.sort_array(F.collect_list("grp")).alias("groups")
    )
    return per_item.where(F.col("n_groups") >= 2)


def group_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's hits, share of all valid hits, distinct items and rank by hits.

    The rank comes from distributed dense positions rather than one global window, so
    many groups never meet in one task. The positions are checkpointed, so the total
    for the share is one scalar read back from that checkpoint, not a second log scan.
    """
    summary = _group_summary(spark, data_dir)
    positioned = dense_positions(summary, [F.col("hits").desc(), F.col("grp").asc()], "_pos")
    total = positioned.agg(F.sum("hits")).first()[0] or 0
    return positioned.select(
        "grp",
        "hits",
        (F.col("hits") / F.lit(total).cast("double")).alias("share"),
        F.col("items").alias("n_items"),
        (F.col("_pos") + 1).cast("bigint").alias("rnk"),
    )


def url_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row split into prefix, host, group and item, with a validity flag."""
    log = _log(spark, data_dir).select("rec_id", "line")
    parsed = parse_lines(log)
    return parsed.select(
        "rec_id", "line", "prefix", "host", "grp", "item",
        F.col("reason").isNull().alias("valid"),
    )


def url_fields_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, group and item of every page with a valid url."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return valid_hits(pages, "url", keep=["page_id"])


def udf_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item of every row, computed by a user-written pandas function."""
    return _log(spark, data_dir).select("rec_id", udf_item("line").alias("item"))


def combine_by_key_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: its valid lines' items in line order, repeats kept.

    Lines are sorted in runs of 65536 line numbers before a file's runs are joined, so
    one very large file is sorted by many tasks.
    """
    hits = valid_hits(_log(spark, data_dir).select("src_file", "line_no", "line"),
                      keep=["src_file", "line_no"])
    return keyed.ordered_values(hits, "src_file", "item", "line_no", "items", run_rows=1 << 16)


def sort_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item popularity with ``pos`` = 1-based position by cnt descending, then item."""
    counts = item_popularity_of(log_lines(spark, data_dir))
    positioned = dense_positions(counts, by_hits(), "_pos")
    return positioned.select((F.col("_pos") + 1).alias("pos"), "item", "cnt").orderBy("pos")


def cluster_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each group a dense id and a partition of its own; report each partition.

    The counts are checkpointed first, so the count of groups and the layout read the
    same materialised counts instead of scanning the log twice.
    """
    counts = checkpointed(group_item_counts(log_lines(spark, data_dir)))
    laid = layout.one_partition_per_group(counts, "grp", "gid")
    return layout.partition_report(laid, "grp", "gid", "cnt")


def approx_distinct_items_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct items of each group (1% standard error)."""
    hits = valid_hits(log_lines(spark, data_dir))
    return approx_distinct(hits, ["grp"], "item", 0.01, "est_items")


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with at least 1% of all valid hits, by a bounded-memory summary."""
    hits = valid_hits(log_lines(spark, data_dir))
    return heavy_hitters(hits, "item", support=0.01, error=0.001)


def approx_item_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9 and 0.99 of the per-(grp, item) hit counts."""
    counts = group_item_counts(log_lines(spark, data_dir))
    return approx_quantiles(counts, "cnt", [0.5, 0.9, 0.99])


def item_share_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's share of its group's valid hits, and the running share by popularity.

    Items of a group are ranked by cnt descending, then item. ``cum_share`` is the share
    of the group's hits taken by this item and every item ranked above it, which shows
    how few items carry a group. The running sums are computed over a range layout on
    (grp, rank order), so a group with very many items is cut across tasks instead of
    landing in one window partition.
    """
    counts = group_item_counts(log_lines(spark, data_dir)).withColumn("_one", F.lit(1))
    order = [F.col("cnt").desc(), F.col("item").asc()]
    summed = running_totals(counts, "grp", order, ["cnt", "_one"])
    hits = F.col("cnt_total").cast("double")
    return summed.select(
        "grp",
        "item",
        "cnt",
        F.col("_one_running").cast("bigint").alias("rnk"),
        (F.col("cnt") / hits).alias("share"),
        (F.col("cnt_running") / hits).alias("cum_share"),
        F.col("cnt_total").cast("bigint").alias("group_hits"),
        F.col("_one_total").cast("bigint").alias("n_items"),
    )


_HOUR_MICROS = 3_600_000_000


def _utc_hour_start(ts: str) -> Column:
    """Start of the UTC hour holding ``ts``, independent of the session time zone."""
    hours = F.floor(F.unix_micros(F.col(ts)) / F.lit(_HOUR_MICROS))
    return F.timestamp_micros(hours * F.lit(_HOUR_MICROS))


def hourly_item_trend(spark: SparkSession, data_dir: str, lateness_hours: int = 2) -> DataFrame:
    """Hits per (grp, item, UTC hour of the hit), each record once, with late records apart.

    A record counts for its hour when it arrived before the hour's end plus
    ``lateness_hours``, the rule the hourly stream job applies; records that came later
    are reported in ``late`` instead of being lost silently. Records without a hit time
    are left out. Lines are parsed before the copies are dropped, so the shuffle on the
    record id carries the short group and item rather than the raw line.
    """
    log = _log(spark, data_dir).where(F.col("hit_ts").isNotNull())
    hits = valid_hits(log.select("rec_id", "hit_ts", "arrived_at", "line"),
                      keep=["rec_id", "hit_ts", "arrived_at"])
    hour = _utc_hour_start("hit_ts")
    deadline_us = F.unix_micros(hour) + F.lit((1 + lateness_hours) * _HOUR_MICROS)
    marked = hits.select(
        "rec_id", "grp", "item", hour.alias("window_start"),
        (F.unix_micros("arrived_at") >= deadline_us).alias("_late"),
    )
    once = drop_redelivered(marked)
    return once.groupBy("grp", "item", "window_start").agg(
        F.count(F.when(~F.col("_late"), True)).alias("hits"),
        F.count(F.when(F.col("_late"), True)).alias("late"),
    )


_COLLECTOR = r"(?:^|/)(col-[^/]*)/"


def late_arrival_profile(spark: SparkSession, data_dir: str, late_after_hours: int = 1) -> DataFrame:
    """Per UTC arrival day: records, late records, records without a hit time, the largest
    delay and the sorted list of collectors that delivered late records.

    Each record id counts once. A record is late when it arrived more than
    ``late_after_hours`` after its hit. The collector is the ``col-...`` folder of the
    record's source file. Counts are summed per (day, collector) first, so the day's list
    holds one entry per collector, however many records it sent.
    """
    log = _log(spark, data_dir).select("rec_id", "src_file", "hit_ts", "arrived_at")
    once = drop_redelivered(log)
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("hit_ts")
    marked = once.select(
        utc_date("arrived_at").alias("arrival_day"),
        F.regexp_extract("src_file", _COLLECTOR, 1).alias("collector"),
        (delay_us > F.lit(late_after_hours * _HOUR_MICROS)).alias("_late"),
        F.col("hit_ts").isNull().alias("_lost"),
        delay_us.alias("_delay_us"),
    )
    per_collector = marked.groupBy("arrival_day", "collector").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_late"), True)).alias("late"),
        F.count(F.when(F.col("_lost"), True)).alias("no_hit_ts"),
        F.max("_delay_us").alias("_max_delay_us"),
    )
    late_collector = F.when((F.col("late") > 0) & (F.col("collector") != ""), F.col("collector"))
    per_day = per_collector.groupBy("arrival_day").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("late").cast("bigint").alias("late"),
        F.sum("no_hit_ts").cast("bigint").alias("no_hit_ts"),
        F.max("_max_delay_us").alias("_max_delay_us"),
        F.array_sort(F.collect_list(late_collector)).alias("late_collectors"),
    )
    return per_day.select(
        "arrival_day", "records", "late", "no_hit_ts",
        (F.col("late") / F.col("records").cast("double")).alias("late_share"),
        (F.col("_max_delay_us") / F.lit(float(_HOUR_MICROS))).alias("max_delay_hours"),
        "late_collectors",
    )


def item_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items written in more than one way: the same after Unicode NFC normalisation and
    lower-casing, e.g. a capitalised slug or an accented slug in composed and decomposed form.

    Per normalised key: hits over all its spellings, the number of spellings and their
    sorted list. Hits are counted per raw item on the JVM first, so the Python
    normalisation runs once per distinct item, not once per hit; a key's list holds one
    entry per distinct spelling.
    """
    per_item = valid_hits(log_lines(spark, data_dir)).groupBy("item").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    keyed = per_item.withColumn("item_key", nfc_lower("item"))
    per_key = keyed.groupBy("item_key").agg(
        F.sum("cnt").cast("bigint").alias("hits"),
        F.count(F.lit(1)).alias("n_spellings"),
        F.array_sort(F.collect_list("item")).alias("spellings"),
    )
    return per_key.where(F.col("n_spellings") >= 2)


def subject_host_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spellings of the host (case, mirror domain, port, user info) that reach each subject."""
    hits = valid_hits(log_lines(spark, data_dir), keep=["line"])
    variants = hits.select(F.lower("grp").alias("subject"), host_spelling("line").alias("spelling"))
    return variants.groupBy("subject", "spelling").agg(F.count(F.lit(1)).alias("hits"))
