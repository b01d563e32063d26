"""Rankings over the URL access log: popularity, top N per group and its variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.calendar import utc_date
from tally.functions.urls import decoded_item, url_item
from tally.operators.dedup import drop_redelivered
from tally.operators.ranking import nested_top_n, top_n_per_group, top_n_with_ties
from tally.operators.urllog import group_item_counts, valid_hits
from tally.sources.tables import log_lines, read_table

def by_hits() -> list:
    """Most hits first, ties by item in code point order."""
    return [F.col("cnt").desc(), F.col("item").asc()]


def item_popularity_of(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Hits per item (text after the last ``/``) over all hosts, most visited first.

    Every non-null line counts; a line without ``/`` is its own item.
    """
    items = lines.where(F.col(line_col).isNotNull()).select(url_item(line_col).alias("item"))
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.orderBy(*by_hits())


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item popularity over the log read as text lines, with no limit."""
    return item_popularity_of(log_lines(spark, data_dir))


def group_top_n(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most visited items of every group: ``grp, item, cnt, rnk``."""
    counts = group_item_counts(log_lines(spark, data_dir))
    return top_n_per_group(counts, ["grp"], by_hits(), n).select("grp", "item", "cnt", "rnk")


def group_top_n_with_ties(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` items of every group by rank, keeping every item tied with the ``n``-th.

    ``rnk`` is 1 + the number of items of the group with more hits, so a group can list
    more than ``n`` items when several share the last place.
    """
    counts = group_item_counts(log_lines(spark, data_dir))
    top = top_n_with_ties(counts, ["grp"], "cnt", n, [F.col("item").asc()])
    return top.select("grp", "item", "cnt", "rnk")


def group_top_n_nested(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """One row per group: ``grp, top = array<struct<rnk, item, cnt>>`` in rank order."""
    counts = group_item_counts(log_lines(spark, data_dir))
    return nested_top_n(counts, "grp", by_hits(), n, ["item", "cnt"])


def featured_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The featured list: ``featured_rank, subject`` of subjects with a rank."""
    subjects = read_table(spark, data_dir, "subjects")
    return subjects.where(F.col("featured_rank").isNotNull()).select("featured_rank", "subject")


def top_n_for_groups(
    lines: DataFrame, groups: DataFrame, n: int, group_col: str = "subject",
    order_col: str = "featured_rank",
) -> DataFrame:
    """Top ``n`` items of the listed groups only, ordered by list position, then rank.

    The list is joined before the aggregate, so lines of other groups never reach the
    shuffle. The list is a small catalog; Spark broadcasts it when its measured size is
    under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    hits = valid_hits(lines).join(
        groups.select(F.col(group_col).alias("grp"), order_col), "grp"
    )
    counts = hits.groupBy(order_col, "grp", "item").agg(F.count(F.lit(1)).alias("cnt"))
    top = top_n_per_group(counts, ["grp"], by_hits(), n)
    return top.select(order_col, "grp", "item", "cnt", "rnk").orderBy(order_col, "rnk")


def group_top_n_selected(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` items of the featured subjects, in the featured list's order."""
    return top_n_for_groups(log_lines(spark, data_dir), featured_subjects(spark, data_dir), n)


def daily_group_top_n(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` items per (UTC day of the hit, group), each record counted once."""
    log = read_table(spark, data_dir, "access_log").where(F.col("hit_ts").isNotNull())
    hits = valid_hits(log.select("rec_id", "hit_ts", "line"), keep=["rec_id", "hit_ts"])
    once = drop_redelivered(hits.select("rec_id", utc_date("hit_ts").alias("day"), "grp", "item"))
    counts = once.groupBy("day", "grp", "item").agg(F.count(F.lit(1)).alias("cnt"))
    return top_n_per_group(counts, ["day", "grp"], by_hits(), n).select(
        "day", "grp", "item", "cnt", "rnk"
    )


def map_groups_top_n(
    counts: DataFrame, group_col: str, n: int, columns: Sequence[str] = ("grp", "item", "cnt")
) -> DataFrame:
    """Top ``n`` per group computed by a pandas function that sees one group at a time."""
    from tally.operators.udfs import apply_per_group, top_n_rows

    return apply_per_group(
        counts.select(*columns), group_col, top_n_rows(n), "grp string, item string, cnt bigint"
    )


def map_partitions_top_n(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` items per group from a user function over whole groups."""
    return map_groups_top_n(group_item_counts(log_lines(spark, data_dir)), "grp", n)


def decoded_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per page: tracking parameters, fragments and percent-encoding do not split its item.

    Lines are counted as written first, so only distinct ones are decoded.
    """
    lines = log_lines(spark, data_dir).where(F.col("line").isNotNull())
    as_written = lines.groupBy("line").agg(F.count(F.lit(1)).alias("cnt"))
    items = as_written.select(decoded_item("line").alias("item"), "cnt").groupBy("item")
    return items.agg(F.sum("cnt").cast("bigint").alias("cnt")).orderBy(F.desc("cnt"), "item")
