"""Physical layout by group: co-located groups, and one partition per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.positions import dense_positions


def colocate_groups(df: DataFrame, group_col: str) -> DataFrame:
    """Hash-partition on the group so that all rows of a group sit in one partition.

    Apply it to aggregated rows: the aggregate before it combines rows on each split, so
    only one row per (group, item) and split crosses the first shuffle.
    """
    return df.repartition(group_col)


def dense_group_ids(df: DataFrame, group_col: str, id_col: str = "gid") -> DataFrame:
    """``group, gid`` with gid = 0-based rank of the group in ascending binary order."""
    groups = df.select(group_col).distinct()
    return dense_positions(groups, [F.col(group_col)], id_col)


def one_partition_per_group(df: DataFrame, group_col: str, id_col: str = "gid") -> DataFrame:
    """Lay out ``df`` with exactly one group per partition, partition index = gid.

    The number of groups decides the number of partitions, so it is counted first (one
    small job over the distinct groups). Feed it aggregated or checkpointed rows, since
    ``df`` is evaluated by that count as well. Suited to a modest number of groups.
    """
    ids = dense_group_ids(df, group_col, id_col)
    num_groups = ids.count()
    if num_groups == 0:
        return df.withColumn(id_col, F.lit(None).cast("bigint")).limit(0)
    return df.join(ids, group_col).repartitionById(num_groups, F.col(id_col).cast("int"))


def partition_report(laid: DataFrame, group_col: str, id_col: str, measure: str,
                     rows_col: str = "n_rows", sum_col: str = "hits") -> DataFrame:
    """What each partition holds: ``gid, group, rows, sum(measure)``.

    Fails when a group is spread over several partitions or sits in a partition whose
    index differs from its id.
    """
    tagged = laid.withColumn("_pid", F.spark_partition_id().cast("bigint"))
    report = tagged.groupBy(id_col, group_col).agg(
        F.min("_pid").alias("_lo"),
        F.max("_pid").alias("_hi"),
        F.count(F.lit(1)).alias(rows_col),
        F.sum(measure).cast("bigint").alias(sum_col),
    )
    misplaced = (F.col("_lo") != F.col("_hi")) | (F.col("_lo") != F.col(id_col))
    checked = F.when(misplaced, F.raise_error(F.lit("a group is not alone in its partition")))
    return report.select(
        F.coalesce(checked, F.col(id_col)).cast("bigint").alias(id_col), group_col, rows_col,
        sum_col,
    )
