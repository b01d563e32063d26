"""Running totals within groups, without gathering a group into one task.

A window ``partitionBy(group).orderBy(...)`` sends every row of a group to one task; a
group holding a large share of the rows then runs alone. Here the rows are instead
range-partitioned on ``(group, order)``, so a large group is cut across several
partitions, and each partition sums its own slice of every group it holds. Only the
first group of a partition can have rows in earlier partitions; what those earlier
rows add up to comes from a table with one row per partition, whose size is the
partition count chosen here, not the data size.

The laid-out rows are checkpointed once, so the partition ids, the per-partition sums
and the rows all come from one materialisation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import work_root


def running_totals(
    df: DataFrame,
    group_col: str,
    order: Sequence[Column],
    value_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``<v>_running`` and ``<v>_total`` for each value column ``v``.

    ``<v>_running`` is the sum of ``v`` over the rows of the same group up to and
    including this row in ``order``; ``<v>_total`` is the group's sum. ``order`` must be
    total within a group (end it with a unique column), and ``group_col`` must not be
    null. Null values count as 0.
    """
    spark = df.sparkSession
    work_root(spark)
    parts = int(num_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group_col).asc(), *order]
    values = {v: F.coalesce(F.col(v), F.lit(0)) for v in value_cols}
    laid = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # Sums inside each (partition, group) slice: bounded by one partition's rows.
    upto = Window.partitionBy("_part", group_col).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = laid.withColumns({f"_{v}_local": F.sum(c).over(upto) for v, c in values.items()})
    slices = laid.groupBy("_part", group_col).agg(
        *[F.sum(c).alias(f"_{v}_slice") for v, c in values.items()]
    )
    # One row per non-empty partition: its first and last group, and the last group's sums.
    bounds = slices.groupBy("_part").agg(
        F.min(group_col).alias("_first"), F.max(group_col).alias("_last")
    )
    edges = bounds.join(
        slices.withColumnRenamed(group_col, "_last"), ["_part", "_last"]
    )
    same_last = Window.partitionBy("_last").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    by_part = Window.orderBy("_part")
    carried = {}
    for v in values:
        before = F.coalesce(F.sum(f"_{v}_slice").over(same_last), F.lit(0))
        carried[v] = before + F.col(f"_{v}_slice")
    edges = edges.select("_part", "_first", "_last", *[c.alias(f"_{v}_carry") for v, c in carried.items()])
    # The groups of one partition's range are contiguous, so rows of the first group
    # before this partition all sit in the partitions just before it, whose last group it is.
    offsets = edges.select(
        "_part",
        F.col("_first").alias(group_col),
        *[
            F.when(F.lag("_last").over(by_part) == F.col("_first"),
                   F.lag(f"_{v}_carry").over(by_part)).otherwise(F.lit(0)).alias(f"_{v}_offset")
            for v in values
        ],
    )
    totals = slices.groupBy(group_col).agg(
        *[F.sum(f"_{v}_slice").alias(f"{v}_total") for v in values]
    )
    per_slice = (
        slices.select("_part", group_col)
        .join(totals, group_col)
        .join(F.broadcast(offsets), ["_part", group_col], "left")
    )
    out = local.join(per_slice, ["_part", group_col])
    return out.select(
        *df.columns,
        *[
            (F.col(f"_{v}_local") + F.coalesce(F.col(f"_{v}_offset"), F.lit(0)))
            .alias(f"{v}_running")
            for v in values
        ],
        *[F.col(f"{v}_total") for v in values],
    )
