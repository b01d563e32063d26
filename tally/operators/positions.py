"""Dense positions, even slices and positional zip at scale.

A global ``row_number()`` runs in one task. Instead the rows are range-partitioned and
sorted on the ordering key, each row takes its index inside its partition, and a table
with one row per partition (its size and the sizes before it) is broadcast back. That
table has exactly as many rows as there are partitions, so its size is bounded by a
number chosen here, never by the data.

The numbered rows are materialised once with a reliable checkpoint, so the partition
sizes and the rows always agree. The ordering must be total (end it with a unique
column) so that the numbering does not depend on the arrival order of shuffle blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.slices import even_slice, even_slice_size
from tally.operators.folds import checked_slice
from tally.session import work_root

_ROW_BITS = 33  # monotonically_increasing_id = partition index << 33 | row index


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    pos_col: str = "pos",
    total_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``pos`` = 0-based position of each row in ``order`` (a total order).

    With ``total_col`` the row count of ``df`` is added as well. The numbered rows are
    checkpointed to the session's checkpoint folder (one job), so the partition sizes
    and the rows come from one materialisation: a second evaluation of the range
    exchange would sample new range bounds and cut the partitions differently.
    """
    spark = df.sparkSession
    work_root(spark)
    parts = _partitions(df, num_partitions)
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    rid = F.monotonically_increasing_id()
    tagged = (
        ordered.withColumn("_rid", rid)
        .withColumns(
            {
                "_part": F.shiftright("_rid", _ROW_BITS),
                "_idx": F.col("_rid").bitwiseAND((1 << _ROW_BITS) - 1),
            }
        )
        .drop("_rid")
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(everything).alias("_total"),
    )
    # One row per partition: a size fixed by ``parts``, safe to broadcast.
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        pos_col, (F.col("_offset") + F.col("_idx")).cast("bigint")
    )
    if total_col:
        out = out.withColumn(total_col, F.col("_total").cast("bigint"))
    return out.drop("_part", "_idx", "_offset", "_total")


def tag_slices(
    df: DataFrame,
    order: Sequence[Column | str],
    num_slices: int,
    pos_col: str = "pos",
    slice_col: str = "bucket",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``pos`` and the even slice ``bucket = ((pos + 1) * b - 1) div n``."""
    positioned = dense_positions(df, order, pos_col, "_n", num_partitions)
    return positioned.withColumn(
        slice_col, even_slice(F.col(pos_col), F.col("_n"), num_slices)
    ).drop("_n")


def even_slice_profile(df: DataFrame, num_slices: int, slice_col: str = "bucket") -> DataFrame:
    """Rows per even slice, empty slices included: ``bucket, n_rows``.

    The sizes of even slices depend on the row count alone, so this needs one count and
    no sort; it equals grouping the output of :func:`tag_slices` by slice.
    """
    counted = df.agg(F.count(F.lit(1)).alias("_n"))
    slices = counted.select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_slices - 1).cast("bigint")))
        .alias(slice_col),
        "_n",
    )
    return slices.select(slice_col, even_slice_size(F.col(slice_col), F.col("_n"), num_slices)
                         .alias("n_rows"))


def slice_profile(df: DataFrame, slice_col: str, num_slices: int) -> DataFrame:
    """Rows per value ``0 .. num_slices - 1`` of an existing slice column, empty ones as 0.

    The per-slice counts are gathered into one map of at most ``num_slices`` entries.
    """
    counts = df.groupBy(checked_slice(slice_col, num_slices).alias(slice_col)).agg(
        F.count(F.lit(1)).alias("_c")
    )
    as_map = counts.agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(slice_col).cast("bigint"), "_c")))
        .alias("_m")
    )
    ids = as_map.select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_slices - 1).cast("bigint")))
        .alias(slice_col),
        "_m",
    )
    return ids.select(
        slice_col, F.coalesce(F.element_at("_m", F.col(slice_col)), F.lit(0)).cast("bigint")
        .alias("n_rows")
    )


def zip_by_position(
    left: DataFrame,
    left_order: Sequence[Column | str],
    right: DataFrame,
    right_order: Sequence[Column | str],
    pos_col: str = "pos",
) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``.

    Each side is numbered by its own order; the two need not share a partitioning.
    Inputs of different lengths raise an error when the result is evaluated.
    """
    lpos = dense_positions(left, left_order, pos_col)
    rpos = dense_positions(right, right_order, pos_col)
    l_cols = [c for c in lpos.columns if c != pos_col]
    r_cols = [c for c in rpos.columns if c != pos_col]
    joined = lpos.withColumn("_l", F.lit(True)).join(
        rpos.withColumn("_r", F.lit(True)), pos_col, "full_outer"
    )
    # The check sits in the position column itself, so it cannot be pruned away.
    checked_pos = F.when(
        F.col("_l").isNull() | F.col("_r").isNull(),
        F.raise_error(F.lit("zip_by_position: the inputs differ in length")),
    ).otherwise(F.col(pos_col))
    return joined.select(checked_pos.cast("bigint").alias(pos_col), *l_cols, *r_cols)
