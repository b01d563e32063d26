"""Two-level aggregates with a seed, over explicit slices.

Results of seeded aggregates depend on how rows are cut into slices, so the slice is a
column of the data (a load shard, a day, an even slice of positions), never the physical
partitioning. The seed rules:

* ``aggregate``: the seed enters every slice, empty ones included, and the final merge.
* ``aggregate_by_key`` / ``fold_by_key``: the seed enters each (key, slice) that has rows,
  and never the merge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checked_slice(slice_col: str, num_slices: int) -> Column:
    """The slice of a row as a long; an error if it is null or not among ``0..num_slices-1``."""
    col = F.col(slice_col).cast("bigint")
    message = F.concat(F.lit(f"{slice_col} is outside 0..{num_slices - 1}: "), F.coalesce(col.cast("string"), F.lit("null")))
    return F.when((col >= 0) & (col < num_slices), col).otherwise(F.raise_error(message).cast("bigint"))


def aggregate_max_sum(df: DataFrame, value: str, slice_col: str, num_slices: int,
                      seed: int, out: str = "total") -> DataFrame:
    """``seed + sum over slices 0..b-1 of max(seed, largest value in the slice)``.

    A slice without rows or with only null values contributes ``seed``; the slices that
    occur are counted in the same aggregate, so no slice table is joined.
    """
    seed_col = F.lit(seed).cast("bigint")
    per_slice = df.groupBy(checked_slice(slice_col, num_slices).alias(slice_col)).agg(
        F.max(value).alias("_m")
    )
    totals = per_slice.agg(
        F.sum(F.greatest(F.col("_m"), seed_col)).alias("_s"), F.count(F.lit(1)).alias("_c")
    )
    missing = F.lit(num_slices) - F.col("_c")
    return totals.select(
        (seed_col + F.coalesce(F.col("_s"), F.lit(0)) + missing * seed_col).cast("bigint")
        .alias(out)
    )


def aggregate_by_key_max_sum(df: DataFrame, key: str, value: str, slice_col: str, seed: int,
                             out: str = "total") -> DataFrame:
    """Per key: sum over its slices of ``max(seed, largest value of the key in the slice)``."""
    seed_col = F.lit(seed).cast("bigint")
    per_slice = df.groupBy(key, slice_col).agg(F.max(value).alias("_m"))
    return per_slice.groupBy(key).agg(
        F.sum(F.greatest(F.col("_m"), seed_col)).cast("bigint").alias(out)
    )


def _concat_in_order(value: str, order: str) -> Column:
    entries = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return F.array_join(F.transform(entries, lambda e: e["v"]), "")


def aggregate_concat(df: DataFrame, value: str, order: str, slice_col: str, num_slices: int,
                     seed: str, out: str = "folded") -> DataFrame:
    """``seed + part(0) + ... + part(b-1)`` with ``part(s) = seed + values of s in order``.

    Empty slices contribute the bare seed. The parts are gathered into a map of at most
    ``num_slices`` entries and read back in slice order.
    """
    parts = df.groupBy(checked_slice(slice_col, num_slices).alias(slice_col)).agg(
        F.concat(F.lit(seed), _concat_in_order(value, order)).alias("_part")
    )
    as_map = parts.agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(slice_col).cast("bigint"), "_part")))
        .alias("_m")
    )
    ids = F.sequence(F.lit(0).cast("bigint"), F.lit(num_slices - 1).cast("bigint"))
    ordered = F.transform(ids, lambda i: F.coalesce(F.element_at("_m", i), F.lit(seed)))
    return as_map.select(F.concat(F.lit(seed), F.array_join(ordered, "")).alias(out))


def fold_by_key_concat(df: DataFrame, key: str, value: str, order: str, slice_col: str,
                       seed: str, out: str = "folded") -> DataFrame:
    """Per key: ``seed + values in order`` inside each slice, joined in slice order."""
    parts = df.groupBy(key, slice_col).agg(
        F.concat(F.lit(seed), _concat_in_order(value, order)).alias("_part")
    )
    return parts.groupBy(key).agg(_concat_in_order("_part", slice_col).alias(out))


def combine_by_key(
    df: DataFrame,
    key: str,
    value: str,
    slice_col: str,
    create: Callable[[Column], Column],
    merge_value: Callable[[Column], Column],
    merge_combiners: Callable[[Column], Column],
    out: str,
) -> DataFrame:
    """The three steps of a combine, as Column functions that stay in the JVM.

    ``create`` turns a value into a combiner, ``merge_value`` folds the combiners of one
    (key, slice) together (an aggregate function) and ``merge_combiners`` folds the
    per-slice results of a key (an aggregate function). For a sum all three are the
    identity and ``F.sum``; the result then equals a plain sum for any slicing.
    """
    created = df.select(key, slice_col, create(F.col(value)).alias("_c"))
    per_slice = created.groupBy(key, slice_col).agg(merge_value(F.col("_c")).alias("_p"))
    return per_slice.groupBy(key).agg(merge_combiners(F.col("_p")).alias(out))
