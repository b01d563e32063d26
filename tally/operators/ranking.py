"""Top N per group, flat and nested.

``row_number`` over a window filtered by ``<= n`` lets Catalyst insert ``WindowGroupLimit``
on both sides of the shuffle: every input split keeps at most ``n`` rows per group before
the exchange, so a hot group costs ``n`` rows per split rather than all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rnk",
) -> DataFrame:
    """At most ``n`` rows per group, ranked 1, 2, ... by ``order``; ties are cut, not extended.

    ``order`` should end in a column that is unique within the group so that the cut is
    deterministic. ``n <= 0`` gives no rows.
    """
    n = max(int(n), 0)
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return ranked.withColumn(rank_col, F.col("_rn").cast("bigint")).drop("_rn")


def top_n_with_ties(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    n: int,
    tiebreak: Sequence[Column],
    rank_col: str = "rnk",
) -> DataFrame:
    """Rows whose rank by ``value_col`` descending is at most ``n``; ties at the cut are kept.

    The rank is the competition rank: 1 + the number of rows of the group with a larger
    value, so every row tied with the ``n``-th row stays. Only the ``n`` first rows per
    group (cut by ``tiebreak``) are ranked in a window; every value they hold is at least
    the ``n``-th value, and every larger value is among them. Joining all rows with those
    (group, value, rank) entries brings back the tied rows without any window over a
    whole group. ``value_col`` must not be null.
    """
    first = top_n_per_group(df, group_cols, [F.col(value_col).desc(), *tiebreak], n, "_rn")
    by_value = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
    ranks = first.select(
        *group_cols, value_col, F.rank().over(by_value).cast("bigint").alias(rank_col)
    ).distinct()
    return df.join(ranks, [*group_cols, value_col])


def nested_top_n(
    df: DataFrame,
    group_col: str,
    order: Sequence[Column],
    n: int,
    fields: Sequence[str],
    out_col: str = "top",
    rank_col: str = "rnk",
) -> DataFrame:
    """One row per group with its top ``n`` rows as ``array<struct<rnk, fields...>>``.

    Every group appears, also when ``n <= 0`` (with an empty list): the ranking keeps at
    least one row per group, and the list is cut to ``n`` afterwards. Only the ranked
    rows are collected, so a list never holds more than ``max(n, 1)`` elements.
    """
    keep = max(int(n), 0)
    ranked = top_n_per_group(df, [group_col], order, max(keep, 1), rank_col)
    entries = F.struct(F.col(rank_col).alias(rank_col), *[F.col(f) for f in fields])
    nested = ranked.groupBy(group_col).agg(F.array_sort(F.collect_list(entries)).alias("_all"))
    return nested.select(group_col, F.slice("_all", 1, keep).alias(out_col))
