"""Key/value operators: per-key sums and counts, latest value, grouping into lists.

Keys compare as exact binary strings and a null key is a group of its own, as in SQL
``GROUP BY``. Every aggregate here is partial-then-final, so a key that holds a third of
all rows reaches the shuffle as one row per input split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.tokens import split_tokens


def reduce_by_key(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """Sum of the non-null values per key; null when all of a key's values are null."""
    return df.groupBy(key).agg(F.sum(value).cast("bigint").alias(out))


def count_by_key(df: DataFrame, key: str, out: str = "cnt") -> DataFrame:
    """Rows per key, whatever the values."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def count_by_value(df: DataFrame, columns: Sequence[str], out: str = "cnt") -> DataFrame:
    """Occurrences of each whole row of ``columns``; nulls compare equal."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(out))


def latest_by_key(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """The value of each key's row with the greatest ``order``, also when that value is null.

    A partial hash aggregate: no key is collected into a list, and nothing is sorted.
    """
    return df.groupBy(key).agg(F.max_by(value, order).alias(value))


def swap_pair(df: DataFrame, key: str, value: str, new_key: str, new_value: str,
              keep: Sequence[str] = ()) -> DataFrame:
    """Exchange key and value."""
    return df.select(*keep, F.col(value).alias(new_key), F.col(key).alias(new_value))


def map_values(df: DataFrame, value: str, fn, out: str, keep: Sequence[str] = ()) -> DataFrame:
    """Replace the value by ``fn(value)`` (a Column function) and keep the other columns."""
    return df.select(*keep, fn(F.col(value)).alias(out))


def filter_by_range(df: DataFrame, key: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= key <= hi``, both ends inclusive; the comparison reaches the scan."""
    return df.where((F.col(key) >= F.lit(lo)) & (F.col(key) <= F.lit(hi)))


def flat_map_values(df: DataFrame, value: str, keep: Sequence[str], pos_col: str = "pos",
                    out: str = "tag") -> DataFrame:
    """One row per space-separated token of ``value``, with its position; keys repeated."""
    return df.select(*keep, F.posexplode(split_tokens(value)).alias(pos_col, out)).withColumn(
        pos_col, F.col(pos_col).cast("bigint")
    )


def group_rows(df: DataFrame, group_col: str, fields: Sequence[str], order: Sequence[Column],
               out: str = "members") -> DataFrame:
    """All rows of a group as one ``array<struct<fields>>`` in ``order``.

    ``order`` is a list of Column expressions over ``fields`` (descending ones negated),
    evaluated once per row and used as the leading struct fields for ``sort_array``.
    The whole group becomes one value, so the list of the largest group must fit in one
    row; use it on aggregated data.
    """
    keys = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    entries = F.struct(*keys, *[F.col(f) for f in fields])
    collected = df.groupBy(group_col).agg(F.sort_array(F.collect_list(entries)).alias("_all"))
    strip = F.transform("_all", lambda e: F.struct(*[e[f].alias(f) for f in fields]))
    return collected.select(group_col, strip.alias(out))


def ordered_values(df: DataFrame, key: str, value: str, order: str, out: str,
                   run_rows: int | None = None) -> DataFrame:
    """All values of each key as a list in ``order``, duplicates kept.

    With ``run_rows`` (for an integer ``order``) a key's rows are first gathered and
    sorted in runs of ``order div run_rows``, one run per task, and the sorted runs are
    then joined end to end. A key holding a large share of all rows is then sorted by
    many tasks, and its final task only concatenates sorted runs.
    """
    entries = F.struct(F.col(order).alias("o"), F.col(value).alias("v"))
    if not run_rows:
        collected = df.groupBy(key).agg(F.sort_array(F.collect_list(entries)).alias("_all"))
        return collected.select(key, F.transform("_all", lambda e: e["v"]).alias(out))
    run = F.floor(F.col(order) / F.lit(int(run_rows))).cast("bigint").alias("_run")
    runs = df.groupBy(key, run).agg(F.sort_array(F.collect_list(entries)).alias("_sorted"))
    pieces = runs.select(
        key, F.struct("_run", F.transform("_sorted", lambda e: e["v"]).alias("_vs")).alias("_piece")
    )
    collected = pieces.groupBy(key).agg(F.sort_array(F.collect_list("_piece")).alias("_runs"))
    return collected.select(key, F.flatten(F.transform("_runs", lambda r: r["_vs"])).alias(out))
