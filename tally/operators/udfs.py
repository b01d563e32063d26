"""User-written Python logic: a scalar UDF, a table function, a per-group function and a
mergeable aggregate.

Built-in expressions come first everywhere else; these exist for logic a user writes in
Python. All of them move Arrow batches, never single rows. The module is pickled by
value, so executors need no copy of this package.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udtf, pandas_udf
from pyspark.sql.types import LongType, StringType, StructField, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


# --- scalar function -----------------------------------------------------------------

def _last_segment(lines: pd.Series) -> pd.Series:
    """Text after the last ``/`` of each line; the whole line without one; null stays null."""
    return lines.map(lambda s: s.rpartition("/")[2] if isinstance(s, str) else None)


last_segment = pandas_udf(_last_segment, StringType())


def _nfc_lower(texts: pd.Series) -> pd.Series:
    """Unicode NFC form of each string, then lower-cased; null stays null."""
    return texts.map(
        lambda s: unicodedata.normalize("NFC", s).lower() if isinstance(s, str) else None
    )


nfc_lower = pandas_udf(_nfc_lower, StringType())


# --- table function --------------------------------------------------------------------

def split_on_space(text: str) -> list[str]:
    """``text.split(" ")`` with JVM rules: trailing empty pieces drop, ``""`` gives ``[""]``."""
    if text == "":
        return [""]
    pieces = text.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


class SplitTags:
    """Each row of a batch once per space-separated tag, with the tag's 0-based position.

    The table function gets whole batches; the last column holds the tags, the others are repeated. A row
    without tags gives none.
    """

    def eval(self, rows: pa.RecordBatch) -> Iterator[pa.Table]:
        tags = [None if t is None else split_on_space(t) for t in rows.columns[-1].to_pylist()]
        lists = pa.array(tags, pa.list_(pa.string()))
        kept = rows.take(pc.list_parent_indices(lists))
        pos = [i for own in tags for i in range(len(own or []))]
        columns = [*kept.columns[:-1], pa.array(pos, pa.int64()), lists.flatten()]
        yield pa.table(columns, names=[*rows.schema.names[:-1], "pos", "tag"])


def expand_tags(df: DataFrame, tags_col: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of each row, repeated for every tag that :class:`SplitTags` finds in it."""
    rows = df.select(*keep, tags_col)
    schema = StructType([*rows.schema.fields[:-1], StructField("pos", LongType()), StructField("tag", StringType())])
    return arrow_udtf(SplitTags, returnType=schema)(rows.asTable())


# --- per-group function ----------------------------------------------------------------

GroupFunction = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def top_n_rows(n: int, count_col: str = "cnt", item_col: str = "item") -> GroupFunction:
    """A user function: the ``n`` rows of a group with the largest counts, ties by item."""

    def top(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for frame in frames:
            both = frame if kept is None else pd.concat([kept, frame], ignore_index=True)
            kept = both.sort_values([count_col, item_col], ascending=[False, True]).head(max(n, 0))
        if kept is not None:
            yield kept

    return top


def apply_per_group(df: DataFrame, group_col: str, fn: GroupFunction, schema: str) -> DataFrame:
    """Run ``fn`` on each whole group. It gets the group's rows as an iterator of frames, so a large
    group never has to be in memory at once.
    """
    return df.groupBy(group_col).applyInPandas(fn, schema)


# --- mergeable aggregate ---------------------------------------------------------------

class CountSumMax:
    """Count of rows, sum and maximum of the non-null values, per key.

    ``create`` builds accumulators from a batch of rows, ``merge`` folds accumulators of
    the same key together. Sums and maxima of only nulls stay null. Arrow integers are
    exact, so sums are exact 64-bit values.
    """

    fields = "n bigint, total bigint, vmax bigint"

    def create(self, rows: pa.Table, key: str, value: str) -> pa.Table:
        grouped = rows.group_by(key).aggregate(
            [(value, "count", pc.CountOptions(mode="all")), (value, "sum"), (value, "max")]
        )
        return pa.table(
            {
                key: grouped[key],
                "n": grouped[f"{value}_count"].cast(pa.int64()),
                "total": grouped[f"{value}_sum"].cast(pa.int64()),
                "vmax": grouped[f"{value}_max"].cast(pa.int64()),
            }
        )

    def merge(self, accs: pa.Table, key: str) -> pa.Table:
        grouped = accs.group_by(key).aggregate([("n", "sum"), ("total", "sum"), ("vmax", "max")])
        return pa.table(
            {
                key: grouped[key],
                "n": grouped["n_sum"].cast(pa.int64()),
                "total": grouped["total_sum"].cast(pa.int64()),
                "vmax": grouped["vmax_max"].cast(pa.int64()),
            }
        )


def combine_with(df: DataFrame, key: str, value: str, combiner) -> DataFrame:
    """Aggregate ``value`` per ``key`` with a user combiner (``create`` and ``merge``).

    Each input split folds all its batches into one accumulator per key it holds; the
    shuffle then carries one accumulator per (key, split), and each key's final merge
    sees at most one row per split, however many rows the key has.
    """
    key_type = df.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, {combiner.fields}"

    def per_split(batches):
        acc = None
        for batch in batches:
            part = combiner.create(pa.Table.from_batches([batch]), key, value)
            acc = part if acc is None else combiner.merge(pa.concat_tables([acc, part]), key)
        if acc is not None:
            yield from acc.to_batches()

    def finish(accs: pa.Table) -> pa.Table:
        return combiner.merge(accs, key)

    partial = df.select(key, value).mapInArrow(per_split, schema)
    return partial.groupBy(key).applyInArrow(finish, schema)


def udf_item(line: Column | str) -> Column:
    """The item of a log line computed by the Python function :func:`_last_segment`."""
    return last_segment(F.col(line) if isinstance(line, str) else line)
