"""Dropping redelivered log records."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_redelivered(df: DataFrame) -> DataFrame:
    """One row per record. Redelivered rows are exact copies of their original, so
    dropping repeated whole rows keeps each record id once.

    Pass only columns taken or derived from the record itself (no per-delivery values),
    so that the copies of a record stay equal. Whole-row distinct is a hash aggregate
    on all columns, partially applied on each split before the shuffle; keeping one row
    per id with the other columns as payload would need a sort-based aggregate, since
    string payloads do not fit a hash aggregate's fixed-width buffer. The shuffle is
    keyed by the record's columns, near-unique per record, so it is balanced.
    """
    return df.distinct()
