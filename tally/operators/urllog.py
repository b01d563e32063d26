"""Parsing URL log lines into (host, grp, item) and counting hits per (grp, item)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.urls import invalid_reason, url_group, url_host, url_item, url_prefix


def parse_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``prefix``, ``host``, ``grp``, ``item`` and ``reason`` (null when valid).

    Fields follow the rules of :mod:`tally.functions.urls`; for an invalid line
    ``host`` and ``grp`` are null, and ``prefix`` and ``item`` are set only when the
    line has a ``/``.
    """
    line = F.col(line_col)
    with_prefix = df.withColumns({"prefix": url_prefix(line), "item": url_item(line)})
    with_host = with_prefix.withColumn("_host", url_host(F.col("prefix")))
    reason = invalid_reason(line, F.col("_host"))
    parsed = with_host.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return parsed.withColumns(
        {
            "host": F.when(valid, F.col("_host")),
            "grp": F.when(valid, url_group(F.col("_host"))),
            "item": F.when(line.contains("/"), F.col("item")),
        }
    ).drop("_host")


def valid_hits(df: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per valid line: the ``keep`` columns, then ``host``, ``grp``, ``item``.

    The validity filter runs right after the scan, before any shuffle.
    """
    line = F.col(line_col)
    fields = df.select(
        *keep,
        url_host(url_prefix(line)).alias("host"),
        url_item(line).alias("item"),
        line.contains("/").alias("_has_slash"),
    )
    return fields.where(F.col("_has_slash") & (F.col("host") != "")).select(
        *keep, "host", url_group(F.col("host")).alias("grp"), "item"
    )


def group_item_counts(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Hits per (grp, item): ``grp, item, cnt``.

    The aggregate runs partially on each input split before the shuffle, so a hot item
    (a tenth of all rows) reaches the exchange as one row per split, not as raw hits.
    """
    return valid_hits(df, line_col).groupBy("grp", "item").agg(F.count(F.lit(1)).alias("cnt"))
