"""Text folders: one row per line, lines ended by ``\\n``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, path: str, line_col: str = "line") -> DataFrame:
    """Every line of every file under ``path``, with a fixed one-column schema.

    Only ``\\n`` ends a line; a carriage return right before it belongs to the line end
    and is removed, any other character is kept. Empty lines are empty strings.
    """
    raw = (
        spark.read.schema(f"{line_col} string")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
    )
    return raw.select(F.regexp_replace(line_col, "\r\\z", "").alias(line_col))


def scan_grouped_text(spark: SparkSession, path: str, group_col: str,
                      line_col: str = "line") -> DataFrame:
    """Lines of a folder written with one sub-folder per group: ``group, line``.

    The group is read as a string exactly as written (``01`` stays ``01``). Spark stores
    an empty group name under its default-partition folder, which reads back as null;
    as the writer never receives null groups, null is mapped back to the empty name.
    """
    raw = (
        spark.read.schema(f"{line_col} string, {group_col} string")
        .option("lineSep", "\n")
        .text(path)
    )
    return raw.select(F.coalesce(F.col(group_col), F.lit("")).alias(group_col), line_col)
