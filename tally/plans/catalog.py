"""Seeded string folds over the subject catalog, sliced into even halves by subject id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import folds, positions
from tally.sources.tables import read_table


def _sliced_subjects(spark: SparkSession, data_dir: str, num_slices: int) -> DataFrame:
    subjects = read_table(spark, data_dir, "subjects").select("subject_id", "subject")
    return positions.tag_slices(subjects, [F.col("subject_id")], num_slices)


def aggregate_concat(spark: SparkSession, data_dir: str, seed: str = "=",
                     num_slices: int = 2) -> DataFrame:
    """``seed + (seed + subjects of slice 0) + (seed + subjects of slice 1)``."""
    sliced = _sliced_subjects(spark, data_dir, num_slices)
    return folds.aggregate_concat(sliced, "subject", "pos", "bucket", num_slices, seed)


def fold_by_key(spark: SparkSession, data_dir: str, seed: str = "0",
                num_slices: int = 2) -> DataFrame:
    """Subjects keyed by length, folded with a seed inside each slice, then joined."""
    sliced = _sliced_subjects(spark, data_dir, num_slices).withColumn(
        "k", F.char_length("subject").cast("bigint")
    )
    return folds.fold_by_key_concat(sliced, "k", "subject", "pos", "bucket", seed)
