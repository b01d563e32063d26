"""A distributed table from values held by the caller."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType


def from_collection(spark: SparkSession, values: Sequence, value_type=StringType(),
                    num_slices: int | None = None) -> DataFrame:
    """``pos, v``: one row per element of ``values`` with its 0-based position.

    The list is cut into ``num_slices`` contiguous slices (default: the session's
    parallelism), so ordering the rows by ``pos`` gives the list back.
    """
    schema = StructType([StructField("pos", LongType(), False), StructField("v", value_type, True)])
    rows = [(i, v) for i, v in enumerate(values)]
    slices = max(1, min(num_slices or spark.sparkContext.defaultParallelism, len(rows) or 1))
    return spark.createDataFrame(rows, schema).repartitionByRange(slices, "pos")
