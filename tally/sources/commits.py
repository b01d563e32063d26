"""A small append-only log of finished steps, kept as Parquet beside the data it speaks of.

A step first writes its files under a new name and then adds a record. What no record names was left
by a stopped run and is ignored, so a restart never reads half of a step.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows under ``path``, or none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def records(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """All records: one for each finished step, few enough for the driver."""
    return read_or_empty(spark, path, schema).collect()


def add_record(spark: SparkSession, path: str, schema: str, values: tuple) -> None:
    """Add one record, as a single file that appears at once."""
    fields = [F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(StructType.fromDDL(schema), values)]
    spark.range(1, numPartitions=1).select(*fields).write.mode("append").parquet(path)
