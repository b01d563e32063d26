"""The Parquet tables the jobs read, addressed as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

# The delivered access log, one row per log record as the collector received it.
ACCESS_LOG_SCHEMA = StructType(
    [
        StructField("rec_id", LongType(), False),
        StructField("src_file", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("hit_ts", TimestampType(), True),
        StructField("arrived_at", TimestampType(), False),
        StructField("line", StringType(), True),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access log as plain text lines: a single ``line`` column, copies included."""
    return read_table(spark, data_dir, "access_log").select("line")
