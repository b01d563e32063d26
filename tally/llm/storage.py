"""Intermediate tables in the folder that the session shares between executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.session import new_output_dir

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Let Python workers get about 4 MB of rows at a time instead of 64.

    A worker and the JVM beside it hold a batch several times over, which counts where rows are long texts or
    sets. This holds for the rest of the session. A limit that the session already has stays.
    """
    if _BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def saved(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a new shared folder and read them back.

    This cuts the lineage: what is read from here is neither computed again nor lost with an
    executor. The folder stays until the owner of ``spark.checkpoint.dir`` clears it.
    """
    bound_batches(rows.sparkSession)
    path = new_output_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
