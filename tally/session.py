"""Session helpers.

Jobs that write (sinks, ingest tables, streaming checkpoints) put their output under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be shared by every
executor (HDFS, S3, a shared mount), so it is read from the session rather than invented.
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir`` of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        app = spark.sparkContext.applicationId
        root = _LOCAL_ROOTS.get(app)
        if root is None:
            root = tempfile.mkdtemp(prefix="tally-")
            _LOCAL_ROOTS[app] = root
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and cut its lineage there.

    The files stay until the folder is cleared, or, with
    ``spark.cleaner.referenceTracking.cleanCheckpoints=true``, until the result is out of use.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, under the shared work folder."""
    return f"{work_root(spark)}/tally/{label}-{uuid.uuid4().hex[:16]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that plain-Python code (sqlite, os) can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tally") -> SparkSession:
    """A local session with the settings the jobs are tuned for (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
