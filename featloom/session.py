"""Session construction and the shared working folder.

Jobs that must cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``.  On a cluster that setting points at shared storage; a
local session without it gets a fresh private folder so tests can run.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs rely on: UTC wall clock, adaptive execution with
# skew splitting (a single key may hold a large share of the rows).
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Python workers get rows by size, so batches of long texts fit in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def build_session(master: str | None = None, app_name: str = "featloom",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SQL_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset (a
    local session) does it create a private folder and register it.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        try:
            current = spark.sparkContext.getCheckpointDir()
        except Exception:
            current = None
    if not current:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError(f"spark.checkpoint.dir must name shared storage on {master}")
        current = tempfile.mkdtemp(prefix="featloom-")
        spark.conf.set("spark.checkpoint.dir", current)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
    except Exception:
        pass
    return current.rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique path for the output of one run; writers create it."""
    return f"{work_dir(spark)}/featloom-out/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise a DataFrame in the reliable checkpoint folder."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
