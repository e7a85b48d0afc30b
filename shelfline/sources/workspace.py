"""Where jobs keep what they write between steps.

Jobs that store tables, cut lineage or keep streaming checkpoints write below the folder the
cluster names in `spark.checkpoint.dir`, which is shared by every executor. Only a local-mode
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set to a new temporary folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfline-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession, purpose: str) -> str:
    """A folder for one purpose (stored marts, a stream's checkpoint, ...) in the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}"


def run_id() -> str:
    """A sortable, unique id for one run of a job: UTC time to the microsecond plus a random tag."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, purpose: str, name: str) -> DataFrame:
    """Write the rows to the shared work folder and read them back.

    Everything above the result starts from files that all executors reach, so a step used several
    times runs once, and a lost executor costs no recomputation of the steps below.
    """
    path = f"{work_root(df.sparkSession, purpose)}/{name}-{run_id()}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
