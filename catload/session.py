"""Shared storage for a session: where runs write their tables.

On a cluster every executor must reach these folders, so they live under the
checkpoint folder the cluster names in ``spark.checkpoint.dir`` (or the
context's checkpoint directory). Only a session that runs in one local process
may leave it unset; its folders then lie beside the session's warehouse. A
cluster session without the setting is refused.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises on a cluster that names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if master == "local" or master.startswith("local["):
        return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_catload_shared"
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() use the shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables under the shared folder."""
    return f"{shared_dir(spark)}/catload-runs/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared folder, cutting the lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and read it back.

    Later steps read the table, so nothing before it runs again when an
    executor is lost, and only the columns they need are scanned.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
