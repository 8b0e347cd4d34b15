"""Shared storage locations taken from the session.

Checkpoints and stream state go to the folder the cluster names in
`spark.checkpoint.dir`; warehouse tables go under `spark.sql.warehouse.dir`.
Both are shared by every executor on a cluster. A folder is set here only when
the session has none.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, setting one under the warehouse if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        ensure_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = f"{warehouse_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession, folder: str | None = None) -> None:
    """Make `DataFrame.checkpoint` usable, keeping a folder already set."""
    if spark.sparkContext.getCheckpointDir():
        return
    folder = folder or spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def state_folder(spark: SparkSession, job: str, *identity: str) -> str:
    """A stable folder for a job's durable state, keyed by what it reads."""
    key = hashlib.sha1("\x1f".join(identity).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/ridemart/{job}/{key}"
