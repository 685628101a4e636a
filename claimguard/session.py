"""Session settings the jobs rely on: the shared checkpoint folder and a work area."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a folder and return it.

    A cluster names a shared folder in spark.checkpoint.dir. Only a local
    session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master == "local" or sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimguard-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage for checkpoints")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint area for one job's outputs."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/claimguard/{purpose}-{uuid.uuid4().hex[:12]}"
