"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Streaming checkpoints, staged tables and lineage cuts live under it, so a
    lost executor or a restarted job finds them again.  When neither is set, a
    session on one machine gets a temporary folder; on a cluster that folder
    would not be shared, so the function raises.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), purpose, uuid.uuid4().hex)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows written once as Parquet under the checkpoint root and read back.

    Later steps then read them from shared storage instead of computing them again, also after an executor is lost.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
