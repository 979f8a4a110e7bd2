"""Shared storage for intermediate tables and lineage cuts.

Jobs that run iterative work (model fitting) or reuse one expensive result
several times cut the lineage by writing it out.  On a cluster the only safe
place for that is the shared folder the cluster names in
``spark.checkpoint.dir``; a machine-local temporary folder would vanish with
the executor that wrote it.  When the setting is absent and Spark runs in
local mode (tests, notebooks) a private temporary folder is created once.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables."""
    sc = spark.sparkContext
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="staywise-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder that every "
        "executor and the driver can reach (for example on HDFS or S3)."
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder."""
    return f"{shared_dir(spark)}/staywise/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and continue from the copy.

    Used where one result feeds several actions (for example medians and
    the imputed table, or the passes of an iterative fit), so upstream
    shuffles run once and a lost executor re-reads the copy instead of
    re-running the whole lineage.  A single job computes and writes the
    rows; reading the copy back keeps column pruning and filter pushdown.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

