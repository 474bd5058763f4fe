"""Session helpers: shared storage locations taken from the Spark session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    A folder that the session already uses is kept; else the one named by
    ``spark.checkpoint.dir`` is taken. A local session without either gets a
    private folder. On a cluster that would lose files with their machine, so
    there the setting is required.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            path = tempfile.mkdtemp(prefix="gridcast-ckpt-")
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used location under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/gridcast/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the shared checkpoint folder (it survives the loss of an executor)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
