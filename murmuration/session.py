"""Session settings and shared working folders.

Jobs that write state (streaming checkpoints, keyed tables, checkpointed
lineage) put it under the folder the cluster names in ``spark.checkpoint.dir``.
Only a local session may leave it out; it then gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Render and bucket every timestamp in UTC, whatever the host zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating a local one only if unset."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="murmuration-")
    # Keep the context's directory in step so DataFrame.checkpoint() works.
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of a job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/murmuration/{name}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the checkpoint root and read it back, so that later steps don't compute it again."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
