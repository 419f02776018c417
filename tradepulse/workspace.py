"""Where jobs keep the files they write: a fresh folder per run under a shared location.

The location comes from the session, never from a machine-local temporary folder:
`spark.checkpoint.dir`, the cluster's shared checkpoint folder. Only a session on one machine
may leave it unset; it then uses the SQL warehouse folder. Each run takes a new sub-folder, so two
runs never touch each other's files and nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and job outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = spark.conf.get("spark.sql.warehouse.dir")
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder path for one run of `job`."""
    return f"{shared_root(spark)}/tradepulse-runs/{job}-{uuid.uuid4().hex[:12]}"


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when `folder` holds Spark's success marker, i.e. a write to it committed."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def checkpointed(df):
    """`df` computed once and stored under the session's checkpoint folder (a reliable
    checkpoint, which survives executor loss), with its lineage cut. When the session
    names no checkpoint folder, one under the shared root is set first."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/tradepulse-checkpoints")
    return df.checkpoint(eager=True)
