"""Session settings and the shared work folder.

Jobs that write (exports, snapshots, refreshes, stream checkpoints) put their
files under a fresh folder inside ``spark.checkpoint.dir``, which on a cluster
must name shared storage.  Only a local-mode session without that setting
gets a folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName("activity-analytics")
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; local sessions without one get their own."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.removeprefix("file:")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="activity-analytics-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().removeprefix("file:")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")
