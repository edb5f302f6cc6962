"""Session settings and the shared working folder.

Jobs that write (archives, staging copies, table copies, stream checkpoints)
work under the folder the cluster names in ``spark.checkpoint.dir``. That folder
must be on shared storage, so the same path is valid on every executor and
survives the loss of any one of them. Each job run takes a fresh sub-folder.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings every job relies on; a caller-built session may already carry them.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def shared_folder(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; an error when unset."""
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder on shared storage; "
            "jobs keep their archives, table copies and stream checkpoints there")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job, under the shared folder."""
    return posixpath.join(shared_folder(spark), "blotter-runs", f"{label}-{uuid.uuid4().hex[:12]}")


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended SQL settings on a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
