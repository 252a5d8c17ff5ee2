"""Where streaming jobs keep checkpoints and outputs.

Checkpoints must live on storage every executor and a restarted driver can
reach, so the root is the session's ``spark.checkpoint.dir`` (set by the
cluster); nothing falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

AVAILABLE_NOW = {"availableNow": True}
EVERY_20_SECONDS = {"processingTime": "20 seconds"}


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/aerotally/{job}/{uuid.uuid4().hex}"
