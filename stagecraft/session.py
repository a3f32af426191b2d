"""Where jobs keep reliable checkpoints and the folders they write.

Jobs that must cut lineage (surrogate numbering, iterative graph search) or persist
state (streaming checkpoints, resumable loads) use the folder named by the session's
``spark.checkpoint.dir``, which on a cluster must be shared storage. Only a local-mode
session without that setting gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for an unset local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stagecraft-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder on shared storage "
        "(for example an HDFS or object-store path) before running stagecraft jobs"
    )


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
