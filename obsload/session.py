"""Where jobs keep their intermediate tables.

Staged batches, checkpoints and job logs go under the checkpoint folder the session
names (``spark.checkpoint.dir``), which on a cluster is a folder every executor can
reach.  Only a local-mode session without that setting gets a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a new local folder only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="obsload-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the checkpoint folder."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str) -> str:
    """A folder path under the checkpoint folder that is the same for every run of the
    named job, so that a restarted job finds the progress of the stopped one."""
    return f"{scratch_root(spark)}/{name}"
