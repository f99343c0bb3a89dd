"""Where jobs keep what they write: under the cluster's shared checkpoint folder.

Jobs that persist results (run-stamped reports, maintained tables, streaming
checkpoints) take an explicit output path.  When a job is run without one it
uses a folder under the session's ``spark.checkpoint.dir``, which on a cluster
is shared storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``, on storage all
    executors share).  A local session without one gets a fresh temporary
    folder, since there every task runs on this machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir (shared storage) or pass an output path"
            )
        root = tempfile.mkdtemp(prefix="stockflow-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """A folder for ``job`` under the checkpoint root; ``fresh`` makes it unique."""
    base = f"{checkpoint_root(spark)}/stockflow/{job}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base
