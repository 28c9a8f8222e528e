"""Scratch and output folders under the cluster's shared checkpoint directory.

Jobs that must write (stores, exports, stream checkpoints) take explicit
paths. When a caller gives none, a fresh folder is made under
``spark.checkpoint.dir``, which a cluster points at shared storage; each
call gets its own folder, so no run overwrites or deletes another's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether ``DataFrame.checkpoint`` has a reliable folder to write to."""
    return bool(spark.sparkContext.getCheckpointDir())


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; fails if the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job."""
    return f"{checkpoint_root(spark)}/tickbars/{name}-{uuid.uuid4().hex[:12]}"
