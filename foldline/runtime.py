"""Where jobs keep the tables they materialize.

Jobs write intermediate and output tables under the session's
``spark.checkpoint.dir``, a folder every executor can reach, in a fresh
sub-folder per run; nothing is written to machine-local temporary space.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for materialized tables")
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "foldline", job, uuid.uuid4().hex)
