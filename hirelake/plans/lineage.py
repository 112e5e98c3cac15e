"""Cutting lineage in iterative jobs with reliable checkpoints.

Iterative jobs (label propagation, incremental runs) checkpoint to the
shared folder the cluster names in `spark.checkpoint.dir`, so a lost
executor never forces a recompute from the start and plans stay small.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, installing `spark.checkpoint.dir` if only the setting is given."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        # A single-machine session has no shared folder; its own temp space serves.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hirelake-checkpoints-"))
        return sc.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint of df; requires a configured checkpoint folder."""
    if checkpoint_dir(df.sparkSession) is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    return df.checkpoint(eager=True)
