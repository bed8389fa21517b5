"""Where jobs put intermediate tables when the caller names no folder.

Intermediate tables go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder, so a lost
executor or a restarted driver still finds them.  Only a local session with no
checkpoint folder gets one made for it (as tests do).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating one only for local masters."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pagetally-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their tables"
        )
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize_small(df: DataFrame) -> DataFrame:
    """Checkpoint a small aggregate that a job reads several times.

    The rows go to the shared checkpoint folder once, which cuts the lineage,
    so later reads (including scalar subqueries) do not recompute the input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
