"""Session-level settings the jobs rely on.

The jobs never depend on the session time zone: every wall-clock conversion
names its zone explicitly. Working folders for staged writes and stream
checkpoints live under the session's checkpoint folder, which every executor
must be able to reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

NEW_YORK = "America/New_York"


def work_root(spark: SparkSession) -> str:
    """The shared folder under which jobs stage their own writes: the session's checkpoint folder.

    That is ``spark.checkpoint.dir``, or else what ``SparkContext.setCheckpointDir``
    was given. Without either there is no folder known to be shared by all
    executors, so this raises instead of choosing one on a single machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise ValueError("no checkpoint folder: set spark.checkpoint.dir or call SparkContext.setCheckpointDir with a folder that all executors share")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work root for one run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are tuned for; apply them when building a session.

    Adaptive execution coalesces small shuffle partitions, splits skewed
    join partitions and turns joins into broadcasts only when a side is
    measured below the threshold at run time.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        # Target size of a shuffle partition after adaptive coalescing; set
        # spark.sql.shuffle.partitions high (for example 4x the cores) and let
        # adaptive execution merge small ones.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }
