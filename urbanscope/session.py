"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution turns small joined
# sides into broadcasts after measuring them, coalesces tiny shuffle
# partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster it must be set (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``) to a folder every executor can reach.
    Only a local-mode session without one gets a folder of its own.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if found:
            sc.setCheckpointDir(found)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job outputs"
            )
        found = tempfile.mkdtemp(prefix="urbanscope-checkpoints-")
        sc.setCheckpointDir(found)
        found = sc.getCheckpointDir()
    return found


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root.rstrip("/"), "jobs", job, uuid.uuid4().hex)


def stored(df: DataFrame, job: str, path: str | None = None) -> DataFrame:
    """``df`` written as Parquet to ``path``, a new folder, and read back.

    Without a path it gets a fresh folder in the work folder. Plans over the
    copy never recompute what made it, and it outlives lost executors.
    """
    path = path or new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
