"""Session settings and the shared working folder of a job.

Jobs that write (text output, keyed tables, dump files, stream checkpoints)
put their files under the folder the cluster names in ``spark.checkpoint.dir``;
that folder is shared by every executor, so it is also where lineage is cut.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8,
                  app_name: str = "kvtally") -> SparkSession:
    """A session with adaptive execution on and the UI off.

    Adaptive query execution re-plans at each shuffle: it turns a join into a
    broadcast only when the measured size of one side is small, splits skewed
    partitions of a sort-merge join, and merges tiny partitions.  With
    ``master=None`` the master comes from ``spark-submit``; with
    ``shuffle_partitions=None`` the cluster's setting is kept.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Within the block, the session's setting ``key`` is ``value``."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    ``spark.checkpoint.dir`` names it when the session starts.  Where it is unset
    and Spark runs in local mode, one machine is the whole cluster, so a fresh
    local folder is used.  On a cluster the function raises an error instead,
    because the executors would not see such a folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="kvtally-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job``, unique to this call, under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
