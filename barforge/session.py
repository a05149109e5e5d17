"""Session settings the pipelines rely on.

Every time in this library is UTC: window starts, month partitions and the
epoch-millisecond conversions all assume the session time zone is UTC.
Jobs call :func:`use_utc` before building plans.

Jobs that cut lineage or keep streaming progress need a shared folder. On a
cluster that folder is ``spark.checkpoint.dir``; it is read from the session
and never invented. Only a local-mode session without the setting (a test,
a laptop run) gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, progress and written tables.

    Reads ``spark.checkpoint.dir`` from the session. A local-mode session
    without it gets a new private folder; a cluster session without it is an
    error, because a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder "
                "(HDFS, S3, ...) before running jobs that write or checkpoint")
        root = tempfile.mkdtemp(prefix="barforge-")
        spark.conf.set(CHECKPOINT_CONF, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), "runs",
                        f"{purpose}-{uuid.uuid4().hex[:12]}")
