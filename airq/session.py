"""Session-level helpers: where jobs may write, and sensible settings.

Jobs that write tables, cut lineage or keep streaming checkpoints put their
files under the shared folder named by ``spark.checkpoint.dir``.  On a cluster
that setting must point at storage every executor can reach (HDFS, S3, ...);
the helpers only fall back to a fresh local folder when Spark runs in local
mode and nothing is configured, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    master is local, a new local folder is made and registered as the
    checkpoint directory; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write tables"
        )
    folder = tempfile.mkdtemp(prefix="airq-work-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return folder


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work dir for one run of a job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitioning."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200
