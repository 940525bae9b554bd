"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC session time, adaptive execution with
# partition coalescing and skew-join splitting, and no web UI.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "leaguelens") -> SparkSession:
    """A session for local runs and tests; on a cluster use the cluster's own builder."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in JOB_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in ``spark.checkpoint.dir``.

    On a cluster it must be set.  A local session that names none gets a
    fresh local folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        d = tempfile.mkdtemp(prefix="leaguelens-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's written tables, under the shared checkpoint folder.

    Every call returns a path no earlier run has used, so a job never
    overwrites the table it reads from and reruns never collide.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/leaguelens/{name}-{uuid.uuid4().hex}"
