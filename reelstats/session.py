"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion from measured sizes) and UTC times.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "reelstats",
                  conf: dict | None = None) -> SparkSession:
    """Return a session with the recommended settings.

    On a cluster, leave ``master`` unset so that spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints and stored tables go there, so that they outlive lost
    executors. When nothing names a folder, a local session (a laptop run or a
    test) gets a fresh private one, registered as the checkpoint folder; a
    cluster session raises, since a machine-local folder would not survive
    the loss of the machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        root = configured
    elif current:
        # setCheckpointDir adds a per-context subfolder; its parent is stable.
        root = current.rstrip("/").rsplit("/", 1)[0]
    elif spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="reelstats-")
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    if not current:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/reelstats/{purpose}/{uuid.uuid4().hex}"
