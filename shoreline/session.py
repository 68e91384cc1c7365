"""Session settings and the shared work folder.

The library never picks a machine-local folder on a cluster: jobs that must
write intermediate zones do so under the folder named by the session's
``spark.checkpoint.dir``. Only a local-mode session with no such setting gets
a fresh folder under the system temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a lake job wants at any scale: adaptive execution re-plans joins
# and partition counts at runtime, splits skewed shuffle partitions, and
# dates are derived in UTC. Zone writes rebalance on the date, which puts each
# date in one shuffle partition; a small coalescing floor keeps many small
# dates spread over writer tasks (large data is sized by the advisory
# partition size, which this floor never overrides).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "shoreline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate zones: ``spark.checkpoint.dir``.

    When the setting is absent on a local-mode session (tests, laptops), a
    fresh temporary folder is created and registered as the checkpoint dir.
    On a cluster an absent setting is an error, because a local folder would
    not be visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoreline-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
