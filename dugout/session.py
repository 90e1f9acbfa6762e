"""Spark session settings and the shared work folder.

Every job in the package is a plain DataFrame function; this module only
collects the session settings the jobs are tuned for and the one place where
jobs find a shared folder for checkpoints, stream state and written tables.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume. AQE re-plans joins from measured sizes (a small
# side becomes a broadcast only after its real size is known), coalesces small
# shuffle partitions and splits skewed ones; the session time zone is pinned
# so that date arithmetic on instants means UTC. Streaming aggregates keep one
# state row per key with no watermark (late rows must reach old groups), so
# their state lives in RocksDB rather than on the JVM heap.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# On a cluster, shuffles start with many partitions and AQE coalesces them to
# the advisory size: AQE can merge small partitions but does not split large
# ones (except skewed join keys), so the initial count must fit the largest
# stage, not the smallest.
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
}


def build_session(app_name: str = "dugout", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package's default settings applied.

    Cluster sessions (any master but ``local``) also get ``CLUSTER_CONF``
    unless ``extra_conf`` sets those keys.
    """
    extra_conf = extra_conf or {}
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **extra_conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not spark.sparkContext.master.startswith("local"):
        for key, value in CLUSTER_CONF.items():
            if key not in extra_conf:
                spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, streaming state and intermediate tables go here so that a
    lost executor never takes them along. The session's setting is used as
    is. Only a local-mode session with no setting gets a fresh folder of its
    own; on a cluster a missing setting is an error, since a machine-local
    folder would silently break there. The SparkContext's checkpoint folder
    is pointed at the same place when it has none.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
        path = os.path.join(tempfile.mkdtemp(prefix="run-"), "checkpoints")
        spark.conf.set("spark.checkpoint.dir", path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
