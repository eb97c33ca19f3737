"""Session settings and shared working folders.

Jobs that stage or land data write under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never under a machine-local temporary
folder, so a lost executor or a restarted driver still finds its files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a sell-out job wants whatever the cluster size: adaptive execution
# (runtime coalescing to ~128 MB partitions, skew splitting, broadcast of
# small join sides measured at run time), RocksDB for streaming state that
# outgrows executor memory, zone-free timestamps, JSON objects that repeat a
# key read with its last value, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tillflow", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: staging and landing need a folder that
    every executor and a restarted driver can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; tillflow stages data under that shared folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/tillflow/{label}-{uuid.uuid4().hex[:12]}"
