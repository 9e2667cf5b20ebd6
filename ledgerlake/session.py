"""Session settings and the shared working folder for checkpoints and tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerlake") -> SparkSession:
    """A session with the settings every job here assumes.

    UTC timestamps (windows are epoch aligned), ANSI arithmetic, adaptive
    execution with skew handling, streaming state in RocksDB (per-client
    state can outgrow executor memory), and no web UI.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  Only when the session leaves it
    unset (local runs and tests) a fresh local folder is made, once per
    application, and also used for RDD checkpoints.  On a cluster, whose
    machines do not share local folders, an unset one is an error.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all machines of the cluster share")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_FOLDERS:
        _LOCAL_FOLDERS[app] = tempfile.mkdtemp(prefix="ledgerlake-")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_FOLDERS[app], "rdd-checkpoints"))
    return _LOCAL_FOLDERS[app]


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), job, uuid.uuid4().hex)
