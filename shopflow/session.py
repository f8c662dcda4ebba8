"""Session helpers: a tuned SparkSession and the shared work folder of a run."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORK_ROOT_CONF = "spark.shopflow.workRoot"


def build_session(app_name: str = "shopflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here relies on.

    Adaptive execution re-plans joins and partition counts from runtime sizes;
    it also turns a sort-merge join into a broadcast join only when the measured
    side is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state."
                       "RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs of this session.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session that
    has none gets a fresh private folder, remembered in the session (under
    ``WORK_ROOT_CONF``) so later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(WORK_ROOT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="shopflow-")
        spark.conf.set(WORK_ROOT_CONF, root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one job run."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
