"""Session construction and shared-storage locations."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is written against. They are applied only by
# ``build_session``; jobs never change the settings of a session they are given.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the package defaults.

    On a cluster, leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` to roughly input bytes / 128 MiB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, result logs and scratch tables go below it so that
    they survive the loss of any executor. A session without the setting is
    rejected instead of silently using machine-local storage.
    """
    root = None
    try:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    except Exception:
        root = None
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running this job")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one run of a job."""
    return posixpath.join(checkpoint_root(spark), "tessera", f"{name}-{uuid.uuid4().hex}")
