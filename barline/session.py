"""Spark session settings and the shared work folder used by sinks and streams."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, ANSI arithmetic, adaptive
# execution (runtime broadcast decisions, partition coalescing, skew splits).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # A window buffers one series per key; histories of about 3,700 bars sit near the default
    # 4,096-row buffer, so leave room before a series spills to disk.
    "spark.sql.windowExec.buffer.in.memory.threshold": "16384",
    # Skips recording the Python call site of every DataFrame call (three JVM round trips each);
    # errors then name the failing expression without its Python line.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "barline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Return a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no folder set, a fresh temporary folder is
    created and registered; on a cluster the setting is required, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="barline-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared checkpoint root that no earlier run used. Spark creates it with the first write."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
