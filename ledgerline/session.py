"""Session helpers: sensible defaults for the jobs and a shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ledgerline",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with AQE and skew-join handling switched on."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path, for Spark's readers and writers, under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` and keeps its scheme. Only a
    local session may leave it unset: it then gets a private temporary folder.
    On a cluster that would put each executor's files on its own disk, so it is
    an error there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="ledgerline-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{os.urandom(6).hex()}"


def shared_folder(spark: SparkSession, name: str) -> str:
    """As shared_path, but for code that writes files itself: a plain path, created if it is on a mounted disk."""
    path = shared_path(spark, name)
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    if "://" not in path:
        os.makedirs(path)
    return path
