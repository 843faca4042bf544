"""Spark session settings and the shared storage folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock, adaptive execution with skew-join
# splitting, and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "storelens",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Without ``master`` and ``shuffle_partitions``, those of the cluster hold.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All shop times are UTC; day boundaries must not follow the host zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def storage_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write: the cluster's checkpoint folder.

    The folder is read from the session (``spark.checkpoint.dir`` or the
    context's checkpoint directory).  Only a local session without one gets a
    fresh temporary folder, which then also becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="storelens-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A path under the storage root that no earlier run has used."""
    return f"{storage_root(spark)}/storelens/{name}/{uuid.uuid4().hex}"
