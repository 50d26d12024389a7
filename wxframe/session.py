"""Spark session defaults and the shared storage folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (wall times are stored as
# timestamp_ntz and instants are converted explicitly), adaptive execution for
# runtime broadcast decisions, partition coalescing and skewed-join splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Readings take 10 to 20 times as much memory in a sort as in files and shuffles,
    # so tasks get smaller shares of both than Spark's default of 128 and 64 MB.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Spark 4.1 lets a Union claim its children's hash partitioning; a window
    # over such a union of window outputs then returned repeated rows. Keep
    # the exchange.
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "wxframe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on on an existing session."""
    for key, value in DEFAULT_CONF.items():
        if not key.startswith("spark.sql.execution.arrow"):
            spark.conf.set(key, value)


def store_root(spark: SparkSession) -> str:
    """Shared folder for snapshots, models and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``; every executor must be
    able to reach it. Only a local-mode session without that setting gets a
    fresh folder of its own, registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="wxframe-store-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, kind: str) -> str:
    """A fresh, never-before-used path under the shared folder."""
    return f"{store_root(spark)}/{kind}/{uuid.uuid4().hex}"
