"""Spark session settings the operators are designed for."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# How much larger a table is in memory than its files. Spark decides by this
# estimate what to broadcast; from the files' size alone it would send tables
# of millions of accounts or customers through the driver.
COMPRESSION_SETTING = "spark.sql.sources.fileCompressionFactor"

# Settings every job relies on: UTC for all date and hour arithmetic, adaptive
# execution to coalesce small shuffles, split skewed join partitions (one
# account may hold a large share of all transactions) and turn joins against
# small runtime-measured sides into broadcasts.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    COMPRESSION_SETTING: "16",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "ledgerlake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package's settings.

    On a cluster leave ``master`` unset so spark-submit decides; pass
    ``local[N]`` for a single machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session may
    leave it unset; a fresh temporary folder is then created and registered,
    and every later call returns the same one.
    """
    sc = spark.sparkContext
    current = sc.getConf().get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not current and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(current or tempfile.mkdtemp(prefix="ledgerlake-ckpt-"))
    return (current or sc.getCheckpointDir()).rstrip("/")
