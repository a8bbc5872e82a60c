"""Spark session defaults and the shared folder for job outputs.

Jobs that write (totals files, typed tables, quarantine tables, streaming
checkpoints) take their output paths as arguments.  When a caller does not
name one, :func:`shared_output_path` makes a fresh folder under the
cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.
That folder is visible to every executor, unlike a machine-local temporary
directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Defaults for a job session: adaptive execution re-plans shuffles at run
# time (coalescing small partitions, splitting skewed ones, choosing
# broadcast joins from measured sizes).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Larger scan splits mean fewer tasks and fewer partial sums to shuffle on
    # very large inputs; small inputs are still split across all cores.
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.session.timeZone": "UTC",
    # Streaming totals keep one state row per driver or date: RocksDB holds
    # millions of keys off the JVM heap and checkpoints only the changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "farebox", conf: dict | None = None) -> SparkSession:
    """A session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Raises when the session names none: outputs must go to storage that
    every executor and a restarted job can reach.
    """
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; pass output paths explicitly")
    return folder.rstrip("/")


def shared_output_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run of ``name``."""
    return f"{shared_folder(spark)}/farebox/{name}-{uuid.uuid4().hex}"
