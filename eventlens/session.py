"""Spark session settings the library relies on.

Everything in the library is a plain DataFrame-to-DataFrame function, so any
SparkSession works.  These helpers only pin the few settings that change
results or stability:

* the session time zone is UTC, so epoch seconds and ``yyyy-MM-dd HH:mm:ss``
  text map to the same instants on every worker;
* adaptive query execution stays on, including skew-join splitting, so hot
  keys in joins are split at run time;
* JSON objects may repeat a field, of which the last counts;
* streaming state lives in RocksDB, which ``transformWithStateInPandas``
  requires and which keeps large per-key state off the JVM heap.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings applied to every session the library builds or is handed.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``REQUIRED_CONF`` to a live session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "eventlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's settings.

    ``shuffle_partitions`` should be sized to the cluster: roughly the input
    size divided by 128-256 MB.  The local default of 8 matches a small
    machine.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g"))
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; that value is always
    used when present.  Only when it is unset and all tasks run on this
    machine (a laptop or a test) is a fresh private folder created and
    recorded in the session, so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="eventlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), *parts)


def stage(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage with files that outlive any executor.  Each call
    takes a new folder; like Spark's own checkpoints, the folders stay until
    the owner of the checkpoint folder clears it.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
