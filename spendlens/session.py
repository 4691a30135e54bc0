"""Spark session settings and shared scratch locations.

The session enables adaptive query execution so that Spark measures shuffle sizes at run
time: a join side that turns out small is broadcast, partitions are coalesced, and a
partition made huge by one hot customer is split across tasks (skew join). Streaming
state (the keys of every landed line, per-customer subtotals) lives in RocksDB, so it
can outgrow executor memory, with changelog checkpoints to keep commits small.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; a cluster's own values for other keys are left alone.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "spendlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the adaptive-execution settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The folder must be visible to every executor, so it is read from the session. Only a
    local-mode session without the setting gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="spendlens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for one run's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/spendlens-scratch/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, table: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return os.path.join(folder, f"{table}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{table}.parquet"
