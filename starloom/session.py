"""Spark session settings and the shared checkpoint folder.

The engine relies on adaptive query execution for runtime re-planning:
small shuffles become broadcast joins, skewed join partitions are split
and post-shuffle partitions are coalesced.  Jobs that cut lineage use the
checkpoint folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects; a cluster may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streams that keep state, keep it on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "starloom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The folder comes from the session: the context's checkpoint folder if one
    is set, else the ``spark.checkpoint.dir`` setting.  There is no fallback to
    a machine-local folder, because executors on a cluster could not see it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
