"""Spark session setup with recommended defaults. The library also works with any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

# By default, a file stream lists each batch with one task per file, up to 10,000 tasks.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_DEFAULTS = {
    # Streaming state never expires, so store it on disk and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The billing stream keeps a small set per job. By default, Spark would fall back to
    # sort-based aggregation beyond 128 jobs.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
    # Hourly loads have small files. The default 4 MB open cost would limit a task to 32 files.
    "spark.sql.files.openCostInBytes": "256k",
}


def get_session(app_name: str = "gpumeter") -> SparkSession:
    """Get or create a session with the web UI disabled, then call :func:`apply_default_configs`."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", False)
    return apply_default_configs(builder.getOrCreate())


def apply_default_configs(spark: SparkSession) -> SparkSession:
    """Apply the recommended Spark configs without overriding any that are already set."""
    defaults = {
        **_DEFAULTS,
        LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
