"""Recommended Spark session configuration for the library."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Feeds compress to a few bytes per row, so the 4 MiB default puts millions of rows in one task.
SMALL_SPLIT_CONF = {"spark.sql.files.openCostInBytes": str(128 * 1024)}

# A feed row takes over 100 bytes in a sort, so a task that reads the default 128 MiB spills.
# Concurrent output writers let a task write its partitions without sorting the rows first.
LOW_MEMORY_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": str(16 * 1024 * 1024),
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}
TABLE_WRITE_CONF = {
    **LOW_MEMORY_TASK_CONF,
    "spark.sql.parquet.compression.codec": "zstd",
}

# Spark's default INT96 timestamps have no min/max statistics, so month filters can't skip files.
TIMESTAMP_STATS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Keep streaming state off the executor heap and checkpoint only each micro-batch's changes.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DEFAULT_SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every load runs the same plans, so reuse their generated code, including across streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_CONF_LOCK = threading.Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session; ``settings`` override the library's defaults."""
    merged_conf = {**DEFAULT_SESSION_CONF, **(settings or {})}
    spark = (
        SparkSession.builder.appName("welltally").config(map=merged_conf).getOrCreate()
    )
    apply_conf_defaults(
        spark, {**SMALL_SPLIT_CONF, **TIMESTAMP_STATS_CONF, **ROCKSDB_STATE_CONF}
    )
    return spark


def apply_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply the ``defaults`` that are not already set on the session and return their keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Scope :func:`apply_conf_defaults` to a ``with`` block, leaving the user's writes unaffected.

    Settings are reference-counted: if concurrent jobs overlap, each stays set until the last exits.
    """
    with _CONF_LOCK:
        applied_keys = apply_conf_defaults(spark, defaults)
        managed_keys = [
            key
            for key in defaults
            if key in applied_keys or (spark, key) in _conf_ref_counts
        ]
        _conf_ref_counts.update((spark, key) for key in managed_keys)
    try:
        yield
    finally:
        with _CONF_LOCK:
            for key in managed_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)
