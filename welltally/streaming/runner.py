"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from welltally.session import LOW_MEMORY_TASK_CONF, temporary_conf_defaults
from welltally.sources.lakehouse import Lakehouse, Table

# PySpark starts its callback server on first use, and that initialization is not thread-safe.
_INIT_LOCK = threading.Lock()


def run_available_now(
    stream: DataFrame,
    lake: Lakehouse,
    table: Table,
    on_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Process all data that is new since the last run for ``table`` with ``on_batch``, then stop.

    After a failure the unfinished batch is replayed with the same rows and batch ID, so
    ``on_batch`` must be idempotent. Returns the stopped query for access to its progress reports.
    """
    with _INIT_LOCK:
        writer = stream.writeStream.foreachBatch(on_batch)
    with temporary_conf_defaults(lake.spark, LOW_MEMORY_TASK_CONF):
        query = writer.trigger(availableNow=True).start(
            outputMode=output_mode, checkpointLocation=lake.checkpoint_path(table)
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
    return query


def add_batch_id(df: DataFrame, batch_id: int = 0) -> DataFrame:
    """Add a ``batch_id`` column that identifies the source micro-batch."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
