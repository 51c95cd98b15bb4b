"""Cluster utilities for operators: materializing intermediate tables and shipping library code.

Each step writes a table to the shared checkpoint folder. Losing an executor therefore only reruns
tasks of the current step, and a step's shuffle files can be deleted as soon as it finishes. Joining
two materialized tables also lets adaptive query execution split skewed partitions.
"""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.session import temporary_conf_defaults
from welltally.sources.files import TempFolder
from welltally.sources.scratch import create_scratch_folder

MIB = 1024 * 1024
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * MIB),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Dictionary encoding does not help hashes or token ids; small row groups keep files splittable.
TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * MIB),
    "parquet.page.size.row.check.min": "4",
}
MAX_BROADCAST_ROWS = 500_000

_contexts_with_code: WeakSet[SparkContext] = WeakSet()


class Workspace:
    """Context manager that tracks an operator run's intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._tables: dict[TempFolder, DataFrame | None] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for folder in self._tables:
            folder.discard()

    def store(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``df`` as an intermediate table and return a DataFrame that reads it."""
        folder = create_scratch_folder(df.sparkSession)
        self._tables[folder] = None
        table = self._tables[folder] = write_table(df, folder.path, partition_by)
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given intermediate tables, which must not be read by any later step."""
        for folder, table in self._tables.items():
            if any(table is released for released in tables):
                folder.discard()


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared folder that outlives the workspace."""
    return write_table(df, create_scratch_folder(df.sparkSession).path)


def write_table(
    df: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Write ``df`` as Parquet to a new folder at ``path`` and return a DataFrame that reads it."""
    with temporary_conf_defaults(df.sparkSession, STEP_SETTINGS):
        df.write.options(**TABLE_OPTIONS | options).parquet(
            path, partitionBy=partition_by
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows; otherwise leave it to shuffle.

    Triggers a count and assumes that the rows are narrow.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def ship_code(spark: SparkSession) -> None:
    """Ship the library to the executors so that tasks can import it even if it is not installed."""
    if spark.sparkContext in _contexts_with_code:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
        for module_path in sorted(package_dir.rglob("*.py")):
            zip_file.write(module_path, module_path.relative_to(package_dir.parent))
    folder = create_scratch_folder(spark)
    folder.publish(f"{folder.name}.zip", buffer.getvalue())
    spark.sparkContext.addPyFile((folder / f"{folder.name}.zip").qualified().path)
    _contexts_with_code.add(spark.sparkContext)
