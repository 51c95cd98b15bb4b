"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from welltally.errors import MissingInputError
from welltally.session import TABLE_WRITE_CONF, temporary_conf_defaults
from welltally.sources.files import TempFolder, HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> HadoopPath:
    """The folder named in ``spark.checkpoint.dir``; where none is named, one in the warehouse."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _default_scratch_root(spark))
    return HadoopPath(spark, configured_dir or sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession) -> TempFolder:
    """Create a temporary folder under the scratch root."""
    return TempFolder(get_scratch_root(spark), "welltally")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage, for results that several steps reuse."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def write_parquet(df: DataFrame, path: str, mode: str | None = None) -> None:
    """Write ``df`` to ``path`` as Parquet, using tasks of bounded size."""
    with temporary_conf_defaults(df.sparkSession, TABLE_WRITE_CONF):
        df.write.parquet(path, mode)


@contextmanager
def staged_table(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Stage ``df`` as a temporary Parquet table that is deleted when the ``with`` block exits."""
    folder = create_scratch_folder(spark)
    try:
        write_parquet(df, folder.path)
        yield spark.read.schema(df.schema).parquet(folder.path)
    finally:
        folder.discard()


def _default_scratch_root(spark: SparkSession) -> str:
    warehouse = HadoopPath(spark, spark.conf.get("spark.sql.warehouse.dir")).qualified()
    if warehouse.path.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise MissingInputError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return (warehouse / "checkpoints").path
