"""Readers for the archive, a folder with one ``<name>.parquet`` file or folder per input table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.sources.feeds import FEEDS, UPLOAD_SCHEMA
from welltally.sources.files import HadoopPath
from welltally.sources.streams import build_file_stream_reader

SCHEMAS = {
    **{feed.archive: feed.raw_schema for feed in FEEDS},
    "cost_plan": "well_no bigint, fecha date, opex_usd double, capex_usd double",
    "cost_plan_revisions": (
        "revision_id bigint, well_no bigint, fecha date, opex_usd double, capex_usd double, "
        "revised_at timestamp"
    ),
    "csv_uploads": UPLOAD_SCHEMA,
    "model_runs": (
        "run_id string, experiment_id bigint, run_name string, run_status string, "
        "start_time timestamp, end_time timestamp, n_estimators int, artifact_path string"
    ),
    "run_metrics": "run_id string, metric_name string, metric_value double, logged_at timestamp",
    "issued_forecasts": (
        "run_id string, pozo_id string, mes timestamp, forecast_bbl double, risk_score double, "
        "issued_at timestamp"
    ),
}

# Default cutoff for replaying the archive as two incremental loads.
DEFAULT_LOAD_CUTOFFS = (datetime(2025, 7, 1, tzinfo=timezone.utc),)


def read_archive(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an archived table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_archive(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an archived table as a file stream."""
    path = f"{data_dir}/{table_name}.parquet"
    if HadoopPath(spark, path).is_file():
        # File streams accept only directories and globs, so use a glob matching just this file.
        path = f"{data_dir}/{{{table_name}.parquet}}"
    return build_file_stream_reader(
        spark, SCHEMAS[table_name], files_per_batch
    ).parquet(path)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived uploads, one row per file."""
    return read_archive(spark, data_dir, "csv_uploads")


def stream_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived uploads as a stream."""
    return stream_archive(spark, data_dir, "csv_uploads")


def split_into_loads(
    df: DataFrame, cutoffs: Sequence[datetime], arrival: str = "landed_at"
) -> list[DataFrame]:
    """Split ``df`` on the ``arrival`` column; each of the ascending ``cutoffs`` starts a load."""
    loads = []
    for start, end in pairwise([None, *cutoffs, None]):
        load_df = df if start is None else df.filter(F.col(arrival) >= start)
        loads.append(load_df if end is None else load_df.filter(F.col(arrival) < end))
    return loads
