"""Persist model run outputs: monthly forecasts and run metadata."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.operators.footprint import PartitionKeyFilter
from welltally.operators.upsert import upsert
from welltally.plans.forecasts import (
    FORECAST,
    keep_latest_batches,
    select_oil_forecasts,
)
from welltally.plans.runs import summarise_runs
from welltally.sources.archive import (
    DEFAULT_LOAD_CUTOFFS,
    read_archive,
    split_into_loads,
)
from welltally.sources.lakehouse import Lakehouse
from welltally.tables import (
    PREDICTION_HISTORY,
    PREDICTIONS,
    RUN_SUMMARY,
    WELL_MONTH_KEY,
)


def publish_forecasts(lake: Lakehouse, forecasts_df: DataFrame) -> None:
    """Overwrite each month's prediction history partition with its batch from ``forecasts_df``.

    Only the latest batch per month is written, since it supersedes the others. Other months' files
    are left untouched, and a batch older than the stored one is ignored.
    """
    table, existing_df = PREDICTION_HISTORY, None
    if lake.exists(table):
        existing_df = lake.read(table).filter(
            PartitionKeyFilter(forecasts_df, table).in_partitions
        )
    lake.replace_partitions(
        table, keep_latest_batches(forecasts_df, rivals=existing_df)
    )


def publish_latest_predictions(lake: Lakehouse, run_id: str) -> None:
    """Publish the predictions table as a batch tagged with ``run_id`` and the current time."""
    metadata_cols = {
        "run_id": F.lit(run_id),
        "issued_at": F.lit(datetime.now(timezone.utc)),
    }
    publish_forecasts(
        lake,
        lake.read(PREDICTIONS)
        .select(*WELL_MONTH_KEY, FORECAST)
        .withColumns(metadata_cols),
    )


def read_prediction_history(lake: Lakehouse) -> DataFrame:
    """Return the currently published forecasts for every month."""
    return lake.read(PREDICTION_HISTORY).drop(PREDICTION_HISTORY.partition.column)


def import_runs(lake: Lakehouse, runs_df: DataFrame, metrics_df: DataFrame) -> None:
    """Upsert externally tracked runs and their latest metrics, keyed by run id."""
    upsert(lake, RUN_SUMMARY, summarise_runs(runs_df, metrics_df))


def publish_predictions_by_month(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = DEFAULT_LOAD_CUTOFFS,
) -> DataFrame:
    """Publish the archived scoring batches in loads and return the prediction history."""
    lake = Lakehouse.scratch(spark)
    forecasts_df = select_oil_forecasts(
        read_archive(spark, data_dir, "issued_forecasts")
    )
    for load_df in split_into_loads(forecasts_df, cutoffs, arrival="issued_at"):
        publish_forecasts(lake, load_df)
    return read_prediction_history(lake)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archived runs and their metrics, and return the run summary table."""
    lake = Lakehouse.scratch(spark)
    runs_df, metrics_df = (
        read_archive(spark, data_dir, name) for name in ("model_runs", "run_metrics")
    )
    import_runs(lake, runs_df, metrics_df)
    return lake.read(RUN_SUMMARY)
