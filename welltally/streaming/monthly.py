"""Month-to-date volumes, updated incrementally from the silver production table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.operators.footprint import PartitionKeyFilter
from welltally.operators.upsert import upsert
from welltally.plans.gold import sum_by_well_month
from welltally.plans.silver import drop_extra_columns
from welltally.sources.feeds import PRODUCTION
from welltally.sources.lakehouse import Lakehouse
from welltally.streaming.runner import run_available_now
from welltally.streaming.silver import stream_archive_to_silver
from welltally.tables import MONTHLY_PRODUCTION, SILVER, WELL_PERIOD_KEY


def update_monthly_production(
    lake: Lakehouse, files_per_batch: int | None = None
) -> None:
    """Upsert the well-months whose silver rows have changed since the last run.

    Each total is recomputed from its daily rows (31 at most) rather than incremented, so a replayed
    batch cannot double-count a reading.
    """
    silver_table = SILVER[PRODUCTION]

    def process_batch(changes_df: DataFrame, _batch_id: int) -> None:
        key_filter = PartitionKeyFilter(changes_df, silver_table, WELL_PERIOD_KEY)
        upsert(
            lake,
            MONTHLY_PRODUCTION,
            _aggregate_monthly_volumes(key_filter.narrow(lake.read(silver_table))),
            within=key_filter,
        )

    change_stream = lake.stream(silver_table, files_per_batch).select(*WELL_PERIOD_KEY)
    run_available_now(change_stream, lake, MONTHLY_PRODUCTION, process_batch)
    lake.declare(
        MONTHLY_PRODUCTION, _aggregate_monthly_volumes(lake.read(silver_table)).dtypes
    )


def _aggregate_monthly_volumes(readings: DataFrame) -> DataFrame:
    totals_df = sum_by_well_month(
        drop_extra_columns(readings, PRODUCTION), F.count("*").alias("n_days")
    )
    return MONTHLY_PRODUCTION.partition.assign(totals_df)


def stream_monthly_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived production feed and return each well's monthly volumes."""
    lake = stream_archive_to_silver(spark, data_dir, PRODUCTION)
    update_monthly_production(lake)
    return lake.read(MONTHLY_PRODUCTION).drop("period")
