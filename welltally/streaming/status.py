"""Current status of each well: producing, idle or silent (no recent readings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.operators.upsert import upsert
from welltally.sources.feeds import PRODUCTION
from welltally.sources.lakehouse import Lakehouse
from welltally.sources.scratch import staged_table
from welltally.streaming.runner import run_available_now
from welltally.streaming.silver import stream_archive_to_silver
from welltally.tables import SILVER, LATEST_READINGS

SILENT_AFTER_DAYS = 7
READING_COLUMNS = ("pozo_id", "fecha", "aceite_bbl")


def update_latest_readings(lake: Lakehouse, files_per_batch: int | None = None) -> None:
    """Update each well's latest reading from the rows written to silver since the last run."""
    readings = lake.stream(SILVER[PRODUCTION], files_per_batch).select(*READING_COLUMNS)
    run_available_now(
        readings,
        lake,
        LATEST_READINGS,
        lambda batch_df, _batch_id: _merge_new_readings(lake, batch_df),
    )
    lake.declare(LATEST_READINGS, _aggregate_latest_readings(readings).dtypes)


def add_well_status(
    latest_df: DataFrame, silent_after_days: int = SILENT_AFTER_DAYS
) -> DataFrame:
    """Add each well's status. ``days_silent`` is relative to the newest reading, not to today."""
    days_silent = F.datediff(latest_df.agg(F.max("last_fecha")).scalar(), "last_fecha")
    status = (
        F.when(F.col("days_silent") > silent_after_days, "silent")
        .when(F.col("last_oil_bbl") > 0, "producing")
        .otherwise("idle")
    )
    return latest_df.withColumn("days_silent", days_silent).withColumn(
        "well_status", status
    )


def _merge_new_readings(lake: Lakehouse, readings: DataFrame) -> None:
    if not lake.exists(LATEST_READINGS):
        upsert(lake, LATEST_READINGS, _aggregate_latest_readings(readings))
        return
    latest_df = lake.read(LATEST_READINGS)
    with staged_table(
        lake.spark, _find_wells_to_recompute(latest_df, readings)
    ) as stale_wells:
        if not stale_wells.isEmpty():
            history_df = lake.read(SILVER[PRODUCTION]).join(
                stale_wells, "pozo_id", "semi"
            )
            readings = readings.union(history_df.select(*READING_COLUMNS))
            latest_df = latest_df.join(stale_wells, "pozo_id", "anti")
        joined_df = (
            _aggregate_latest_readings(readings)
            .alias("new")
            .join(latest_df.alias("old"), "pozo_id", "left")
        )
        merged_df = joined_df.selectExpr(
            "pozo_id",
            "greatest(new.last_fecha, old.last_fecha)",
            "if(old.last_fecha > new.last_fecha, old.last_oil_bbl, new.last_oil_bbl)",
            "greatest(new.last_producing_fecha, old.last_producing_fecha)",
        )
        upsert(lake, LATEST_READINGS, merged_df.toDF(*latest_df.columns))


def _find_wells_to_recompute(latest_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Find wells whose last producing day was overwritten by a reading with no oil.

    This happens when an earlier delivery is read late. Only these wells need their history re-read.
    """
    last_producing_df = latest_df.selectExpr("pozo_id", "last_producing_fecha AS fecha")
    non_producing_df = readings.filter("aceite_bbl IS NULL OR aceite_bbl <= 0")
    return last_producing_df.join(
        non_producing_df, ["pozo_id", "fecha"], "semi"
    ).select("pozo_id")


def _aggregate_latest_readings(readings: DataFrame) -> DataFrame:
    return (
        readings.filter("fecha IS NOT NULL")
        .groupBy("pozo_id")
        .agg(
            F.max("fecha").alias("last_fecha"),
            F.max_by("aceite_bbl", "fecha").alias("last_oil_bbl"),
            F.expr("max(fecha) FILTER (WHERE aceite_bbl > 0) AS last_producing_fecha"),
        )
    )


def stream_well_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived production feed and return each well's latest reading and status."""
    lake = stream_archive_to_silver(spark, data_dir, PRODUCTION)
    update_latest_readings(lake)
    return add_well_status(lake.read(LATEST_READINGS))
