"""Data quality monitoring of the production stream's ingestion rules, by landing day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.functions.calendar import to_utc_date
from welltally.operators.expectations import count_rule_results
from welltally.plans.silver import parse_lines
from welltally.sources.archive import stream_archive
from welltally.sources.feeds import OIL, PRODUCTION
from welltally.sources.lakehouse import Lakehouse
from welltally.streaming.runner import run_available_now, add_batch_id
from welltally.tables import LANDING_QUALITY_LOG


def update_landing_quality(lake: Lakehouse, lines: DataFrame) -> None:
    """Log rule counts per batch. Counts are additive, so no state or watermark is needed."""

    def log_batch_counts(batch_df: DataFrame, batch_id: int) -> None:
        lake.replace_partitions(
            LANDING_QUALITY_LOG, add_batch_id(_count_rules_by_day(batch_df), batch_id)
        )

    lake.declare(LANDING_QUALITY_LOG, add_batch_id(_count_rules_by_day(lines)).dtypes)
    run_available_now(
        lines.select(*OIL.fields, "landed_at"),
        lake,
        LANDING_QUALITY_LOG,
        log_batch_counts,
    )


def read_landing_quality(lake: Lakehouse) -> DataFrame:
    """Return the total passed and failed line counts per landing day and rule."""
    return (
        lake.read(LANDING_QUALITY_LOG)
        .groupBy("landing_day", "rule_name", "on_failure")
        .agg(F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))
    )


def _count_rules_by_day(lines: DataFrame) -> DataFrame:
    landing_day = to_utc_date("landed_at").alias("landing_day")
    parsed_df = parse_lines(lines, OIL, keep=[landing_day])
    return count_rule_results(parsed_df, PRODUCTION.bronze_rules, by=["landing_day"])


def stream_bronze_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived production feed and return daily counts for both ingestion rules."""
    lake = Lakehouse.scratch(spark)
    update_landing_quality(lake, stream_archive(spark, data_dir, PRODUCTION.archive))
    return read_landing_quality(lake)
