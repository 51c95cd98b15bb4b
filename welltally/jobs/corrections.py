"""Maintain the corrected production table, where later deliveries supersede earlier readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from welltally.operators.dedupe import correction_sort_key, keep_last_delivery
from welltally.operators.upsert import read_with_revisions, upsert
from welltally.plans.silver import parse_valid_lines
from welltally.sources.archive import (
    DEFAULT_LOAD_CUTOFFS,
    read_archive,
    split_into_loads,
)
from welltally.sources.feeds import PRODUCTION
from welltally.sources.lakehouse import Lakehouse
from welltally.sources.scratch import staged_table
from welltally.streaming.runner import run_available_now
from welltally.tables import BRONZE, CORRECTED_PRODUCTION


def apply_corrections(lake: Lakehouse, raw_df: DataFrame) -> None:
    """Upsert one load of raw production lines. Loads may be replayed or arrive out of order.

    Resent readings span all months, so copy-on-write would rewrite the whole table on every load.
    They are stored as revisions instead, which are merged on read and during compaction.
    """
    new_key, old_key = (
        correction_sort_key(PRODUCTION.measures, alias) for alias in ("new", "old")
    )
    latest_cols_sql = "".join(
        f"if({new_key} > {old_key}, new, old).{name}, " for name in PRODUCTION.columns
    )
    first_landed_sql = (
        "least(new.first_landed_at, old.first_landed_at) AS first_landed_at"
    )
    readings_df = keep_last_delivery(
        parse_valid_lines(raw_df, PRODUCTION), PRODUCTION.keys, PRODUCTION.measures
    )
    with staged_table(lake.spark, readings_df) as staged_df:
        upsert(
            lake,
            CORRECTED_PRODUCTION,
            staged_df,
            on_match=f"struct({latest_cols_sql}{first_landed_sql}, new.period)",
        )


def read_corrected_production(lake: Lakehouse) -> DataFrame:
    """Return the latest reading for each well and day."""
    return read_with_revisions(lake, CORRECTED_PRODUCTION).drop("period")


def update_corrections(lake: Lakehouse) -> None:
    """Upsert the production lines appended to bronze since the last run."""
    raw_df = lake.stream(BRONZE[PRODUCTION]).select(*PRODUCTION.columns)
    run_available_now(
        raw_df,
        lake,
        CORRECTED_PRODUCTION,
        lambda batch_df, _batch_id: apply_corrections(lake, batch_df),
    )


def production_corrections_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = DEFAULT_LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert the archived production feed one load at a time and return the corrected table."""
    lake = Lakehouse.scratch(spark)
    for load_df in split_into_loads(
        read_archive(spark, data_dir, PRODUCTION.archive), cutoffs
    ):
        apply_corrections(lake, load_df)
    return read_corrected_production(lake)
