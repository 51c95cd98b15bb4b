"""Run data quality checks on full tables and quarantine invalid raw rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from welltally.concurrency import run_concurrently
from welltally.operators.expectations import Rule, count_rule_results, failed_rule_names
from welltally.plans.gold import KPI_RULES, read_kpis
from welltally.plans.silver import (
    parse_with_raw,
    read_silver_rows,
    dedup_shuffle_partitions,
)
from welltally.quality_log import log_counts, read_full_table_counts
from welltally.sources.archive import read_archive
from welltally.sources.feeds import FEEDS, PRODUCTION, Feed
from welltally.sources.lakehouse import Lakehouse, Table
from welltally.tables import (
    ACCEPTED_PRODUCTION,
    BRONZE,
    KPIS,
    QUARANTINED_PRODUCTION,
    SILVER,
)


def check_table(
    lake: Lakehouse, table: Table, rows: DataFrame, rules: Sequence[Rule]
) -> None:
    """Evaluate ``rules`` on all ``rows`` of ``table`` and write the counts to the quality log."""
    log_counts(lake, table, count_rule_results(rows, rules))


def quarantine_production(lake: Lakehouse, lines: DataFrame) -> None:
    """Split raw production ``lines``, unchanged, into an accepted and a quarantine table.

    Each write filters the input separately, which needs no shuffle and is cheaper than
    materializing the intermediate result.
    """
    validated_df = parse_with_raw(lines, PRODUCTION).select(
        "raw.*", failed_rule_names(PRODUCTION.silver_rules).alias("failed_rules")
    )
    accepted_df = validated_df.filter("failed_rules = ''").drop("failed_rules")
    write_tasks = (
        partial(
            lake.replace,
            QUARANTINED_PRODUCTION,
            validated_df.filter("failed_rules != ''"),
        ),
        partial(lake.replace, ACCEPTED_PRODUCTION, accepted_df),
    )
    run_concurrently(lake.spark, write_tasks)


def check_stored_tables(lake: Lakehouse) -> DataFrame:
    """Validate silver and gold, quarantine invalid bronze readings, and return the rule counts."""
    rules = {**{SILVER[feed]: feed.silver_rules for feed in FEEDS}, KPIS: KPI_RULES}
    check_tasks = [
        partial(check_table, lake, table, lake.read(table), rules[table])
        for table in rules
    ]
    lines = lake.read(BRONZE[PRODUCTION]).select(*PRODUCTION.columns)
    run_concurrently(
        lake.spark, [*check_tasks, partial(quarantine_production, lake, lines)]
    )
    return read_full_table_counts(lake).orderBy("table_name", "rule_name")


def silver_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passed and failed row counts for each rule of the three silver tables."""
    lake = Lakehouse.scratch(spark)

    def check_feed(feed: Feed) -> None:
        check_table(
            lake,
            SILVER[feed],
            read_silver_rows(spark, data_dir, feed),
            feed.silver_rules,
        )

    with dedup_shuffle_partitions(spark, data_dir, FEEDS):
        run_concurrently(spark, (partial(check_feed, feed) for feed in FEEDS))
    return read_full_table_counts(lake)


def gold_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passed and failed well-month counts for each KPI rule."""
    lake = Lakehouse.scratch(spark)
    check_table(lake, KPIS, read_kpis(spark, data_dir), KPI_RULES)
    return read_full_table_counts(lake).drop("table_name")


def production_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined raw production rows for senders to fix, with their failed rules."""
    lake = Lakehouse.scratch(spark)
    quarantine_production(lake, read_archive(spark, data_dir, PRODUCTION.archive))
    return lake.read(QUARANTINED_PRODUCTION)
