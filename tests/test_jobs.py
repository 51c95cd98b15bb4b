"""Tests for table maintenance jobs, including reruns and crash recovery."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    utc_timestamp,
    list_data_files,
    make_df,
    write_text_file,
    quality_mark,
    reopen_lakehouse,
    collect_rows,
    crash_after,
    crash_mid_rewrite,
    write_archive,
)
from welltally.errors import UnmanagedFolderError
from welltally.jobs import withdrawal
from welltally.jobs.corrections import apply_corrections, read_corrected_production
from welltally.jobs.export import export_feeds
from welltally.jobs.gold import compact_snapshot, create_dashboard_view, take_snapshot
from welltally.jobs.medallion import refresh, replay_archive
from welltally.jobs.publishing import (
    import_runs,
    read_prediction_history,
    publish_forecasts,
)
from welltally.jobs.quality import quarantine_production
from welltally.jobs.withdrawal import withdraw_files
from welltally.operators.upsert import compact_revisions
from welltally.plans.dashboards import CARDS_VIEW
from welltally.plans.forecasts import FORECAST
from welltally.quality_log import read_ingested_counts
from welltally.sources.archive import read_archive
from welltally.sources.feeds import PRICES, PRODUCTION
from welltally.tables import (
    ACCEPTED_PRODUCTION,
    BRONZE,
    CORRECTED_PRODUCTION,
    KPI_SNAPSHOT,
    KPIS,
    PREDICTION_HISTORY,
    QUARANTINED_PRODUCTION,
    RUN_SUMMARY,
    WITHDRAWN,
)


def test_correction_does_not_rewrite_partition_files_until_compaction(spark, lake):
    def load_readings(wells: str, oil: str, landed_at: str) -> None:
        rows = [
            (well, "2025-01-05", oil, "1", "1", "a.csv", utc_timestamp(landed_at))
            for well in wells
        ]
        apply_corrections(lake, make_df(spark, PRODUCTION.raw_schema, rows))

    load_readings("ABC", "1", "2025-02")
    january_files = list_data_files(lake, CORRECTED_PRODUCTION)
    load_readings("A", "2", "2025-03")
    assert list_data_files(lake, CORRECTED_PRODUCTION) == january_files
    with crash_mid_rewrite(lake, CORRECTED_PRODUCTION, "period=202501"):
        compact_revisions(lake, CORRECTED_PRODUCTION)
    load_readings("B", "3", "2025-04")
    oil_df = read_corrected_production(lake).select("pozo_id", "aceite_bbl")
    assert_same_rows(oil_df, [("A", 2.0), ("B", 3.0), ("C", 1.0)])


def test_withdrawal_recovers_from_crashes_and_persists_after_replay(
    spark, lake, tmp_path
):
    bad_file = ("bad.csv", utc_timestamp("2025-04"))
    good_file = ("good.csv", utc_timestamp("2025-05"))
    data_dir = write_archive(
        tmp_path / "archive",
        production_feed=[
            *[("A", "2025-01-10", "900", None, None, *bad_file)] * 2,
            ("A", "2025-02-10", "900", None, None, *bad_file),
            ("A", "2025-02-10", "10", None, None, *good_file),
            *((well, "2025-03-10", "20", None, None, *good_file) for well in "AB"),
        ],
        price_feed=[
            ("2025-03-01", "7000", *bad_file),
            ("2025-03-15", "70", *good_file),
        ],
    )
    landing_dir = str(tmp_path / "landing")
    replay_archive(spark, data_dir, landing_dir)
    refresh(lake, landing_dir)

    def withdraw_bad_file(feed: str) -> None:
        withdraw_files(
            lake, make_df(spark, "feed string, source_file string", [(feed, "bad.csv")])
        )

    with crash_mid_rewrite(lake, BRONZE[PRODUCTION], "batch_id=0"):
        withdraw_bad_file("production")
    with crash_after(withdrawal, "_repair_silver"):
        withdraw_bad_file("production")
    lake = reopen_lakehouse(lake)
    withdraw_bad_file("prices")
    columns = ("pozo_id", "mes", "oil_bbl", "ingreso_usd", "oil_bbl_cum")
    expected = [
        ("A", utc_timestamp("2025-02"), 10.0, None, 10.0),
        ("A", utc_timestamp("2025-03"), 20.0, 1400.0, 30.0),
        ("B", utc_timestamp("2025-03"), 20.0, 1400.0, 20.0),
    ]
    assert_same_rows(lake.read(KPIS).select(*columns), expected)
    assert (
        collect_rows(lake.read(WITHDRAWN[PRODUCTION]), "aceite_bbl") == [("900",)] * 3
    )

    replay_archive(spark, data_dir, landing_dir)
    refresh(lake, landing_dir)
    assert_same_rows(lake.read(KPIS).select(*columns), expected)
    rule_counts_df = read_ingested_counts(lake).filter("rule_name = 'oil_non_negative'")
    assert collect_rows(rule_counts_df, "passed") == [(3,)]


def test_compaction_enables_data_skipping_by_well_or_month(spark, lake):
    months = [
        None,
        *(
            utc_timestamp(f"{year}-{month:02}")
            for year in (2024, 2025)
            for month in range(1, 13)
        ),
    ]
    rows = [(f"W{well:03}", month) for well in range(200) for month in months]
    lake.replace(
        KPI_SNAPSHOT,
        make_df(spark, "pozo_id string, mes timestamp", rows).repartition(20),
    )
    compact_snapshot(lake, file_bytes=lake.data_folder(KPI_SNAPSHOT).size() // 16 + 1)

    assert_same_rows(lake.read(KPI_SNAPSHOT), rows)
    row_groups = [
        pq.read_metadata(file).row_group(0)
        for file in list_data_files(lake, KPI_SNAPSHOT)
    ]
    assert len(row_groups) == 16
    for column_index, value in enumerate(["W077", utc_timestamp("2025-03")]):
        column_stats = [
            row_group.column(column_index).statistics for row_group in row_groups
        ]
        assert (
            sum(stats.min <= value <= stats.max for stats in column_stats)
            < len(row_groups) / 2
        )


def test_views_reflect_gold_changes_only_after_new_snapshot(spark, lake):
    schema = "pozo_id string, mes timestamp, oil_bbl double, opex_usd double, margen_usd double"
    lake.replace(KPIS, make_df(spark, schema, [("W1", None, 1.0, 2.0, None)]))
    take_snapshot(lake)
    create_dashboard_view(lake, CARDS_VIEW)
    lake.replace(KPIS, make_df(spark, schema, [("W1", None, 5.0, 2.0, None)]))
    assert collect_rows(
        spark.table(f"{lake.schema}.{CARDS_VIEW}"), "total_oil_bbl"
    ) == [(1.0,)]
    take_snapshot(lake)
    compact_snapshot(lake)
    for schema in (lake.schema, reopen_lakehouse(lake).schema):
        assert collect_rows(spark.table(f"{schema}.{CARDS_VIEW}"), "total_oil_bbl") == [
            (5.0,)
        ]


def test_forecast_batch_overwrites_only_its_month_and_never_a_newer_batch(spark, lake):
    def publish_batch(wells: str, month: str, issued_at: str) -> None:
        batch_df = make_df(
            spark,
            "pozo_id string, mes timestamp",
            [(well, utc_timestamp(month)) for well in wells],
        )
        forecast_columns = {
            FORECAST: F.lit(1.0),
            "run_id": F.lit("run"),
            "issued_at": F.lit(utc_timestamp(issued_at)),
        }
        publish_forecasts(lake, batch_df.withColumns(forecast_columns))

    publish_batch("AB", "2025-01", issued_at="2025-02")
    january_files = list_data_files(lake, PREDICTION_HISTORY)
    for wells, issue_month in [("AB", 3), ("BB", 4), ("B", 4), ("AB", 3)]:
        publish_batch(wells, "2025-02", issued_at=f"2025-0{issue_month}")

    expected = [
        ("A", utc_timestamp("2025-01")),
        ("B", utc_timestamp("2025-01")),
        ("B", utc_timestamp("2025-02")),
    ]
    assert_same_rows(read_prediction_history(lake).select("pozo_id", "mes"), expected)
    assert january_files < list_data_files(lake, PREDICTION_HISTORY)


def test_reimporting_runs_upserts_them(spark, lake, awkward_archive):
    runs_df, metrics_df = (
        read_archive(spark, awkward_archive, table)
        for table in ("model_runs", "run_metrics")
    )
    import_runs(
        lake,
        runs_df.filter("experiment_id = 1"),
        metrics_df.filter("metric_name = 'auc'"),
    )
    import_runs(lake, runs_df, metrics_df)
    assert_matches_sql(lake.read(RUN_SUMMARY), awkward_archive, "run_summary")


def test_every_row_is_either_accepted_or_quarantined(
    spark, lake, awkward_archive, awkward_rows
):
    quarantine_production(
        lake, read_archive(spark, awkward_archive, PRODUCTION.archive)
    )
    quarantined_df = lake.read(QUARANTINED_PRODUCTION).drop("failed_rules")
    combined_df = lake.read(ACCEPTED_PRODUCTION).union(quarantined_df)
    assert_same_rows(combined_df, awkward_rows[PRODUCTION.archive])


def test_export_overwrites_previous_export_but_not_landing_directory(spark, tmp_path):
    feed_dfs = {
        PRICES: make_df(spark, "fecha date, precio_usd_bbl double", [(None, 70.5)])
    }
    for _ in range(2):
        export_feeds(spark, feed_dfs, str(tmp_path / "export"))
    csv_contents = [file.read_text() for file in tmp_path.glob("export/prices/*.csv")]
    assert csv_contents == ["fecha,precio_usd_bbl\n,70.5\n"]

    landing_file = tmp_path / "landing" / "prices" / "a.csv"
    write_text_file(landing_file, csv_contents[0])
    with pytest.raises(UnmanagedFolderError):
        export_feeds(spark, feed_dfs, str(tmp_path / "landing"))
    assert landing_file.exists()
