"""Tests for the volume of data that jobs shuffle, sort and write."""

from __future__ import annotations

import gzip
from contextlib import ExitStack
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    utc_timestamp,
    add_parquet_file,
    list_data_files,
    make_df,
    collect_rows,
    capture_shuffle_row_counts,
    write_archive,
)
from welltally.jobs.export import landing_csv_export
from welltally.jobs.gold import build_snapshot_from_archive
from welltally.jobs.medallion import refresh, replay_archive
from welltally.jobs.quality import silver_expectations
from welltally.jobs.withdrawal import withdraw_files
from welltally.models.training import create_archive_experiment
from welltally.session import temporary_conf_defaults
from welltally.sources.feeds import COSTS, PRODUCTION
from welltally.sources.landing import write_landing_lines, write_feed_csv
from welltally.sources.streams import build_file_stream_reader
from welltally.streaming.margin import update_daily_margin
from welltally.streaming.runner import run_available_now
from welltally.streaming.silver import merge_into_silver
from welltally.streaming.timely import update_timely_production
from welltally.tables import (
    BRONZE,
    DAILY_MARGIN,
    FEATURES,
    KPI_SNAPSHOT,
    KPIS,
    SILVER,
    TIMELY_PRODUCTION,
)

WELLS, DAYS = 40, 28
ROW_COUNT = WELLS * DAYS


@pytest.fixture(autouse=True)
def no_broadcast_joins(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def make_month_rows(feed, month: str = "2025-01") -> list[tuple]:
    """Return one raw row per well and day, with every measure set to 10."""
    days = [f"{month}-{day + 1:02}" for day in range(DAYS)]
    non_key_values = (*["10"] * len(feed.measures), "a.csv", utc_timestamp(days[-1]))
    return [(f"W{well}", day, *non_key_values) for day in days for well in range(WELLS)]


def merge(lake, feed, rows: list[tuple], batch_id: int = 0) -> None:
    merge_into_silver(lake, feed, make_df(lake.spark, feed.raw_schema, rows), batch_id)


def filter_large_shuffles(shuffle_counts: list[int]) -> list[int]:
    return [count for count in shuffle_counts if count >= ROW_COUNT]


def test_withdrawal_affecting_all_wells_does_not_shuffle_daily_history(
    spark, lake, tmp_path
):
    faulty_rows = [
        (f"W{n}", "2025-01-30", "9", "9", "9", "b.csv", utc_timestamp("2025-02"))
        for n in range(WELLS)
    ]
    data_dir = write_archive(
        tmp_path / "archive", production_feed=make_month_rows(PRODUCTION) + faulty_rows
    )
    replay_archive(spark, data_dir, str(tmp_path / "landing"))
    refresh(lake, str(tmp_path / "landing"))
    files_df = make_df(
        spark, "feed string, source_file string", [("production", "b.csv")]
    )
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        withdraw_files(lake, files_df)
    assert filter_large_shuffles(shuffle_counts) == []
    assert collect_rows(lake.read(KPIS), "oil_bbl") == [(10.0 * DAYS,)] * WELLS


def test_temporary_conf_persists_until_last_overlapping_job_exits(spark):
    key = "spark.sql.orc.compression.codec"
    first_job = ExitStack()
    first_job.enter_context(temporary_conf_defaults(spark, {key: "lz4"}))
    with temporary_conf_defaults(spark, {key: "lz4"}):
        first_job.close()
        assert spark.conf.get(key, None) == "lz4"
    assert spark.conf.get(key, None) is None


def test_replayed_landing_files_are_compressed(spark, tmp_path):
    write_landing_lines(
        make_df(spark, COSTS.raw_schema, make_month_rows(COSTS)), str(tmp_path), COSTS
    )
    files = [file.read_bytes() for file in tmp_path.glob("costs/part-*")]
    text = b"".join(map(gzip.decompress, files))
    assert (
        text.count(b"\n") == ROW_COUNT + len(files)
        and sum(map(len, files)) < len(text) / 4
    )


def test_initial_load_is_shuffled_once(spark, lake):
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        merge(lake, PRODUCTION, make_month_rows(PRODUCTION))
    assert (
        filter_large_shuffles(shuffle_counts) == [ROW_COUNT]
        and lake.read(SILVER[PRODUCTION]).count() == ROW_COUNT
    )


def test_hot_key_is_deduplicated_map_side_and_each_well_month_stays_in_one_file(
    spark, lake, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"})
    hot_key_rows = [
        ("W0", "2025-01-01", str(n), "1", "1", "b.csv", utc_timestamp("2025-01"))
        for n in range(9000)
    ]
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        merge(lake, PRODUCTION, make_month_rows(PRODUCTION) + hot_key_rows)
    silver_df = lake.read(SILVER[PRODUCTION])
    assert (
        filter_large_shuffles(shuffle_counts) == [ROW_COUNT]
        and len(list_data_files(lake, SILVER[PRODUCTION])) > 1
    )
    assert sorted(collect_rows(silver_df, "aceite_bbl")) == [(0.0,)] + [(10.0,)] * (
        ROW_COUNT - 1
    )
    assert silver_df.select("pozo_id", F.input_file_name()).distinct().count() == WELLS


def test_new_keys_in_incremental_load_are_not_joined_or_reshuffled(spark, lake):
    merge(
        lake,
        PRODUCTION,
        [("W0", "2025-01-01", "1", "1", "1", "b.csv", utc_timestamp("2025-03"))],
    )
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        merge(lake, PRODUCTION, make_month_rows(PRODUCTION), batch_id=1)
    # One shuffle deduplicates the incoming rows, and one builds the filter on their keys.
    assert len([count for count in shuffle_counts if count > ROW_COUNT / 2]) == 2
    assert (
        collect_rows(lake.read(SILVER[PRODUCTION]), "aceite_bbl")
        == [(10.0,)] * ROW_COUNT
    )


def test_skips_dropped_row_lookup_when_no_rows_are_behind_watermark(
    spark, lake, tmp_path
):
    rows = make_month_rows(PRODUCTION) + make_month_rows(PRODUCTION, "2025-06")
    add_parquet_file(tmp_path / "lines", PRODUCTION.raw_schema, rows)
    stream = build_file_stream_reader(spark, PRODUCTION.raw_schema).parquet(
        str(tmp_path / "lines")
    )
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        update_timely_production(lake, stream)
    assert filter_large_shuffles(shuffle_counts) == [len(rows)] * 2
    assert lake.read(TIMELY_PRODUCTION).count() == len(rows)


def test_margins_are_joined_and_partitioned_in_one_shuffle(spark, lake):
    for feed in (PRODUCTION, COSTS):
        merge(lake, feed, make_month_rows(feed))
    prices = make_df(
        spark, "fecha date, precio_usd_bbl double", [(date(2025, 1, 1), 70.0)]
    )
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        update_daily_margin(lake, prices)
    # The additional shuffle builds the filter on the batch's keys.
    assert len(filter_large_shuffles(shuffle_counts)) == 2
    assert collect_rows(lake.read(DAILY_MARGIN), "margen_usd") == [(690.0,)] * ROW_COUNT


@pytest.mark.parametrize("sink", ["table", "partitions", "csv", "stream"])
def test_input_size_per_task_is_bounded(spark, lake, tmp_path, settings, sink):
    settings({"spark.sql.files.minPartitionNum": "1"})
    input_dir = str(tmp_path / "input")
    table = BRONZE[COSTS]
    large_rows_df = spark.range(0, 36, numPartitions=3).selectExpr(
        "rpad(id, 1000000, 'x') AS text"
    )
    large_rows_df.write.parquet(input_dir, compression="none")
    df = spark.read.parquet(input_dir).selectExpr(
        "length(text) AS size", "0L AS batch_id"
    )
    if sink == "table":
        lake.replace(KPIS, df)
        task_outputs = list_data_files(lake, KPIS)
    elif sink == "partitions":
        lake.replace_partitions(table, df)
        task_outputs = list_data_files(lake, table)
    elif sink == "csv":
        write_feed_csv(df, str(tmp_path), COSTS, "append")
        task_outputs = list(tmp_path.glob("costs/*.csv"))
    else:
        task_outputs = []

        def record_partition_ids(batch_df, _batch_id: int) -> None:
            task_outputs.extend(
                batch_df.select(F.spark_partition_id()).distinct().collect()
            )

        run_available_now(
            build_file_stream_reader(spark, "text string").parquet(input_dir),
            lake,
            table,
            record_partition_ids,
        )
    assert (
        len(task_outputs) == 3
        and spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
    )


@pytest.fixture
def archive_for_ten_tasks(tmp_path, settings, monkeypatch) -> str:
    monkeypatch.setattr("welltally.plans.silver.SORTED_LINES_PER_TASK", ROW_COUNT // 10)
    size_keys = ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")
    settings({f"spark.sql.adaptive.{key}": "1" for key in size_keys})
    return write_archive(
        tmp_path / "archive", production_feed=make_month_rows(PRODUCTION)
    )


def test_quality_check_parallelism_scales_with_feed_size(spark, archive_for_ten_tasks):
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        rule_counts = silver_expectations(spark, archive_for_ten_tasks)
    # Each task sorts one partition of the feed and emits one row of partial counts.
    assert sorted(shuffle_counts)[-2:] == [10, ROW_COUNT]
    assert (
        collect_rows(rule_counts.filter("passed > 0"), "passed") == [(ROW_COUNT,)] * 3
    )


def test_export_parallelism_scales_with_feed_size(spark, archive_for_ten_tasks):
    exported_df = landing_csv_export(spark, archive_for_ten_tasks)
    assert sum("/production/" in file for file in exported_df.inputFiles()) == 10
    assert exported_df.count() == ROW_COUNT


def test_training_features_shuffle_daily_rows_once_without_hot_key_duplicates(
    spark, tmp_path, settings, many_partitions
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"})
    hot_key_rows = [
        ("W0", "2025-01-01", str(n), "1", "1", "b.csv", utc_timestamp("2025-01"))
        for n in range(9000)
    ]
    feeds = {
        "production_feed": make_month_rows(PRODUCTION) + hot_key_rows,
        "cost_feed": make_month_rows(COSTS),
    }
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        lake = create_archive_experiment(
            spark, write_archive(tmp_path / "archive", **feeds)
        ).lake
    assert [count for count in shuffle_counts if count > 2 * WELLS] == [
        2 * ROW_COUNT - DAYS
    ]
    totals = sorted(collect_rows(lake.read(FEATURES), "oil_bbl", "opex_usd"))
    assert totals == [(10.0 * (DAYS - 1), 10.0 * DAYS)] + [
        (10.0 * DAYS, 10.0 * DAYS)
    ] * (WELLS - 1)


def test_archive_snapshot_shuffles_daily_rows_once(spark, tmp_path, many_partitions):
    data_dir = write_archive(
        tmp_path / "archive", production_feed=make_month_rows(PRODUCTION)
    )
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        lake = build_snapshot_from_archive(spark, data_dir)
    assert [count for count in shuffle_counts if count > 2 * WELLS] == [ROW_COUNT]
    assert collect_rows(lake.read(KPI_SNAPSHOT), "oil_bbl") == [(10.0 * DAYS,)] * WELLS
