"""Tests that incremental streaming runs, including restarts, produce the same rows as a single batch."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    utc_timestamp,
    add_parquet_file,
    list_data_files,
    make_df,
    quality_mark,
    reopen_lakehouse,
    collect_rows,
    crash_after,
)
from welltally.quality_log import read_ingested_counts
from welltally.sources.feeds import COSTS, PRICES, PRODUCTION
from welltally.sources.streams import build_file_stream_reader
from welltally.streaming import margin, monthly, silver, status, timely
from welltally.tables import (
    DAILY_MARGIN,
    MONTHLY_PRODUCTION,
    SILVER,
    TIMELY_PRODUCTION,
    UNTIMELY_PRODUCTION,
    LATEST_READINGS,
)


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that adds raw rows to a feed's directory and returns a stream over it."""

    def land_rows(feed, rows):
        add_parquet_file(tmp_path / feed.name, feed.raw_schema, rows)
        return build_file_stream_reader(spark, feed.raw_schema).parquet(
            str(tmp_path / feed.name)
        )

    return land_rows


def make_reading(well: str, day: str, oil: str, landed: str) -> tuple:
    return well, day, oil, "1", "1", "a.csv", utc_timestamp(landed)


def test_silver_counts_each_deduplicated_row_once_after_restart(lake, land):
    first_rows = [
        ("2025-01-01", "70", "a", utc_timestamp("2025-01")),
        ("soon", "0", "a", utc_timestamp("2025-01")),
    ]
    later_rows = [
        ("2025-1-1", "99", "b", utc_timestamp("2025-02")),
        ("2025-02-01", "s/d", "b", utc_timestamp("2025-02")),
    ]
    silver.update_silver(lake, PRICES, land(PRICES, first_rows))
    stream = land(PRICES, first_rows + later_rows)
    with crash_after(silver, "upsert"):
        silver.update_silver(lake, PRICES, stream)
    lake = reopen_lakehouse(lake)
    silver.update_silver(lake, PRICES, stream)

    expected_rows = [(date(2025, 1, 1), 70.0), (None, 0.0), (date(2025, 2, 1), None)]
    assert_same_rows(lake.read(SILVER[PRICES]).select(*PRICES.fields), expected_rows)
    expected_counts = [("not_null_fecha", 2, 1), ("price_positive", 1, 2)]
    assert_same_rows(read_ingested_counts(lake).drop("table_name"), expected_counts)
    assert quality_mark(lake, SILVER[PRICES]) == "silver"


def test_single_month_batch_is_written_by_multiple_tasks(lake, land, settings):
    partition_sizes = {
        "advisoryPartitionSizeInBytes": "4k",
        "coalescePartitions.minPartitionSize": "64",
    }
    settings(
        {f"spark.sql.adaptive.{name}": size for name, size in partition_sizes.items()}
    )
    rows = [
        make_reading(f"W{well}", "2025-01-05", "9", "2025-03") for well in range(5000)
    ]
    silver.update_silver(lake, PRODUCTION, land(PRODUCTION, rows))
    assert len(list_data_files(lake, SILVER[PRODUCTION])) > 1


def test_well_status_reverts_when_earlier_delivery_zeroes_latest_oil(lake, land):
    batches = [
        [
            make_reading("W1", "2025-01-05", "9", "2025-03"),
            make_reading("W1", "2025-02-07", "8", "2025-03"),
        ],
        [make_reading("W1", "2025-02-07", "0", "2025-02-08")],
    ]
    for rows in batches:
        silver.update_silver(lake, PRODUCTION, land(PRODUCTION, rows))
        status.update_latest_readings(lake)
    status_df = status.add_well_status(lake.read(LATEST_READINGS))
    assert collect_rows(status_df) == [
        ("W1", date(2025, 2, 7), 0.0, date(2025, 1, 5), 0, "idle")
    ]


def test_downstream_query_recovers_when_silver_rewrites_files_of_uncommitted_batch(
    lake, land
):
    def ingest_reading(oil: str, landed: str) -> None:
        stream = land(PRODUCTION, [make_reading("W1", "2025-01-05", oil, landed)])
        silver.update_silver(lake, PRODUCTION, stream)

    ingest_reading("9", "2025-03")
    with crash_after(monthly, "upsert"):
        monthly.update_monthly_production(lake)
    ingest_reading("4", "2025-02")
    monthly.update_monthly_production(lake)
    assert collect_rows(lake.read(MONTHLY_PRODUCTION), "n_days", "oil_bbl") == [
        (1, 4.0)
    ]


def test_timely_deduplication_quarantines_late_and_behind_watermark_rows(lake, land):
    batches = [
        [
            make_reading("W1", day, "9", landed=f"{day} 12:00")
            for day in ("2025-06-02", "2025-06-20")
        ],
        [
            make_reading("W1", "2025-06-01", "never seen", "2025-06-01"),
            make_reading("W1", "2025-06-02", "earlier", "2025-06-02 08:00"),
            make_reading("W1", "2025-06-02", "resent", "2025-06-03"),
            make_reading("W1", "2025-06-03", "late", "2025-06-21"),
        ],
    ]
    for rows in batches:
        timely.update_timely_production(lake, land(PRODUCTION, rows), horizon_days=5)
    assert_same_rows(
        lake.read(TIMELY_PRODUCTION).select("aceite_bbl"), [(9.0,), (9.0,)]
    )
    assert_same_rows(
        lake.read(UNTIMELY_PRODUCTION).select("aceite_bbl", "reason"),
        [
            ("never seen", "behind_watermark"),
            ("earlier", "behind_watermark"),
            ("late", "untimely"),
        ],
    )


@pytest.mark.parametrize("other_wells", [0, 300], ids=["no new day", "many new days"])
def test_late_price_updates_stored_margins_with_or_without_new_rows(
    lake, land, other_wells
):
    def ingest_and_collect_margins(
        wells: list[str], day: str, price_rows: list[tuple]
    ) -> list[tuple]:
        readings = [make_reading(well, day, "10", "2025-02") for well in wells]
        costs = [
            (well, day, "100", "0", "a.csv", utc_timestamp("2025-02")) for well in wells
        ]
        for feed, rows in {PRODUCTION: readings, COSTS: costs}.items():
            silver.update_silver(lake, feed, land(feed, rows))
        prices = make_df(lake.spark, "fecha date, precio_usd_bbl double", price_rows)
        margin.update_daily_margin(lake, prices)
        return collect_rows(lake.read(DAILY_MARGIN), "margen_usd")

    assert ingest_and_collect_margins(["W"], "2025-01-05", []) == [(None,)]
    margins = ingest_and_collect_margins(
        [f"W{n}" for n in range(other_wells)], "2025-01-06", [(date(2025, 1, 1), 70.0)]
    )
    assert margins == [(600.0,)] * (1 + other_wells)
