"""Tests for batches with enough keys to saturate the key filter."""

from __future__ import annotations

from tests.support import collect_rows, capture_shuffle_row_counts
from welltally.sources.feeds import PRODUCTION
from welltally.streaming.silver import merge_into_silver
from welltally.tables import SILVER

WELLS, DAYS = 2000, 28
ROW_COUNT = WELLS * DAYS


def make_readings(spark, month: str, count: int, oil: int, landed: str):
    """Generate synthetic readings for the first ``count`` well-days of a month."""
    return spark.range(0, count, numPartitions=2).selectExpr(
        f"concat('W', id div {DAYS}) AS pozo_id",
        f"concat('{month}-', id % {DAYS} + 1) AS fecha",
        *(f"'{oil}' AS {name}" for name in PRODUCTION.measures),
        "'a.csv' AS source_file",
        f"timestamp('{landed}') AS landed_at",
    )


def test_merging_new_month_does_not_shuffle_historical_rows(
    spark, lake, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("welltally.operators.footprint.FILTER_WORDS", 256)
    existing_february_df = make_readings(
        spark, "2025-02", 3, oil=2, landed="2025-04-01"
    )
    history_df = make_readings(
        spark, "2025-01", ROW_COUNT, oil=1, landed="2025-02-01"
    ).union(existing_february_df)
    resent_df = make_readings(spark, "2025-01", 5, oil=3, landed="2025-03-01")
    batch_df = make_readings(
        spark, "2025-02", ROW_COUNT, oil=4, landed="2025-03-01"
    ).union(resent_df)
    merge_into_silver(lake, PRODUCTION, history_df, 0)
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        merge_into_silver(lake, PRODUCTION, batch_df, 1)
    assert [count for count in shuffle_counts if count > ROW_COUNT / 2] == [
        ROW_COUNT + 5
    ]

    def get_silver_counts() -> list[tuple]:
        counts_df = (
            lake.read(SILVER[PRODUCTION]).groupBy("period", "aceite_bbl").count()
        )
        return sorted(collect_rows(counts_df))

    assert get_silver_counts() == [(202501, 1.0, ROW_COUNT), (202502, 4.0, ROW_COUNT)]
    merge_into_silver(lake, PRODUCTION, batch_df, 1)
    assert get_silver_counts() == [(202501, 1.0, ROW_COUNT), (202502, 4.0, ROW_COUNT)]
