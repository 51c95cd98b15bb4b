"""Tests for monthly aggregation of feeds that span several tasks. All readings are synthetic."""

from __future__ import annotations

from datetime import date
from itertools import product

import pytest

from tests.support import (
    utc_timestamp,
    make_df,
    collect_rows,
    capture_shuffle_row_counts,
    write_archive,
)
from welltally.models.training import create_archive_experiment
from welltally.operators.month_sums import find_duplicate_day_candidates
from welltally.tables import FEATURES

WELLS, DAYS = 40, 28


def test_days_without_duplicates_are_not_shuffled_for_training(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("welltally.plans.silver.SORTED_LINES_PER_TASK", 500)
    rows = [
        (
            f"W{well}",
            f"2025-01-{day + 1}",
            "10",
            "1",
            "1",
            "a.csv",
            utc_timestamp("2025-02"),
        )
        for well, day in product(range(WELLS), range(DAYS))
    ]
    earlier_row = ("W0", "2025-01-01", "3", "1", "1", "b.csv", utc_timestamp("2025-01"))
    data_dir = write_archive(
        tmp_path / "archive", production_feed=[*rows, earlier_row, rows[1]]
    )
    with capture_shuffle_row_counts(spark) as shuffle_counts:
        lake = create_archive_experiment(spark, data_dir).lake
    # One row per well-month, plus the three distinct rows of the two duplicated days.
    assert max(shuffle_counts) == WELLS + 3
    monthly_totals = sorted(collect_rows(lake.read(FEATURES), "oil_bbl"))
    assert monthly_totals == [(10.0 * DAYS - 7,)] + [(10.0 * DAYS,)] * (WELLS - 1)


def test_duplicate_day_candidates_have_no_false_negatives(spark):
    days = (date(2025, 1, 1), date(2025, 1, 2), date(2025, 1, 31), None)
    counts_by_key = {
        (str(counts) if counts != (2, 1, 0, 3) else None, day): count
        for counts in product(range(5), repeat=len(days))
        for day, count in zip(days, counts)
    }
    rows = [key for key, count in counts_by_key.items() for _ in range(count)]
    candidates = set(
        collect_rows(
            find_duplicate_day_candidates(
                make_df(spark, "pozo_id string, fecha date", rows)
            )
        )
    )
    assert (
        {key for key, count in counts_by_key.items() if count > 1}
        <= candidates
        <= set(rows)
    )
    assert {day for well, day in candidates if well == "(1, 1, 2, 1)"} == {days[2]}
