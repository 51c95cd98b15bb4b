"""Tests that compare sketch-based estimates with exact counts."""

from __future__ import annotations
from datetime import date, timedelta

import pandas as pd
import pytest

from tests.support import make_df, collect_rows
from welltally.plans.estimates import (
    estimate_reporting_counts,
    find_heavy_hitters,
)


@pytest.fixture(params=["archive", "awkward_archive", "empty_archive"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_duplicate_rows_do_not_change_saturated_sketch(spark):
    rows = [(f"W{n}", date(2025, 1, 1) + timedelta(days=n % 59)) for n in range(90_000)]
    unique_df = make_df(spark, "pozo_id string, fecha date", rows)
    estimates = [
        set(
            collect_rows(
                estimate_reporting_counts(readings_df),
                "mes",
                "approx_wells",
                "approx_well_days",
            )
        )
        for readings_df in (unique_df, unique_df.union(unique_df).repartition(5))
    ]
    assert estimates[0] == estimates[1]
    assert max(well_count for _, well_count, _ in estimates[0]) == pytest.approx(
        len(rows), rel=0.05
    )


@pytest.mark.parametrize("flood", [range(300), range(9700, 10_000), range(0, 9900, 33)])
def test_heavy_hitter_is_found_regardless_of_row_position(spark, flood):
    wells = [("flood" if n in flood else f"W{n}",) for n in range(10_000)]
    heavy_hitters_df = find_heavy_hitters(make_df(spark, "pozo_id string", wells))
    assert collect_rows(heavy_hitters_df) == [("flood", 300, 10_000)]
