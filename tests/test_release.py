"""Tests for rate model releases: only models that beat the baseline are registered, with no test-set leakage."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    utc_timestamp,
    make_df,
    reopen_lakehouse,
    collect_rows,
    crash_after,
)
from welltally.errors import MissingInputError
from welltally.models.registry import ModelRegistry
from welltally.models.release import (
    MODEL_NAME,
    RELEASE_EXPERIMENT,
    forecast_from_rates,
    build_rate_features,
    release_if_better,
)
from welltally.models.run_log import RunLog
from welltally.plans.features import OIL_LABEL, with_features
from welltally.plans.gold import compute_monthly_oil
from welltally.tables import FEATURES


def write_declining_wells(lake, daily_decline: float):
    """Write features for eight wells that decline steadily through 2025 and return their readings."""
    rows = [
        (
            f"W{well}",
            date(2025, 1, 1) + timedelta(day),
            10.0 * well * (1 - daily_decline) ** day,
        )
        for well in range(1, 9)
        for day in range(365)
    ]
    readings = make_df(
        lake.spark, "pozo_id string, fecha date, aceite_bbl double", rows
    )
    placeholder_columns = dict.fromkeys(
        ("lifting_cost_usd_bbl", "gor", "margen_usd"), F.lit(1.0)
    )
    lake.replace(
        FEATURES,
        with_features(compute_monthly_oil(readings).withColumns(placeholder_columns)),
    )
    return readings


def test_registers_only_completed_runs_that_beat_baseline(lake):
    registry = ModelRegistry(lake, MODEL_NAME)
    with pytest.raises(MissingInputError, match="no version yet"):
        registry.load()
    readings = write_declining_wells(lake, daily_decline=0.001)
    first_predictions = collect_rows(
        release_if_better(lake, readings), "pozo_id", "mes", "prediction"
    )

    no_change_label = F.when(
        F.col("mes") >= utc_timestamp("2025-08"), F.col("oil_bbl")
    ).otherwise(F.col(OIL_LABEL))
    lake.replace(FEATURES, lake.read(FEATURES).withColumn(OIL_LABEL, no_change_label))
    rejected_df = release_if_better(lake, readings)
    assert_same_rows(
        rejected_df.select("pozo_id", "mes", "prediction"), first_predictions
    )
    assert not rejected_df.first().released

    steeper_readings = write_declining_wells(lake, daily_decline=0.005)
    with crash_after(RunLog, "save_model"):
        release_if_better(lake, steeper_readings)
    assert registry.current_version() == 1
    release_if_better(lake, steeper_readings)
    assert (
        RunLog(lake, RELEASE_EXPERIMENT).runs().filter("naive_rmse >= 0").count() == 4
    )

    registry, features = ModelRegistry(
        reopen_lakehouse(lake), MODEL_NAME
    ), build_rate_features(readings)
    june_features = features.filter(F.col("mes") == utc_timestamp("2025-06"))
    v1_predictions, current_predictions = (
        sorted(
            collect_rows(
                forecast_from_rates(registry.load(v), june_features),
                "pozo_id",
                "mes",
                "prediction",
            )
        )
        for v in (1, None)
    )
    assert_same_rows(
        v1_predictions,
        [row for row in first_predictions if row[1] == utc_timestamp("2025-06")],
    )
    assert all(new[2] < old[2] for new, old in zip(current_predictions, v1_predictions))


def test_raises_on_insufficient_training_history(lake):
    readings = write_declining_wells(lake, daily_decline=0.001)
    lake.replace(
        FEATURES, lake.read(FEATURES).filter(F.col("mes") >= utc_timestamp("2025-08"))
    )
    with pytest.raises(MissingInputError, match="0 to train on"):
        release_if_better(lake, readings)
