"""Tests for the CLI commands, in the order an operator would run them against one schema."""

from __future__ import annotations

import pytest

from tests.support import write_text_file
from welltally.cli import main

FOLDER_ARGS = ("--folders", "daily_wells", "opex_capex", "brent")
EXPERIMENT_ARGS = ("--experiment", "trial")
# Maps each report to the SQL statement that computes its rows from the raw feeds.
STATEMENTS = {
    "production": "production_by_well_month",
    "lifting-cost": "avg_lifting_cost_by_month",
    "margin": "margin_by_well_month",
    "margin-ranking": "well_margin_ranking",
    "health": "well_health_panel",
    "charts": "dashboard_widget_series",
    "last-months": "last3_months_view",
    "cards": "kpi_cards_view",
    "margin-bridge": "margin_bridge",
    "loss-streaks": "loss_streaks",
    "payback": "capex_payback",
    "rate-of-return": "well_rate_of_return",
    "price-scenarios": "price_scenarios",
    "floored-revenue": "floored_monthly_revenue",
    "economic-limit": "economic_limit",
    "decline": "decline_curve_fit",
    "water-cut": "water_cut_trend",
    "well-status": "stream_well_status",
    "corrected-production": "production_corrections_upsert",
    "coverage": "scoring_coverage",
    "drift": "feature_drift",
    "calendar-features": "calendar_aligned_features",
    "gaps": "reporting_gaps",
    "grid": "well_month_grid",
    "restatements": "kpi_restatements",
    "unmatched-costs": "unmatched_costs",
    "spikes": "production_spikes",
    "conflicts": "duplicate_conflicts",
}


@pytest.fixture(scope="module")
def small_archive(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def welltally(spark):
    timezone_conf = (
        f"spark.sql.session.timeZone={spark.conf.get('spark.sql.session.timeZone')}"
    )
    return lambda *args: main([*map(str, args), "--conf", timezone_conf])


@pytest.fixture(scope="module")
def landing(welltally, small_archive, tmp_path_factory):
    """Run every pipeline stage into the ``wells`` schema and return the landing directory."""
    landing_dir = tmp_path_factory.mktemp("landing")
    for args in [
        ("replay", landing_dir, *FOLDER_ARGS, "--archive", small_archive),
        ("refresh", landing_dir, *FOLDER_ARGS),
        ("compact",),
        ("publish",),
        ("live",),
        *(
            ("train", model, "--trees", 5, "--depth", 3, *EXPERIMENT_ARGS)
            for model in ("oil", "risk")
        ),
        *(("score", model, *EXPERIMENT_ARGS) for model in ("oil", "risk")),
    ]:
        assert welltally(*args) == 0
    return landing_dir


def test_stage_reports_missing_input_table(welltally, tmp_path, capsys):
    assert welltally("publish", "--schema", "unfilled", "--root", tmp_path) == 1
    assert "unfilled.gold_monthly_kpis does not exist" in capsys.readouterr().err


def test_report_prints_to_stdout_or_writes_parquet(
    spark, welltally, landing, tmp_path, capsys
):
    assert welltally("report", "forecast") == 0
    assert "pred_oil_bbl_next" in capsys.readouterr().out
    assert welltally("report", "forecast-accuracy", "--output", tmp_path / "out") == 0
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.count() == spark.table("wells.gold_predictions").count() > 0


def test_auxiliary_jobs_populate_their_tables(
    spark, welltally, landing, small_archive, tmp_path
):
    write_text_file(tmp_path / "uploads" / "costs" / "a.csv", "pozo_id,horas\nC1,8\n")
    commands = {
        "wells.production_timely": ("watch", landing, *FOLDER_ARGS),
        "wells.production_quarantine": ("check",),
        "wells.gold_features_at_close": ("backfill",),
        "wells.withdrawn_files": ("withdraw", "costs", "never-sent.csv"),
        "wells.bronze_uploads_wide": ("uploads", tmp_path / "uploads", "--widen"),
        "loaded.gold_incremental_kpis": (
            "load",
            0,
            small_archive,
            "--schema",
            "loaded",
        ),
    }
    for table, args in commands.items():
        assert welltally(*args) == 0
        assert spark.table(table).count() > 0
