"""Small test cases whose expected rows were calculated by hand, independently of any SQL."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from tests.support import assert_same_rows, utc_timestamp, make_df, write_archive
from welltally.jobs.backfill import point_in_time_backfill
from welltally.jobs.medallion import evolving_feeds_refresh
from welltally.models.intervals import forecast_with_intervals
from welltally.models.training import TrainingResult
from welltally.plans import anomalies, cost_plan, decline, economics, forecasts
from welltally.plans.features import with_features
from welltally.plans.gold import read_kpis
from welltally.sources.archive import SCHEMAS

JAN, FEB, MAR, APR, MAY = (utc_timestamp(f"2025-0{month}") for month in range(1, 6))
FILE_METADATA = ("a.csv", MAY)
READINGS_SCHEMA = "pozo_id string, fecha date, aceite_bbl double, agua_bbl double, landed_at timestamp"
CASH_FLOW_SCHEMA = "pozo_id string, mes timestamp, margen_usd double, capex_usd double"


def make_daily_readings(well: str, volumes: list[tuple[float, float]]) -> list[tuple]:
    return [
        (well, date(2025, 1, 1) + timedelta(n), *daily_volumes, MAY)
        for n, daily_volumes in enumerate(volumes)
    ]


def test_monthly_kpis(spark, tmp_path):
    data_dir = write_archive(
        tmp_path,
        production_feed=[
            ("A", "2025-01-01", "10", "3000", "1", *FILE_METADATA),
            ("A", "2025-01-01", "1", "1", "1", "resent.csv", utc_timestamp("2025-06")),
            ("A", "2025-01-31", "20", "7000", "s/d", *FILE_METADATA),
            ("A", "2025-02-01", "0", "5", "2", *FILE_METADATA),
            ("A", "2025-04-01", "0.004", None, None, *FILE_METADATA),
            ("A", "never", "1.004", None, None, *FILE_METADATA),
        ],
        cost_feed=[
            ("A", "2025-01-15", "1000", "500", *FILE_METADATA),
            ("A", "2025-02-15", "70", None, *FILE_METADATA),
            ("A", "2025-03-15", "9", "9", *FILE_METADATA),
        ],
        price_feed=[(day, "50", *FILE_METADATA) for day in ("2025-01-02", "2025-02-01")]
        + [("2025-01-20", "99", *FILE_METADATA)],
    )
    kpis = read_kpis(spark, data_dir)
    assert_same_rows(
        kpis.select(
            "mes",
            "oil_bbl",
            "gas_m3",
            "agua_bbl",
            "opex_usd",
            "oil_bbl_cum",
            "capex_cum",
        ),
        [
            (None, 1.0, None, None, None, 1.0, None),
            (JAN, 30.0, 10000.0, 1.0, 1000.0, 31.0, 500.0),
            (FEB, 0.0, 5.0, 2.0, 70.0, 31.0, 500.0),
            (APR, 0.0, None, None, None, 31.01, 500.0),
        ],
    )
    derived_columns = (
        "lifting_cost_usd_bbl",
        "ingreso_usd",
        "margen_usd",
        "gor",
        "rentabilidad_pct",
    )
    assert_same_rows(
        kpis.select("mes", *derived_columns).dropna(how="all", subset=derived_columns),
        [
            (JAN, 33.3333, 1500.0, 500.0, 333.3333, 33.33),
            (FEB, None, 0.0, -70.0, None, None),
        ],
    )


def test_features_use_row_based_windows_and_next_row_labels(spark):
    schema = (
        "mes timestamp, oil_bbl double, lifting_cost_usd_bbl double, margen_usd double"
    )
    monthly_rows = [
        (JAN, 10, 3, 5),
        (FEB, 10, None, -1),
        (APR, 40, 6, None),
        (MAY, 70, 9, 0),
    ]
    kpis = make_df(spark, schema, monthly_rows).selectExpr(
        "*", "'A' AS pozo_id", "oil_bbl * 10 AS gor"
    )
    assert_same_rows(
        with_features(kpis).drop(*kpis.columns),
        [
            (None, None, None, 10.0, 10.0, None, 3.0, 100.0, -1.0, 1, 10.0),
            (10.0, None, None, 10.0, 10.0, 0.0, 3.0, 100.0, None, 0, 40.0),
            (10.0, 10.0, None, 20.0, 20.0, 300**0.5, 4.5, 200.0, 0.0, 0, 70.0),
            (40.0, 10.0, 10.0, 40.0, 32.5, 30.0, 7.5, 400.0, None, 0, None),
        ],
    )


def test_payback_is_month_after_last_negative_cumulative_cash_flow(spark):
    monthly_rows = [
        ("A", JAN, 60, 100),
        ("A", FEB, 50, 0),
        ("A", MAR, None, 30),
        ("A", APR, 20, None),
    ]
    kpis = make_df(spark, CASH_FLOW_SCHEMA, [*monthly_rows, ("B", JAN, 5, 9)])
    expected = [("A", 0.0, -40.0, APR, 1), ("B", -4.0, -4.0, None, 0)]
    assert_same_rows(economics.find_payback(kpis), expected)


def test_rate_of_return_compounds_monthly(spark):
    kpis = make_df(
        spark,
        CASH_FLOW_SCHEMA,
        [("A", JAN, 0, 100), ("A", MAR, 121, 0), ("B", JAN, 5, 9)],
    )
    assert_same_rows(
        economics.solve_rate_of_return(kpis), [("A", 21.0, 0.1), ("B", -4.0, None)]
    )


def test_projects_exponential_decline_to_economic_limit(spark):
    schema = "pozo_id string, end_rate_bbl double, daily_decline double"
    curves = make_df(spark, schema, [("A", 80, 0.5), ("B", 9, 0.5), ("C", 80, 0)])
    day = date(2025, 1, 1)
    cost_rows = [(well, day, opex) for well in "ABC" for opex in (400, 600)]
    costs = make_df(spark, "pozo_id string, fecha date, opex_usd double", cost_rows)
    prices = make_df(
        spark, "fecha date, precio_usd_bbl double", [(date(2024, 1, 1), 9), (day, 50)]
    )
    assert_same_rows(
        decline.project_to_limit(curves, costs, prices),
        [
            ("A", 10.0, 3.0, 100.98865286222744),
            ("B", 10.0, 0.0, 0.0),
            ("C", 10.0, None, None),
        ],
    )


def test_water_cut_handles_watered_out_new_and_misdated_wells(spark):
    readings = [
        *make_daily_readings("watered out", [(50, 50)] * 40 + [(0, 100)] * 40),
        *make_daily_readings("young", [(75, 25)] * 29),
        ("young", date(2000, 1, 1), 0, 100, MAY),
        *make_daily_readings("one day", [(0, 0), (-5, 9), (9, None), (1, 3)]),
    ]
    # A step from 0.5 to 1 after 40 of 80 days gives a regression slope of 400 / 42,660 per day.
    assert_same_rows(
        decline.fit_water_cut(make_df(spark, READINGS_SCHEMA, readings)),
        [
            ("watered out", 80, 0.75, 1.0, 365 * 400 / 42_660),
            ("young", 30, 0.275, 0.25, 0.0),
            ("one day", 1, 0.75, None, None),
        ],
    )


def test_detects_spike_in_month_with_four_producing_days(spark):
    readings = make_df(
        spark,
        READINGS_SCHEMA,
        make_daily_readings("A", [(oil, 0) for oil in (100, 0, 100, 100, 1000)]),
    )
    expected = [("A", date(2025, 1, 5), 1000.0, 100.0, 900.0)]
    assert_same_rows(anomalies.find_spikes(readings), expected)


def test_id_variants_map_to_normalized_id(spark):
    readings = make_df(
        spark, "pozo_id string", [("W01",), ("W01",), ("w01 ",), ("Ｗ02",), (" ",)]
    )
    costs = make_df(spark, "pozo_id string", [("w01 ",), (None,)])
    expected = [("w01 ", "W01", 2, 2), ("Ｗ02", "W02", 1, 0)]
    assert_same_rows(anomalies.find_id_variants(readings, costs), expected)


def test_cost_plan_variance_uses_all_values_from_last_saved_row(spark, tmp_path):
    first_date = date(2025, 1, 1)
    later_date = date(2025, 1, 22)
    plan_rows = [
        (7, first_date, 30, 1),
        (7, first_date, 10, 2),
        (7, later_date, 20, None),
    ]
    data_dir = write_archive(
        tmp_path,
        cost_plan=plan_rows,
        cost_plan_revisions=[
            (1, *plan_rows[0], JAN),
            (2, *plan_rows[1], FEB),
            (3, 7, first_date, 99, 99, MAR),
        ],
        cost_feed=[("W07", "2025-01-09", "500", "40", *FILE_METADATA)],
    )
    expected = [("W07", JAN, 410.0, 500.0, 90.0, 42.0, 40.0, -2.0)]
    assert_same_rows(cost_plan.cost_plan_variance(spark, data_dir), expected)


def test_margin_bridge_reconciles_and_skips_non_consecutive_months(spark):
    schema = "mes timestamp, oil_bbl double, precio_usd_bbl double, opex_usd double"
    monthly_df = make_df(
        spark, schema, [(JAN, 10, 50, 100), (FEB, 8, 60, 130), (APR, 1, 1, 1)]
    )
    margin_expr = "oil_bbl * precio_usd_bbl - opex_usd AS margen_usd"
    bridge = economics.explain_margin_changes(
        monthly_df.selectExpr("*", "'A' AS pozo_id", margin_expr)
    )
    assert_same_rows(bridge, [("A", FEB, -50.0, -100.0, 80.0, -30.0)])


def test_forecast_skill_is_relative_error_reduction_over_naive_baseline(spark):
    predictions = [("good", 13, FEB), ("bad", 14, FEB), ("bad", 22, MAR)]
    rows = [
        (run_id, "A", JAN, forecast, None, issued_at)
        for run_id, forecast, issued_at in predictions
    ]
    issued_forecasts = make_df(spark, SCHEMAS["issued_forecasts"], rows)
    actuals = [("A", JAN, 10), ("A", FEB, 14)]
    kpis = make_df(spark, "pozo_id string, mes timestamp, oil_bbl double", actuals)
    expected = [("good", 1, 1.0, 4.0, 0.75), ("bad", 1, 8.0, 4.0, -1.0)]
    assert_same_rows(forecasts.forecast_skill(issued_forecasts, kpis), expected)


def test_calibration_assigns_score_of_one_to_top_bin(spark):
    rows = [("r", 0.1, 0), ("r", 0.18, 1), ("r", 0.9, 1), ("r", 1.0, 1)]
    scores = make_df(spark, "run_id string, risk_score double, label_riesgo int", rows)
    expected = [("r", 0.1, 2, 0.14, 0.5), ("r", 0.9, 2, 0.95, 1.0)]
    assert_same_rows(forecasts.calibration_curve(scores), expected)


def test_interval_half_width_is_fourth_smallest_of_five_absolute_residuals(spark):
    class ConstantModel:
        def transform(self, df):
            return df.withColumn("prediction", F.lit(100.0))

    labels = [("train", 900), *(("test", oil) for oil in (101, 95, 110, 80, 150))]
    labeled_df = make_df(spark, "split string, oil_bbl_next double", labels)
    intervals = forecast_with_intervals(
        TrainingResult("run", ConstantModel(), labeled_df, {}),
        labeled_df.limit(1),
        coverage=0.6,
    )
    assert_same_rows(intervals.select("low_bbl", "high_bbl"), [(80.0, 120.0)])


def test_backfill_uses_only_rows_landed_before_month_close(spark, tmp_path):
    arrivals = [
        ("2025-01-10", "10", "2025-02-05 23:59"),
        ("2025-01-11", "5", "2025-02-06"),
        ("2025-02-10", "99", "2025-04-06"),
        ("2025-03-10", "25", "2025-03-11"),
    ]
    rows = [
        ("A", day, oil, "1", "1", "a.csv", utc_timestamp(landed_at))
        for day, oil, landed_at in arrivals
    ]
    history = point_in_time_backfill(
        spark, write_archive(tmp_path, production_feed=rows)
    )
    assert_same_rows(
        history.select("mes", "closed_at", "oil_bbl", "oil_bbl_lag1", "oil_bbl_ma3"),
        [
            (JAN, utc_timestamp("2025-02-06"), 10.0, None, 10.0),
            (MAR, utc_timestamp("2025-04-06"), 25.0, 15.0, 20.0),
        ],
    )


def test_earlier_upload_replaces_reading_and_adds_new_columns(spark, tmp_path):
    # The third line has an intentionally unclosed quote.
    csv_text = 'fecha,pozo_id,aceite_bbl,horas,opex_usd,landed_at\n2025-01-01,A,7,8,5,noon\n"2025,A\n'
    data_dir = write_archive(
        tmp_path,
        production_feed=[
            ("A", f"2025-01-0{day}", "10", "1", "1", *FILE_METADATA) for day in (1, 2)
        ],
        csv_uploads=[
            ("early.csv", "production", APR, csv_text + "2025-01-03,A,1,1.5,,\n"),
            (
                "late.csv",
                "production",
                utc_timestamp("2025-06"),
                "pozo_id,fecha,horas\nA,2025-01-02,99\n",
            ),
            ("other.csv", "unknown", APR, csv_text),
        ],
    )
    result = evolving_feeds_refresh(spark, data_dir)
    assert_same_rows(
        result, [("A", JAN, 18.0, 1.0, 1.0, None, None, None, None, 4, 9.5)]
    )
