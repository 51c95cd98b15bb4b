"""Tests for training, run tracking and scoring, using small forests on synthetic panel data."""

from __future__ import annotations

import random
from statistics import fmean, stdev
from unittest.mock import patch

import pytest
from pyspark.ml import PipelineModel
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
from welltally.models.backtest import BACKTEST_EXPERIMENT, backtest
from welltally.models.fitted import Model, predict_oil
from welltally.models.horizon import forecast_recursively
from welltally.models.importance import permute_each_feature
from welltally.models.intervals import forecast_with_intervals
from welltally.models.run_log import RunLog
from welltally.models.scoring import (
    find_best_oil_run,
    find_best_risk_run,
    score_oil,
    score_risk,
)
from welltally.models.training import (
    IS_TEST,
    ForestParams,
    load_oil_split,
    train_oil_model,
    train_risk_model,
)
from welltally.plans.features import (
    FEATURE_NAMES,
    OIL_LABEL,
    select_training_rows,
    with_features,
)
from welltally.plans.runs import OIL_ARTIFACT, OIL_RUN_NAME, RISK_RUN_NAME
from welltally.tables import FEATURES, PREDICTIONS

SMALL_FOREST = ForestParams(n_estimators=5, max_depth=3)
PANEL_SCHEMA = (
    "pozo_id string, mes timestamp, oil_bbl double, lifting_cost_usd_bbl double, gor double, "
    "margen_usd double"
)


def make_kpi_row(well: str, month: int, oil: float | None) -> tuple:
    return (
        well,
        utc_timestamp(f"2025-{month:02}"),
        oil,
        9.0,
        900.0,
        oil and 60 * oil - 20_000,
    )


def make_panel_df(spark, wells: range):
    """Build features for wells with noisy, declining production.

    Every fourth well has no October row. Two edge-case wells are added: one with a single
    month of history and one with a null month.
    """
    rng = random.Random(wells.start)
    rows = [
        make_kpi_row(
            f"W{well}", month, initial_oil * 0.97**month * rng.uniform(0.9, 1.1)
        )
        for well, initial_oil in ((well, rng.uniform(100, 900)) for well in wells)
        for month in range(1, 13)
        if (well % 4, month) != (0, 10)
    ]
    edge_case_rows = [
        make_kpi_row("new", 12, 5.0),
        ("undated", None, 5.0, None, None, None),
    ]
    return with_features(make_df(spark, PANEL_SCHEMA, rows + edge_case_rows))


@pytest.fixture
def log(spark, lake) -> RunLog:
    lake.replace(FEATURES, make_panel_df(spark, range(200)))
    return RunLog(lake)


def log_run(log: RunLog, name: str, **metrics: float) -> str:
    with log.start(name, {}) as run:
        run.metrics.update(metrics)
    return run.run_id


def test_model_is_independent_of_test_labels_and_row_order(log):
    split_df = load_oil_split(log.lake)
    altered_df = split_df.withColumn(
        OIL_LABEL, F.expr(f"if({IS_TEST}, -1e6, {OIL_LABEL})")
    ).repartition(5)
    baseline_model, altered_model = (
        train_oil_model(log, SMALL_FOREST, df).model for df in (split_df, altered_df)
    )
    assert_same_rows(
        predict_oil(baseline_model, split_df), predict_oil(altered_model, split_df)
    )


def test_new_session_scores_with_saved_model_from_best_run(spark, log):
    best_run = train_oil_model(log, SMALL_FOREST)
    train_oil_model(log, ForestParams(n_estimators=2, max_depth=1))
    log = RunLog(reopen_lakehouse(log.lake))
    log.lake.replace(PREDICTIONS, spark.range(3))
    with patch.object(Model, "fit", side_effect=AssertionError("fitted again")):
        assert score_oil(log) == best_run.run_id

    run = log.runs().where(F.col("run_id") == best_run.run_id).first()
    assert (run.run_name, run.run_status) == (OIL_RUN_NAME, "FINISHED")
    assert (run.params["n_estimators"], run.rmse) == ("5", best_run.metrics["rmse"])
    saved_model = PipelineModel.load(f"{run.artifact_path}/{OIL_ARTIFACT}")
    rescored_df = saved_model.transform(log.lake.read(PREDICTIONS))
    assert (
        collect_rows(rescored_df.selectExpr("y_hat_oil_bbl_next = prediction"))
        == [(True,)] * 200
    )

    for predicate, error_message in [
        ("pozo_id = 'new'", "No well has all"),
        ("false", "table is empty"),
    ]:
        log.lake.replace(FEATURES, log.lake.read(FEATURES).where(predicate))
        with pytest.raises(MissingInputError, match=error_message):
            score_oil(log)


def test_interrupted_run_is_not_marked_finished_or_used_for_scoring(log):
    with pytest.raises(MissingInputError, match="no experiment"):
        score_oil(log)
    with crash_after(RunLog, "save_model"):
        train_oil_model(log, SMALL_FOREST)
    with pytest.raises(KeyboardInterrupt), log.start(OIL_RUN_NAME, {}):
        assert_same_rows(log.runs().select("run_status"), [("FAILED",), ("RUNNING",)])
        raise KeyboardInterrupt
    assert_same_rows(log.runs().select("run_status"), [("FAILED",), ("KILLED",)])
    for score in (score_oil, score_risk):
        with pytest.raises(MissingInputError, match="No finished run"):
            score(log)


def test_best_run_prefers_default_run_name_and_ignores_nan(lake):
    log = RunLog(lake)
    challenger_run_id = log_run(log, "challenger", rmse=1.0)
    log_run(log, OIL_RUN_NAME, rmse=float("nan"))
    assert find_best_oil_run(log) == challenger_run_id
    default_run_id = log_run(log, OIL_RUN_NAME, rmse=2.0)
    assert find_best_oil_run(log) == default_run_id

    risk_run_ids = [
        log_run(log, RISK_RUN_NAME, auc=auc) for auc in (0.9, 0.9, float("nan"))
    ]
    assert find_best_risk_run(log) == risk_run_ids[1]


@pytest.mark.parametrize(
    ("train", "kept"),
    [(train_oil_model, "false"), (train_risk_model, "label_riesgo = 0")],
)
def test_training_rejects_empty_split_or_missing_class(log, train, kept):
    log.lake.replace(FEATURES, log.lake.read(FEATURES).where(kept))
    with pytest.raises(MissingInputError):
        train(log, SMALL_FOREST)
    assert log.runs().isEmpty()


def test_class_weights_are_balanced(log):
    with patch.object(Model, "fit", wraps=Model.fit) as fit_spy:
        assert train_risk_model(log, SMALL_FOREST).metrics["auc"] > 0.9
    estimator, train_df, n_rows = fit_spy.call_args.args
    class_weights_df = train_df.groupBy("label_riesgo").agg(
        F.sum(estimator.getWeightCol())
    )
    assert_same_rows(class_weights_df, [(0, n_rows / 2), (1, n_rows / 2)])


def test_backtest_avoids_label_leakage_and_reuses_completed_cutoffs(log):
    november_rows = collect_rows(backtest(log.lake, cut_offs=1, size=SMALL_FOREST))
    lake = reopen_lakehouse(log.lake)
    forecasts_df = backtest(lake, cut_offs=2, size=SMALL_FOREST)

    # Training rows start in April. For the 50 wells with no October row, September's label
    # only becomes available in November.
    expected_train_sizes = {
        (utc_timestamp("2025-10"), 150 * 6 + 50 * 5),
        (utc_timestamp("2025-11"), 150 * 7 + 50 * 6),
    }
    assert set(collect_rows(forecasts_df, "mes", "n_train")) == expected_train_sizes
    assert_same_rows(
        forecasts_df.where(F.col("mes") == utc_timestamp("2025-11")), november_rows
    )
    assert RunLog(lake, BACKTEST_EXPERIMENT).runs().where("rmse > 0").count() == 2
    assert RunLog(lake).runs().isEmpty()


def test_recursive_forecast_appends_each_prediction_to_history(spark):
    weights = (0.11, 0.13, 0.17, 0.19, 0.23, 0.29, 0.31, 0.01)

    class WeightedSum:
        def transform(self, df):
            terms = (
                weight * F.col(name) for weight, name in zip(weights, FEATURE_NAMES)
            )
            return df.withColumn("prediction", sum(terms))

    histories = {
        "long": [90.0, 80.0, None, 75.0, 60.0, 66.0, 50.0],
        "short": [10.0, 30.0, 20.0, 25.0],
        "meter lost": [40.0, 44.0, 38.0, None],
    }
    rows = [
        make_kpi_row(well, month, oil)
        for well, history in histories.items()
        for month, oil in enumerate(history, start=13 - len(history))
    ]
    expected = []
    for well, history in histories.items():
        for horizon in range(1, 7):
            window_3m, window_6m = (
                [oil for oil in history[-size:] if oil is not None] for size in (3, 6)
            )
            lags = [history[-1 - lag] or fmean(window_3m) for lag in (1, 2, 3)]
            features = [
                *lags,
                fmean(window_3m),
                fmean(window_6m),
                stdev(window_3m),
                9.0,
                900.0,
            ]
            history.append(
                sum(weight * value for weight, value in zip(weights, features))
            )
            expected.append(
                (
                    well,
                    horizon,
                    utc_timestamp(f"2026-0{horizon}"),
                    fmean(window_3m),
                    history[-1],
                )
            )
    features = with_features(make_df(spark, PANEL_SCHEMA, rows))
    assert_same_rows(forecast_recursively(WeightedSum(), features), expected)


def test_permuting_one_feature_leaves_other_columns_unchanged(spark, many_partitions):
    train_df = select_training_rows(make_panel_df(spark, range(20)))
    original_pdf = (
        train_df.toArrow().to_pandas().set_index(["pozo_id", "mes"]).sort_index()
    )
    permutations_pdf = (
        permute_each_feature(train_df)
        .toArrow()
        .to_pandas()
        .set_index(["pozo_id", "mes"])
    )
    for feature in FEATURE_NAMES:
        permuted_pdf = permutations_pdf[
            permutations_pdf.feature == feature
        ].sort_index()
        other_columns = [
            name for name in (*FEATURE_NAMES, OIL_LABEL) if name != feature
        ]
        assert permuted_pdf[other_columns].equals(original_pdf[other_columns])
        assert sorted(permuted_pdf[feature]) == sorted(original_pdf[feature])
        assert (
            original_pdf[feature].nunique() == 1
            or abs(permuted_pdf[feature].corr(original_pdf[feature])) < 0.3
        )


def test_prediction_intervals_achieve_nominal_coverage_on_unseen_wells(spark, log):
    unseen_df = select_training_rows(make_panel_df(spark, range(1000, 1300)))
    intervals_df = forecast_with_intervals(
        train_oil_model(log, SMALL_FOREST), unseen_df, coverage=0.8
    )
    empirical_coverage = intervals_df.selectExpr(
        f"avg(int({OIL_LABEL} BETWEEN low_bbl AND high_bbl))"
    ).first()[0]
    assert empirical_coverage == pytest.approx(0.8, abs=0.06)
