"""Train the oil regressor and the risk classifier with MLlib, and log each as a run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.concurrency import run_concurrently
from welltally.errors import MissingInputError
from welltally.models.fitted import Model, predict_oil, predict_risk
from welltally.models.run_log import RunLog
from welltally.operators.metrics import area_under_roc, confusion_matrix, rmse
from welltally.operators.splits import (
    SEED,
    class_weights,
    random_split,
    stratified_split,
)
from welltally.plans.features import (
    OIL_LABEL,
    RISK_LABEL,
    select_training_rows,
    read_features,
)
from welltally.plans.runs import (
    METRICS,
    OIL_ARTIFACT,
    OIL_RUN_NAME,
    RISK_ARTIFACT,
    RISK_RUN_NAME,
)
from welltally.plans.silver import dedup_shuffle_partitions
from welltally.sources.feeds import COSTS, PRODUCTION
from welltally.sources.lakehouse import Lakehouse
from welltally.sources.scratch import checkpoint
from welltally.tables import FEATURES, WELL_MONTH_KEY

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"
FOREST_BINS = 64


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters."""

    n_estimators: int
    max_depth: int

    run_name = OIL_RUN_NAME
    graded_bins = FOREST_BINS

    def regressor(self) -> Estimator:
        """Build a random forest regressor for next month's oil volume."""
        return RandomForestRegressor(labelCol=OIL_LABEL, **self._settings())

    def classifier(self) -> Estimator:
        """Build a random forest classifier for the risk label, using the ``weight`` column."""
        return RandomForestClassifier(
            labelCol=RISK_LABEL, weightCol="weight", **self._settings()
        )

    def _settings(self) -> dict[str, int]:
        tree_params = {"numTrees": self.n_estimators, "maxDepth": self.max_depth}
        return {**tree_params, "maxBins": FOREST_BINS, "seed": SEED}


@dataclass(frozen=True)
class BoostingParams:
    """Gradient-boosted tree hyperparameters."""

    n_estimators: int
    max_depth: int
    step_size: float

    run_name = "gbt_regression_oil_next"
    # Disabled because boosting would overfit the few rows in the top bins.
    graded_bins = 0

    def regressor(self) -> Estimator:
        """Build a gradient-boosted tree regressor for next month's oil volume."""
        return GBTRegressor(
            labelCol=OIL_LABEL,
            maxIter=self.n_estimators,
            maxDepth=self.max_depth,
            stepSize=self.step_size,
            maxBins=256,
            minInstancesPerNode=10,
            seed=SEED,
        )


OIL_FOREST = ForestParams(n_estimators=400, max_depth=5)
RISK_FOREST = ForestParams(n_estimators=500, max_depth=5)
OIL_BOOSTING = BoostingParams(n_estimators=20, max_depth=4, step_size=0.2)


@dataclass(frozen=True)
class TrainingResult:
    """A logged model with its test metrics and its train/test dataset."""

    run_id: str
    model: Model
    rows: DataFrame
    metrics: Mapping[str, float]


def load_oil_split(lake: Lakehouse) -> DataFrame:
    """Load the complete feature rows with the train/test split shared by all oil models."""
    return random_split(
        select_training_rows(lake.read(FEATURES), "oil_bbl"), WELL_MONTH_KEY
    )


def count_train_rows(rows: DataFrame) -> int:
    """Return the number of training rows, raising if the train or test set is empty."""
    n_train, n_test = rows.selectExpr(
        f"count_if({IS_TRAIN})", f"count_if({IS_TEST})"
    ).first()
    if not (n_train and n_test):
        raise MissingInputError(
            f"Too few complete well-months: {n_train} to train on and {n_test} to test on."
        )
    return n_train


def train_oil_model(
    log: RunLog,
    size: ForestParams | BoostingParams = OIL_FOREST,
    rows: DataFrame | None = None,
    params: Mapping[str, object] | None = None,
) -> TrainingResult:
    """Fit, evaluate and log an oil regressor on split ``rows`` (default :func:`load_oil_split`)."""
    rows = load_oil_split(log.lake) if rows is None else rows
    n_train = count_train_rows(rows)
    with log.start(
        size.run_name, {**asdict(size), "seed": SEED, **(params or {})}
    ) as run:
        train_df = rows.filter(IS_TRAIN)
        model = Model.fit(
            size.regressor(), train_df, n_train, graded_bins=size.graded_bins
        )
        evaluate_and_save = (
            lambda: run.metrics.update(_oil_metrics(model, rows.filter(IS_TEST))),
            lambda: log.save_model(run.run_id, OIL_ARTIFACT, model),
        )
        run_concurrently(log.lake.spark, evaluate_and_save)
    return TrainingResult(run.run_id, model, rows, run.metrics)


def train_risk_model(log: RunLog, size: ForestParams = RISK_FOREST) -> TrainingResult:
    """Fit, evaluate and log the risk classifier using balanced class weights."""
    complete_df = select_training_rows(log.lake.read(FEATURES))
    rows = checkpoint(stratified_split(complete_df, WELL_MONTH_KEY, RISK_LABEL))
    if rows.select("split", RISK_LABEL).distinct().count() < 4:
        raise MissingInputError(
            "Train and test rows must each hold risky and safe well-months."
        )
    negative_class, positive_class = sorted(
        class_weights(rows.filter(IS_TRAIN), RISK_LABEL).collect()
    )
    weight = F.when(F.col(RISK_LABEL) == 1, positive_class.weight).otherwise(
        negative_class.weight
    )
    weighted_df = rows.filter(IS_TRAIN).withColumn("weight", weight)
    with log.start(RISK_RUN_NAME, {**asdict(size), "seed": SEED}) as run:
        model = Model.fit(
            size.classifier(),
            weighted_df,
            negative_class.n_rows + positive_class.n_rows,
        )
        evaluate_and_save = (
            lambda: run.metrics.update(_risk_metrics(model, rows.filter(IS_TEST))),
            lambda: log.save_model(run.run_id, RISK_ARTIFACT, model),
        )
        run_concurrently(log.lake.spark, evaluate_and_save)
    return TrainingResult(run.run_id, model, rows, run.metrics)


def _oil_metrics(model: Model, test_df: DataFrame) -> dict[str, float]:
    """Compute the RMSE of the model and of a naive baseline that repeats this month's oil."""
    rmse_exprs = (
        rmse(forecast_col, OIL_LABEL) for forecast_col in ("prediction", "oil_bbl")
    )
    return dict(
        zip(
            ("rmse", "naive_rmse"), predict_oil(model, test_df).agg(*rmse_exprs).first()
        )
    )


def _risk_metrics(model: Model, test_df: DataFrame) -> dict[str, float]:
    scored_df = checkpoint(
        predict_risk(model, test_df).select("probability", RISK_LABEL)
    )
    return {
        "auc": area_under_roc(scored_df, "probability", RISK_LABEL).first().auc,
        "f1": confusion_matrix(scored_df, "probability", RISK_LABEL).first().f1,
    }


def create_archive_experiment(spark: SparkSession, data_dir: str) -> RunLog:
    """Create an empty run log in a scratch lakehouse with features from the archived feeds."""
    lake = Lakehouse.scratch(spark)
    with dedup_shuffle_partitions(spark, data_dir, (PRODUCTION, COSTS)):
        lake.replace(FEATURES, read_features(spark, data_dir, whole_months=True))
    return RunLog(lake)


def _build_training_report(
    result: TrainingResult, scored_df: DataFrame, *columns: str
) -> DataFrame:
    metric_cols = (
        F.lit(result.metrics[m]).alias(m) for m in METRICS if m in result.metrics
    )
    return scored_df.select(*WELL_MONTH_KEY, "split", *columns, *metric_cols)


def train_oil_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest regressor and return per-row predictions with the test RMSE."""
    result = train_oil_model(create_archive_experiment(spark, data_dir))
    return _build_training_report(
        result, predict_oil(result.model, result.rows), OIL_LABEL, "prediction"
    )


def train_boosted_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and return per-row predictions with the test RMSE.

    Uses the same split as :func:`train_oil_regressor` so that the errors are comparable.
    """
    result = train_oil_model(create_archive_experiment(spark, data_dir), OIL_BOOSTING)
    return _build_training_report(
        result, predict_oil(result.model, result.rows), OIL_LABEL, "prediction"
    )


def train_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the risk classifier and return per-row probabilities with the test AUC and F1."""
    result = train_risk_model(create_archive_experiment(spark, data_dir))
    scored_df = predict_risk(result.model, result.rows)
    return _build_training_report(
        result, scored_df, RISK_LABEL, "probability", "predicted"
    )
