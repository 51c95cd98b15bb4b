"""Permutation importance: the increase in forecast error when a feature's values are permuted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.models.fitted import Model, predict_oil
from welltally.models.training import (
    IS_TEST,
    create_archive_experiment,
    train_oil_model,
)
from welltally.operators.metrics import rmse
from welltally.operators.running import with_positions
from welltally.operators.splits import SEED, with_random_positions
from welltally.plans.features import FEATURE_NAMES, OIL_LABEL
from welltally.tables import WELL_MONTH_KEY


def permute_each_feature(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Return one copy of ``df`` per ``feature``, with that feature permuted across all rows.

    Rows are numbered once in key order and once in random order; joining on the row number gives
    a uniform permutation.
    """
    permuted_df = with_random_positions(df, WELL_MONTH_KEY, seed).select(
        "position", F.struct(*FEATURE_NAMES).alias("donor")
    )
    feature_exprs = (
        f"if(feature = '{name}', donor.{name}, {name}) AS {name}"
        for name in FEATURE_NAMES
    )
    return (
        with_positions(df, WELL_MONTH_KEY)
        .join(permuted_df, "position")
        .withColumn("feature", F.explode(F.lit(list(FEATURE_NAMES))))
        .selectExpr("feature", *WELL_MONTH_KEY, OIL_LABEL, *feature_exprs)
    )


def rank_features(model: Model, test_df: DataFrame, base_rmse: float) -> DataFrame:
    """Rank the features by how much permuting each one increases the RMSE over ``base_rmse``."""
    return (
        predict_oil(model, permute_each_feature(test_df))
        .groupBy("feature")
        .agg(
            F.lit(base_rmse).alias("base_rmse"),
            rmse("prediction", OIL_LABEL).alias("shuffled_rmse"),
        )
        .selectExpr("*", "shuffled_rmse - base_rmse AS importance")
        .selectExpr(
            "*",
            "row_number() OVER (ORDER BY importance DESC, feature) AS importance_rank",
        )
    )


def oil_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the oil model and rank its eight features by permutation importance."""
    training_result = train_oil_model(create_archive_experiment(spark, data_dir))
    return rank_features(
        training_result.model,
        training_result.rows.filter(IS_TEST),
        training_result.metrics["rmse"],
    )
