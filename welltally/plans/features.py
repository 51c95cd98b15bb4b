"""Feature engineering, labels, and the training and scoring datasets."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from welltally.functions.calendar import month_index
from welltally.operators.splits import class_weights, random_split, stratified_split
from welltally.plans.gold import read_kpis
from welltally.sources.scratch import checkpoint
from welltally.tables import WELL_MONTH_KEY

FEATURE_NAMES = (
    "oil_bbl_lag1",
    "oil_bbl_lag2",
    "oil_bbl_lag3",
    "oil_bbl_ma3",
    "oil_bbl_ma6",
    "oil_bbl_std3",
    "lifting_ma3",
    "gor_ma3",
)
OIL_LABEL = "oil_bbl_next"
RISK_LABEL = "label_riesgo"
LAGS = (1, 2, 3)
# Window size of the longest moving average, including the current row.
HISTORY_ROWS = 6
HAS_ALL_FEATURES = " AND ".join(f"{name} IS NOT NULL" for name in FEATURE_NAMES)


def with_features(kpis: DataFrame, subset: Sequence[str] = ()) -> DataFrame:
    """Add the feature and label columns to ``kpis``, or only those in ``subset`` if given.

    Window frames are row-based, so a missing month is skipped rather than treated as a gap.
    """
    columns = _feature_columns(Window.partitionBy("pozo_id").orderBy("mes").rowsBetween)
    return kpis.withColumns({name: columns[name] for name in subset or columns})


def calendar_features(kpis: DataFrame) -> DataFrame:
    """Compute features and labels over calendar-month range frames, dropping rows with a null month."""
    dated = kpis.filter("mes IS NOT NULL").withColumn(
        "month_number", month_index("mes")
    )
    columns = _feature_columns(
        Window.partitionBy("pozo_id").orderBy("month_number").rangeBetween
    )
    return dated.withColumns(columns).select(*WELL_MONTH_KEY, *columns)


def select_training_rows(features: DataFrame, *passthrough: str) -> DataFrame:
    """Select the training rows: those with no nulls in any column, including non-feature columns."""
    return features.dropna().select(
        *WELL_MONTH_KEY, *FEATURE_NAMES, OIL_LABEL, RISK_LABEL, *passthrough
    )


def select_scorable_rows(features: DataFrame, *passthrough: str) -> DataFrame:
    """Select the rows to score: those in the latest month across all wells with no null features."""
    latest_month = features.agg(F.max("mes")).scalar()
    scorable = features.filter(F.col("mes") == latest_month).filter(HAS_ALL_FEATURES)
    return scorable.select(*WELL_MONTH_KEY, *FEATURE_NAMES, *passthrough)


def explain_coverage(features: DataFrame) -> DataFrame:
    """Report whether each well is scorable in the latest month, or the first reason it is not."""
    wells = checkpoint(
        features.groupBy("pozo_id").agg(
            F.count("*").alias("n_months"),
            F.max("mes").alias("last_mes"),
            F.expr(f"max_by({HAS_ALL_FEATURES}, mes) AS complete"),
        )
    )
    is_current = F.col("last_mes") == wells.agg(F.max("last_mes")).scalar()
    coverage = (
        F.when(~is_current.eqNullSafe(True), "absent")
        .when(F.col("n_months") <= max(LAGS), "short_history")
        .when(~F.col("complete"), "null_feature")
        .otherwise("scorable")
    )
    return wells.select("pozo_id", "n_months", "last_mes", coverage.alias("coverage"))


def measure_drift(features: DataFrame) -> DataFrame:
    """Compute the z-score of each feature's monthly mean relative to the training data."""
    values = (
        features.filter("mes IS NOT NULL")
        .withColumn(
            "trained",
            F.expr(" AND ".join(f"{c} IS NOT NULL" for c in features.columns)),
        )
        .unpivot(["mes", "trained"], list(FEATURE_NAMES), "feature", "value")
        .withColumn("learned", F.expr("CASE WHEN trained THEN value END"))
    )
    # Grouping sets compute the monthly rows and the overall row (null month) in a single pass.
    summary = values.groupingSets(
        [["feature", "mes"], ["feature"]], "feature", "mes"
    ).agg(
        F.expr("count(value) AS n_values"),
        F.expr("count_if(value IS NULL) AS n_nulls"),
        F.expr("avg(value) AS mean_value"),
        F.expr("avg(learned) AS centre"),
        F.expr("if(min(learned) < max(learned), stddev(learned), NULL) AS spread"),
    )
    window = "OVER (PARTITION BY feature ORDER BY mes NULLS FIRST)"
    return summary.selectExpr(
        "mes",
        "feature",
        "n_values",
        "n_nulls",
        "mean_value",
        f"try_divide(mean_value - first(centre) {window}, first(spread) {window}) AS drift",
    ).filter("mes IS NOT NULL")


def _feature_columns(frame: Callable[[int, int], WindowSpec]) -> dict[str, Column]:
    """Build the feature and label columns over ``frame(start, end)`` windows, which share one sort."""
    trailing_three = frame(-2, 0)
    next_period = frame(1, 1)
    next_margin = F.first("margen_usd").over(next_period)
    return {
        **{
            f"oil_bbl_lag{lag}": F.first("oil_bbl").over(frame(-lag, -lag))
            for lag in LAGS
        },
        "oil_bbl_ma3": F.avg("oil_bbl").over(trailing_three),
        "oil_bbl_ma6": F.avg("oil_bbl").over(frame(1 - HISTORY_ROWS, 0)),
        "oil_bbl_std3": F.stddev_samp("oil_bbl").over(trailing_three),
        "lifting_ma3": F.avg("lifting_cost_usd_bbl").over(trailing_three),
        "gor_ma3": F.avg("gor").over(trailing_three),
        "margen_next": next_margin,
        RISK_LABEL: (next_margin < 0).eqNullSafe(True).cast("int"),
        OIL_LABEL: F.first("oil_bbl").over(next_period),
    }


def read_features(
    spark: SparkSession, data_dir: str, whole_months: bool = False
) -> DataFrame:
    """Compute features and labels for the archived feeds, on top of :func:`read_kpis`."""
    return with_features(read_kpis(spark, data_dir, whole_months=whole_months))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete well-months used to train and test both models."""
    return select_training_rows(read_features(spark, data_dir))


def scorable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's rows that have no null features."""
    next_mes = F.lead("mes").over(Window.partitionBy("pozo_id").orderBy("mes"))
    features = read_features(spark, data_dir).withColumn("next_mes", next_mes)
    latest_per_well = features.filter("next_mes IS NULL").select(
        *WELL_MONTH_KEY, *FEATURE_NAMES
    )
    return select_scorable_rows(checkpoint(latest_per_well))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to the regression model's 80/20 train/test split."""
    return random_split(
        training_rows(spark, data_dir).select(*WELL_MONTH_KEY), WELL_MONTH_KEY
    )


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's 80/20 train/test split, stratified by the risk label."""
    rows = training_rows(spark, data_dir).select(*WELL_MONTH_KEY, RISK_LABEL)
    return stratified_split(rows, WELL_MONTH_KEY, RISK_LABEL)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk label's class distribution and the weights that balance it."""
    return class_weights(training_rows(spark, data_dir), RISK_LABEL)


def scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which wells can be scored in the latest month, and why the others cannot."""
    return explain_coverage(read_features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's monthly drift from the training data."""
    return measure_drift(read_features(spark, data_dir))


def calendar_aligned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features and labels, treating a missing month as a gap."""
    return calendar_features(read_kpis(spark, data_dir))
