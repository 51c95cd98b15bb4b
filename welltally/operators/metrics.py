"""Exact model evaluation metrics, computed for many runs at once. Class labels are 0 or 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltally.operators.running import with_running_sums

ALARM_THRESHOLD = 0.5


def rmse(prediction_col: str, label_col: str) -> Column:
    """Return an aggregate expression for the root mean squared error between two columns."""
    return F.expr(f"sqrt(avg(pow({prediction_col} - {label_col}, 2)))")


def is_flagged(score_col: str, threshold: float = ALARM_THRESHOLD) -> Column:
    """Return whether the risk score is at or above ``threshold``."""
    return F.col(score_col) >= threshold


def confusion_matrix(
    rows: DataFrame, score_col: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count true and false positives and negatives at the alarm threshold, and compute F1."""
    counts_df = (
        rows.withColumn("flagged", is_flagged(score_col))
        .groupBy(*by)
        .agg(
            F.expr(f"count_if(flagged AND {label_col} = 1) AS tp"),
            F.expr(f"count_if(flagged AND {label_col} = 0) AS fp"),
            F.expr(f"count_if(NOT flagged AND {label_col} = 1) AS fn"),
            F.expr(f"count_if(NOT flagged AND {label_col} = 0) AS tn"),
        )
    )
    return counts_df.withColumn(
        "f1", F.expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)")
    )


def roc_curve(
    rows: DataFrame, score_col: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the positives and negatives at each distinct score, at or above it, and in total."""
    counts_df = rows.groupBy(*by, F.col(score_col).alias("threshold")).agg(
        F.expr(f"count_if({label_col} = 1) AS positives"),
        F.expr(f"count_if({label_col} = 0) AS negatives"),
    )
    return with_running_sums(
        counts_df, ["positives", "negatives"], [F.desc("threshold")], by
    )


def area_under_roc(
    rows: DataFrame, score_col: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC, the probability that a positive outranks a negative, counting ties as half.

    The AUC is null unless both classes are present. Running sums avoid a pairwise join, since the
    negatives at each score are outranked by all positives with a higher score.
    """
    totals_df = (
        roc_curve(rows, score_col, label_col, by)
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.expr("sum(negatives * (positives_running - positives / 2)) AS wins"),
        )
    )
    auc = F.expr("try_divide(wins, double(n_positive) * n_negative)")
    return totals_df.withColumn("auc", auc).drop("wins")
