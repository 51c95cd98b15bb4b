"""Fit MLlib estimators on the model features and generate predictions."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, inf, sqrt

from py4j.java_gateway import JavaObject
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.operators.metrics import is_flagged
from welltally.plans.features import FEATURE_NAMES
from welltally.sources.scratch import checkpoint
from welltally.tables import WELL_MONTH_KEY

# More tasks add parallelism, but each sends histograms for every node of every tree. Merging one
# task's histograms costs about as much as binning this many rows; a square root balances the two.
MERGE_COST_IN_ROWS = 150
# Each row carries a sample count per tree, so cap the rows per task to stay within task memory.
MAX_ROWS_PER_TASK = 250_000
# Sample size for computing graded bin edges; MLlib also derives its own bin edges from a sample.
BIN_SAMPLE_ROWS = 50_000


class Model:
    """A fitted pipeline, saved as a standard ``PipelineModel``.

    The model stays in the JVM. PySpark's own wrapper creates a Python object for each tree, which
    adds several seconds to every fit and load of a forest.
    """

    def __init__(self, pipeline: JavaObject) -> None:
        self._pipeline = pipeline

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        df: DataFrame,
        n_rows: int,
        inputs: Sequence[str] = FEATURE_NAMES,
        graded_bins: int = 0,
    ) -> Model:
        """Fit ``estimator`` on the ``inputs`` columns of ``df``, which has ``n_rows`` rows.

        MLlib samples by row position, so the data is repartitioned and sorted by key. This makes
        training deterministic regardless of input order, cluster size or executor loss. MLlib
        makes several passes over the data, so it is checkpointed to avoid repeating the shuffle.

        Trees cannot split within a bin, and with equal-frequency bins the top one covers the wells
        that contribute most of the squared error. Set ``graded_bins`` to use that many quantile
        bins instead, with progressively fewer rows per bin towards the top.
        """
        n_partitions = ceil(
            max(sqrt(n_rows / MERGE_COST_IN_ROWS), n_rows / MAX_ROWS_PER_TASK)
        )
        train_df = checkpoint(
            df.repartition(n_partitions, *WELL_MONTH_KEY).sortWithinPartitions(
                *WELL_MONTH_KEY
            )
        )
        stages = (
            [_build_quantile_bucketizer(train_df, inputs, graded_bins)]
            if graded_bins
            else []
        )
        feature_cols = stages[0].getOutputCols() if stages else list(inputs)
        stages += [
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            estimator,
        ]
        java_model = Pipeline(stages=stages)._to_java().fit(train_df._jdf)
        # Copying drops the training summary, which references the session and is not serializable.
        return cls(java_model.copy(java_model.extractParamMap()))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load the model saved at ``path``."""
        return cls(getattr(spark._jvm, "org.apache.spark.ml.PipelineModel").load(path))

    def save(self, path: str) -> None:
        """Save the model to a new folder at ``path``."""
        self._pipeline.save(path)

    def transform(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with all of the pipeline's output columns added."""
        return DataFrame(self._pipeline.transform(df._jdf), df.sparkSession)


def _build_quantile_bucketizer(
    df: DataFrame, inputs: Sequence[str], n_bins: int
) -> Bucketizer:
    probabilities = [1 - (i / n_bins) ** 2 for i in range(1, n_bins)]
    sample_df = df.orderBy(F.xxhash64(*WELL_MONTH_KEY)).limit(BIN_SAMPLE_ROWS)
    bin_edges = sample_df.agg(
        *(F.percentile(name, probabilities) for name in inputs)
    ).first()
    return Bucketizer(
        splitsArray=[[-inf, *sorted(set(quantiles)), inf] for quantiles in bin_edges],
        inputCols=list(inputs),
        outputCols=[f"{name}_bin" for name in inputs],
    )


def predict_oil(
    model: Model, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add the model's oil forecast to ``df`` as ``output_col``."""
    return model.transform(df).select(
        *df.columns, F.col("prediction").alias(output_col)
    )


def predict_risk(model: Model, df: DataFrame, flag: str = "predicted") -> DataFrame:
    """Add the loss ``probability`` and a ``flag`` column that is 1 where it triggers an alert."""
    probability = vector_to_array("probability")[1].alias("probability")
    scored_df = model.transform(df).select(*df.columns, probability)
    return scored_df.withColumn(flag, is_flagged("probability").cast("int"))
