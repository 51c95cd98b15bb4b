"""Cluster rows across files to enable data skipping on either of two columns."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ERROR = 0.001


def tile(rows: DataFrame, entity_col: str, time_col: str, num_files: int) -> DataFrame:
    """Range-partition ``rows`` into ``num_files`` sorted tiles by entity and time.

    Time is split into about sqrt(num_files) bands of equal row count, and each band into entity
    ranges (sort-tile-recursive packing). Any one entity or timestamp then falls within the min/max
    range of about sqrt(num_files) files. A plain sort would only benefit its leading column.
    """
    num_bands = isqrt(num_files)
    epoch_df = rows.withColumn("_time", F.unix_seconds(time_col))
    probabilities = [band / num_bands for band in range(1, num_bands)]
    boundaries = (
        epoch_df.approxQuantile("_time", probabilities, QUANTILE_ERROR)
        if probabilities
        else []
    )
    lower_boundaries = F.filter(
        F.lit(boundaries).cast("array<double>"), lambda x: x < F.col("_time")
    )
    return (
        epoch_df.withColumn("_band", F.size(lower_boundaries))
        .repartitionByRange(num_files, "_band", entity_col, time_col)
        .select(rows.columns)
        .sortWithinPartitions(entity_col, time_col)
    )
