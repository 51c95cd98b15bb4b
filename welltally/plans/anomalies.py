"""Detect likely errors that pass validation: mistyped volumes and malformed well IDs."""

from __future__ import annotations

from unicodedata import normalize

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welltally.plans.silver import read_silver_rows, read_valid_lines
from welltally.sources.feeds import COSTS, OIL, PRODUCTION
from welltally.sources.scratch import checkpoint

# Half the 10x error of a misplaced decimal point, and well above normal daily variation.
SPIKE_FACTOR = 5
# Full-width Unicode equivalents of the printable ASCII characters.
FULL_WIDTH_CHARS = "".join(map(chr, range(0xFF01, 0xFF5F)))


def find_spikes(production: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Return silver rows whose oil is at least ``factor`` times the well's monthly median.

    The median is computed over producing days only.
    """
    month_window = Window.partitionBy("pozo_id", F.trunc("fecha", "month"))
    return (
        production.filter("fecha IS NOT NULL AND aceite_bbl > 0")
        .withColumn("usual_bbl", F.median("aceite_bbl").over(month_window))
        .filter(f"aceite_bbl >= {factor} * usual_bbl")
        .selectExpr(
            "pozo_id",
            "fecha",
            "aceite_bbl",
            "usual_bbl",
            "aceite_bbl - usual_bbl AS excess_bbl",
        )
    )


def find_id_variants(readings: DataFrame, costs: DataFrame) -> DataFrame:
    """Find well IDs with whitespace, lowercase or full-width characters and suggest a correction.

    IDs are matched exactly everywhere else, so each variant is treated as a separate well.
    ``n_lines`` is the row count of the variant and ``suggested_lines`` that of the normalized ID.
    """
    well_ids = readings.select("pozo_id").union(costs.select("pozo_id"))
    id_counts = checkpoint(
        well_ids.groupBy("pozo_id").agg(F.count("*").alias("n_lines"))
    )
    return (
        id_counts.withColumn("suggested_id", _normalize_well_id("pozo_id"))
        .filter("suggested_id NOT IN (pozo_id, '')")
        .join(id_counts.toDF("suggested_id", "known"), "suggested_id", "left")
        .selectExpr(
            "pozo_id",
            "suggested_id",
            "n_lines",
            "coalesce(known, 0) AS suggested_lines",
        )
    )


def _normalize_well_id(id_col: str) -> Column:
    half_width_id = F.translate(
        id_col, FULL_WIDTH_CHARS, normalize("NFKC", FULL_WIDTH_CHARS)
    )
    return F.upper(F.regexp_replace(half_width_id, r"[\s\p{Z}]", ""))


def production_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier daily oil volumes that inflate the monthly KPIs."""
    return find_spikes(read_silver_rows(spark, data_dir, OIL))


def well_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed IDs that split one well's production and costs across several keys."""
    readings, costs = (
        read_valid_lines(spark, data_dir, feed) for feed in (PRODUCTION, COSTS)
    )
    return find_id_variants(readings, costs)
