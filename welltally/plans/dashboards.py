"""Series, tables and views for the KPI dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.plans.gold import read_economics, read_kpis, read_monthly_oil
from welltally.sources.scratch import checkpoint

LAST_MONTHS_VIEW = "v_oil_last3"
CARDS_VIEW = "v_oil_kpi_cards"

# Views are unsorted so that consumers only pay for a sort when they need one.
VIEW_QUERIES = {
    LAST_MONTHS_VIEW: """
        WITH newest_first AS (
            SELECT *, row_number() OVER (PARTITION BY pozo_id ORDER BY mes DESC NULLS LAST) AS rn
            FROM {kpis}
        )
        SELECT pozo_id, mes, oil_bbl, margen_usd, lifting_cost_usd_bbl, gor, rentabilidad_pct, rn
        FROM newest_first
        WHERE rn <= 3
    """,
    CARDS_VIEW: """
        SELECT mes, sum(oil_bbl) AS total_oil_bbl, sum(opex_usd) AS total_opex,
               sum(margen_usd) AS total_margen
        FROM {kpis}
        GROUP BY mes
    """,
}

# The rank is stored with the scores: ranking in the view would sort all wells in one task.
OUTLOOK_VIEW = "v_well_outlook"
OUTLOOK_QUERY = """
    SELECT pozo_id, mes, experiment, oil_bbl, lifting_cost_usd_bbl, margen_usd,
           y_hat_oil_bbl_next, probability, at_risk, risk_rank
    FROM {predictions}
    JOIN {risk} USING (pozo_id, mes, experiment)
    LEFT JOIN {kpis} USING (pozo_id, mes)
"""


def production_series(kpis: DataFrame) -> DataFrame:
    """Return monthly oil production, ordered by well and month."""
    return kpis.select("pozo_id", "mes", "oil_bbl").orderBy("pozo_id", "mes")


def mean_lifting_cost(kpis: DataFrame) -> DataFrame:
    """Return the mean lifting cost across wells per month, not weighted by production."""
    return kpis.groupBy("mes").agg(
        F.avg("lifting_cost_usd_bbl").alias("avg_lifting_cost")
    )


def lifting_cost_series(kpis: DataFrame) -> DataFrame:
    """Return :func:`mean_lifting_cost` ordered by month."""
    return mean_lifting_cost(kpis).orderBy("mes")


def margin_series(kpis: DataFrame) -> DataFrame:
    """Return monthly margins, ordered by month and well."""
    return kpis.select("mes", "pozo_id", "margen_usd").orderBy("mes", "pozo_id")


def margin_history(kpis: DataFrame) -> DataFrame:
    """Return the :func:`margin_series` data ordered by well and month, for a heat map."""
    return kpis.select("pozo_id", "mes", "margen_usd").orderBy("pozo_id", "mes")


def margin_ranking(kpis: DataFrame) -> DataFrame:
    """Rank all wells by cumulative margin, highest first."""
    totals = kpis.groupBy("pozo_id").agg(F.sum("margen_usd").alias("margen_acum"))
    return totals.orderBy(F.desc_nulls_last("margen_acum"), "pozo_id")


def health_panel(kpis: DataFrame) -> DataFrame:
    """Return gas-oil ratio and profitability with the underlying oil, opex and price."""
    metric_cols = ("gor", "rentabilidad_pct", "oil_bbl", "opex_usd", "precio_usd_bbl")
    return kpis.select("pozo_id", "mes", *metric_cols).orderBy("pozo_id", "mes")


def widget_series(kpis: DataFrame) -> DataFrame:
    """Return the data for all three charts in long format, scanning ``kpis`` only once."""
    metric_cols = ("oil_bbl", "margen_usd", "lifting_cost_usd_bbl")
    metrics_df = checkpoint(kpis.select("pozo_id", "mes", *metric_cols))
    per_well_df = metrics_df.unpivot(
        ["pozo_id", "mes"],
        [F.col("oil_bbl").alias("production"), F.col("margen_usd").alias("margin")],
        "widget",
        "amount",
    )
    overall_df = mean_lifting_cost(metrics_df).selectExpr(
        "'lifting_cost' AS widget",
        "string(NULL) AS pozo_id",
        "mes",
        "avg_lifting_cost AS amount",
    )
    return overall_df.unionByName(per_well_df)


def production_by_well_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the production chart."""
    return production_series(read_monthly_oil(spark, data_dir))


def avg_lifting_cost_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the lifting cost chart."""
    return lifting_cost_series(read_economics(spark, data_dir))


def margin_by_well_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the margin chart."""
    return margin_series(read_economics(spark, data_dir))


def well_margin_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wells ranked by cumulative margin."""
    return margin_ranking(read_economics(spark, data_dir))


def well_health_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the well health table."""
    return health_panel(read_kpis(spark, data_dir))


def dashboard_widget_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production, margin and lifting cost chart data in one DataFrame."""
    return widget_series(read_economics(spark, data_dir))
