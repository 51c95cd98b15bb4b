"""Registry of named reports that run on the tables written by the jobs.

Queries that take ``(spark, data_dir)`` clean the raw feeds on every run. Reports start from silver
or gold, so most of them read a thirtieth of the rows and need no deduplication.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from welltally.jobs.corrections import read_corrected_production
from welltally.models.run_log import get_latest_entries
from welltally.plans import (
    anomalies,
    audits,
    dashboards,
    decline,
    economics,
    estimates,
    features,
    forecasts,
    segments,
)
from welltally.plans.silver import parse_valid_lines
from welltally.sources.feeds import COSTS, PRICES, PRODUCTION
from welltally.sources.lakehouse import Lakehouse, Table
from welltally.streaming.status import add_well_status
from welltally.tables import (
    BRONZE,
    FEATURES,
    KPI_SNAPSHOT,
    PREDICTION_HISTORY,
    PREDICTIONS,
    QUALITY_LOG,
    RISK,
    RUN_LOG,
    SILVER,
    LATEST_READINGS,
)

Analysis = Callable[..., DataFrame]
Report = Callable[[Lakehouse], DataFrame]

READINGS = SILVER[PRODUCTION]
SPENDING = SILVER[COSTS]
QUOTES = SILVER[PRICES]


def _make_table_report(analysis: Analysis, *tables: Table) -> Report:
    return lambda lake: analysis(
        *(_read_without_extra_columns(lake, table) for table in tables)
    )


def _read_without_extra_columns(lake: Lakehouse, table: Table) -> DataFrame:
    """Read ``table`` without columns added by schema drift, which could clash in an analysis."""
    columns_by_table = {SILVER[feed]: feed.columns for feed in SILVER}
    return lake.read(table).select(*columns_by_table.get(table, "*"))


def _make_bronze_report(analysis: Analysis) -> Report:
    return lambda lake: analysis(
        parse_valid_lines(lake.read(BRONZE[PRODUCTION]), PRODUCTION)
    )


def _query_view(name: str, kpis: DataFrame) -> DataFrame:
    return kpis.sparkSession.sql(dashboards.VIEW_QUERIES[name], kpis=kpis)


def _economic_limit(
    readings: DataFrame, costs: DataFrame, prices: DataFrame
) -> DataFrame:
    return decline.project_to_limit(decline.fit_decline(readings), costs, prices)


def _wells_at_risk(risk: DataFrame, kpis: DataFrame) -> DataFrame:
    scores = risk.selectExpr("pozo_id", "mes", "probability AS risk_score")
    return forecasts.get_flagged_wells(scores, kpis)


REPORTS: dict[str, Report] = {
    # KPI dashboard
    "production": _make_table_report(dashboards.production_series, KPI_SNAPSHOT),
    "lifting-cost": _make_table_report(dashboards.lifting_cost_series, KPI_SNAPSHOT),
    "margin": _make_table_report(dashboards.margin_series, KPI_SNAPSHOT),
    "margin-history": _make_table_report(dashboards.margin_history, KPI_SNAPSHOT),
    "margin-ranking": _make_table_report(dashboards.margin_ranking, KPI_SNAPSHOT),
    "health": _make_table_report(dashboards.health_panel, KPI_SNAPSHOT),
    "charts": _make_table_report(dashboards.widget_series, KPI_SNAPSHOT),
    "last-months": _make_table_report(
        partial(_query_view, dashboards.LAST_MONTHS_VIEW), KPI_SNAPSHOT
    ),
    "cards": _make_table_report(
        partial(_query_view, dashboards.CARDS_VIEW), KPI_SNAPSHOT
    ),
    "quantiles": _make_table_report(estimates.estimate_quantiles, KPI_SNAPSHOT),
    # Economics
    "margin-bridge": _make_table_report(economics.explain_margin_changes, KPI_SNAPSHOT),
    "loss-streaks": _make_table_report(economics.find_loss_streaks, KPI_SNAPSHOT),
    "payback": _make_table_report(economics.find_payback, KPI_SNAPSHOT),
    "rate-of-return": _make_table_report(economics.solve_rate_of_return, KPI_SNAPSHOT),
    "price-scenarios": _make_table_report(
        economics.simulate_price_scenarios, KPI_SNAPSHOT
    ),
    "floored-revenue": _make_table_report(economics.floored_revenue, READINGS, QUOTES),
    "economic-limit": _make_table_report(_economic_limit, READINGS, SPENDING, QUOTES),
    # Wells
    "decline": _make_table_report(decline.fit_decline, READINGS),
    "robust-decline": _make_table_report(decline.fit_robust_decline, READINGS),
    "water-cut": _make_table_report(decline.fit_water_cut, READINGS),
    "segments": _make_table_report(segments.segment_wells, KPI_SNAPSHOT),
    "well-status": _make_table_report(add_well_status, LATEST_READINGS),
    "corrected-production": read_corrected_production,
    # Models
    "runs": _make_table_report(
        lambda log: get_latest_entries(log).orderBy("start_time"), RUN_LOG
    ),
    "forecast": _make_table_report(
        forecasts.join_same_month_actuals, PREDICTIONS, KPI_SNAPSHOT
    ),
    "forecast-accuracy": _make_table_report(
        forecasts.join_target_month_actuals, PREDICTION_HISTORY, KPI_SNAPSHOT
    ),
    "wells-at-risk": _make_table_report(_wells_at_risk, RISK, KPI_SNAPSHOT),
    "outlook": lambda lake: lake.read_view(dashboards.OUTLOOK_VIEW),
    "coverage": _make_table_report(features.explain_coverage, FEATURES),
    "drift": _make_table_report(features.measure_drift, FEATURES),
    "calendar-features": _make_table_report(features.calendar_features, KPI_SNAPSHOT),
    # Data quality
    "quality": _make_table_report(
        lambda log: log.drop("entry").orderBy("logged_at"), QUALITY_LOG
    ),
    "gaps": _make_table_report(audits.find_gaps, READINGS),
    "grid": _make_table_report(audits.coverage_grid, READINGS, SPENDING, QUOTES),
    "restatements": _make_table_report(audits.find_restatements, READINGS, QUOTES),
    "unmatched-costs": _make_table_report(
        audits.find_unmatched_costs, SPENDING, READINGS
    ),
    "spikes": _make_table_report(anomalies.find_spikes, READINGS),
    "id-variants": _make_table_report(anomalies.find_id_variants, READINGS, SPENDING),
    "conflicts": _make_bronze_report(audits.find_conflicts),
    "reporting-wells": _make_bronze_report(estimates.estimate_reporting_counts),
    "heavy-senders": _make_bronze_report(estimates.find_heavy_hitters),
}
