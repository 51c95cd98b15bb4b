"""Tests for the physical plan properties that the queries rely on to scale."""

from __future__ import annotations

import re

import pytest

from welltally.plans import (
    anomalies,
    audits,
    cost_plan,
    decline,
    economics,
    features,
    forecasts,
)
from welltally.plans.gold import read_economics, read_kpis
from welltally.plans.runs import best_run
from welltally.plans.silver import read_silver_rows
from welltally.sources.feeds import PRODUCTION


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def find_well_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Arguments: hashpartitioning\(.*(pozo_id.*), \d+\)", plan)


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, archive, plan_of):
    plan = plan_of(read_silver_rows(spark, archive, PRODUCTION))
    assert plan.index("partial_min(") < plan.index("hashpartitioning(")


@pytest.mark.parametrize(
    "query",
    [
        read_kpis,
        features.training_rows,
        features.calendar_aligned_features,
        economics.capex_payback,
        economics.margin_bridge,
        economics.well_rate_of_return,
    ],
)
def test_both_feeds_share_one_shuffle_each_by_day_month_and_well(
    spark, archive, plan_of, query
):
    plan = plan_of(query(spark, archive))
    day_keys, month_keys, well_keys = find_well_shuffle_keys(plan)
    assert (day_keys, well_keys) == (
        "pozo_id, fecha",
        "pozo_id",
    ) and month_keys.startswith("pozo_id, ")
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (read_economics, "gas_m3|agua_bbl|capex_usd"),
        (decline.decline_curve_fit, "gas_m3|agua_bbl"),
        (audits.reporting_gaps, "aceite_bbl|source_file|landed_at"),
        (audits.source_file_lineage, "aceite_bbl|opex_usd"),
    ],
)
def test_unused_columns_are_pruned(spark, archive, plan_of, query, unread):
    read_schemas = re.findall("ReadSchema: .*", plan_of(query(spark, archive)))
    assert read_schemas and not re.search(unread, "".join(read_schemas))


def test_risk_dashboard_filters_each_feed_to_one_month_before_shuffle(
    spark, archive, plan_of
):
    plan = plan_of(forecasts.wells_at_risk(spark, archive))
    for feed in ("production_feed", "cost_feed"):
        pre_shuffle_plan = plan[plan.index(feed) :].partition("Exchange")[0]
        assert re.search(
            r"Condition : .*timestamp_seconds.*trunc.* = 2025-", pre_shuffle_plan
        )


def test_best_run_limits_recent_runs_with_partial_window_group_limit(
    spark, archive, plan_of
):
    assert "row_number(), 100, Partial" in plan_of(best_run(spark, archive))


@pytest.mark.parametrize(
    "query",
    [
        anomalies.production_spikes,
        audits.well_month_grid,
        cost_plan.cost_plan_variance,
        decline.economic_limit,
        economics.price_scenarios,
        features.feature_drift,
        forecasts.risk_auc_by_run,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, archive, plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", plan_of(query(spark, archive))
    )
