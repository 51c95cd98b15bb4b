"""Tests for full-size models trained on the archive and evaluated on held-out rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from tests.support import run_sql
from welltally.models.importance import oil_feature_importance
from welltally.plans.features import FEATURE_NAMES

KEY_COLUMNS = ["pozo_id", "mes"]


def of(*queries):
    """Parametrize a test's ``result`` fixture with each of the given queries."""
    return pytest.mark.parametrize("result", queries, indirect=True)


@pytest.fixture(scope="module")
def under_way(request, spark, archive):
    """Run the selected queries concurrently, since a small forest uses only a few cores."""

    def run_query(query) -> pd.DataFrame:
        return pd.DataFrame(query(spark, archive).toArrow().to_pylist())

    tests = (test for test in request.session.items if test.module is request.module)
    selected_queries = dict.fromkeys(test.callspec.params["result"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, under_way) -> pd.DataFrame:
    return under_way[request.param].result()


@pytest.fixture(scope="module")
def training(archive) -> pd.DataFrame:
    columns, rows = run_sql(archive, "training_rows")
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(scope="module")
def scorable(archive) -> pd.DataFrame:
    columns, rows = run_sql(archive, "scorable_rows")
    return pd.DataFrame(rows, columns=columns)


def beside(result_df: pd.DataFrame, reference_df: pd.DataFrame) -> pd.DataFrame:
    """Join two DataFrames one-to-one, asserting that their keys and shared columns match."""
    joined_df = result_df.merge(
        reference_df, on=KEY_COLUMNS, suffixes=("", "_given"), validate="one_to_one"
    )
    assert len(joined_df) == len(result_df) == len(reference_df)
    for column in (
        set(result_df.columns)
        .intersection(reference_df.columns)
        .difference(KEY_COLUMNS)
    ):
        assert np.allclose(joined_df[column], joined_df[f"{column}_given"])
    return joined_df


def rmse(predicted, actual) -> float:
    return np.sqrt(((predicted - actual) ** 2).mean())


def rank_correlation(left: pd.Series, right: pd.Series) -> float:
    return left.rank().corr(right.rank())


@of(oil_feature_importance)
def test_recent_oil_production_has_highest_feature_importance(result):
    ranked_df = result.sort_values("importance_rank")
    assert sorted(ranked_df.feature) == sorted(FEATURE_NAMES)
    assert list(ranked_df.importance_rank) == list(range(1, 9))
    assert np.allclose(
        ranked_df.importance, ranked_df.shuffled_rmse - ranked_df.base_rmse
    )
    assert (
        ranked_df.importance.is_monotonic_decreasing and ranked_df.importance.max() > 0
    )
    assert ranked_df.feature.iloc[0].startswith(("oil_bbl_lag", "oil_bbl_ma"))
