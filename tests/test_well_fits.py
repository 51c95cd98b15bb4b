"""Tests that the iterative fits (Huber regression and k-means) satisfy their optimality conditions."""

from __future__ import annotations

from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import make_df, collect_rows
from welltally.functions.huber import fit_huber_line
from welltally.operators import kmeans
from welltally.plans.decline import HUBER_DELTA, robust_decline_fit
from welltally.plans.segments import CLUSTERING_FEATURES, segment_wells, well_segments

PROFILE_SCHEMA = (
    "pozo_id string, oil_bbl double, lifting_cost_usd_bbl double, gor double"
)


def fit_line_irls(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the Huber line's endpoint values using slow, textbook iteratively reweighted least squares."""
    weights = np.ones_like(y)
    for _ in range(1000):
        coefficients = np.polyfit(x - x.min(), y, 1, w=np.sqrt(weights))
        weights = HUBER_DELTA / np.maximum(
            abs(y - np.polyval(coefficients, x - x.min())), HUBER_DELTA
        )
    return np.polyval(coefficients, [0, np.ptp(x)])


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.dictionaries(st.integers(0, 700), st.floats(-5, 12), min_size=2, max_size=60))
def test_huber_loss_gradient_is_zero_at_fitted_line(points):
    x = np.array(list(points), float)
    y = np.array(list(points.values()))
    x_scaled = (x - x.min()) / np.ptp(x)
    start, end = fit_huber_line(x, y, HUBER_DELTA)
    clipped_residuals = np.clip(
        y - start - (end - start) * x_scaled, -HUBER_DELTA, HUBER_DELTA
    )
    assert [clipped_residuals.sum(), clipped_residuals @ x_scaled] == pytest.approx(
        [0, 0], abs=1e-6
    )


def test_segments_converge_and_are_numbered_by_mean_oil(spark, archive):
    wells = well_segments(spark, archive).toArrow().to_pandas()
    log_features = np.log(wells[list(CLUSTERING_FEATURES)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(wells.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert wells.pozo_id.is_unique and list(centroids.index) == [1, 2, 3, 4, 5]
    assert wells.groupby("segment").mean_oil_bbl.mean().is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) + 1 == wells.segment).mean() >= 0.99
    assert (
        squared_distances[wells.index, wells.segment - 1].sum()
        <= 0.65 * (points**2).to_numpy().sum()
    )


def test_each_distinct_profile_forms_own_segment_when_fewer_than_k(spark):
    monthly_rows = [
        *((f"twin{n}", 10.0, 5.0, 900.0) for n in range(20)),
        ("large", 100.0, 5.0, 900.0),
        ("large", 300.0, 5.0, 900.0),
        ("large", 7.0, None, 900.0),
        ("small", 1.0, 5.0, 900.0),
        ("idle", 0.0, None, None),
    ]
    segments = collect_rows(
        segment_wells(make_df(spark, PROFILE_SCHEMA, monthly_rows)),
        "mean_oil_bbl",
        "segment",
    )
    assert sorted(segments) == [(1.0, 1), *[(10.0, 2)] * 20, (200.0, 3)]


def test_clustering_recovers_from_poor_initialization_with_empty_cluster(spark):
    points = [([x],) for x in (0.0, 1.0, 2.0, 50.0, 51.0, 200.0)]
    with patch.object(kmeans.KMeans, "fit") as mock_fit:
        mock_fit.return_value.clusterCenters.return_value = np.array(
            [[0.0], [1.5], [-999.0]]
        )
        clustered_df = kmeans.with_clusters(
            make_df(spark, "point array<double>", points), "point", k=3
        )
    points_by_cluster = defaultdict(list)
    for (x,), cluster in sorted(collect_rows(clustered_df)):
        points_by_cluster[cluster].append(x)
    assert list(points_by_cluster.values()) == [[0, 1, 2], [50, 51], [200]]


@pytest.mark.parametrize("query", [robust_decline_fit, well_segments])
def test_empty_input_returns_no_rows(spark, empty_archive, query):
    assert collect_rows(query(spark, empty_archive)) == []
