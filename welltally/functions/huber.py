"""Huber linear regression for a single well's data points.

The loss is convex and piecewise quadratic, so Newton's method with an exact line search converges
in finitely many steps (Madsen and Nielsen, "Finite algorithms for robust linear regression",
1990). Iteratively reweighted least squares can take thousands of iterations on a noisy well.
"""

from __future__ import annotations

import numpy as np

# Small curvature assigned to outliers, so the Hessian is invertible with fewer than two inliers.
OUTLIER_CURVATURE = 1e-9
GRADIENT_TOLERANCE = 1e-13


def fit_huber_line(x: np.ndarray, y: np.ndarray, delta: float) -> tuple[float, float]:
    """Fit a Huber line and return its values at the min and max ``x``, which must differ."""
    x_scaled = (x - x.min()) / (x.max() - x.min())
    design = np.column_stack([1 - x_scaled, x_scaled])
    endpoints = np.linalg.lstsq(design, y, rcond=None)[0]
    best_loss = np.inf
    while True:
        residuals = y - design @ endpoints
        clipped_residuals = np.clip(residuals, -delta, delta)
        neg_gradient = design.T @ clipped_residuals
        loss = clipped_residuals @ (residuals - clipped_residuals / 2)
        if not loss < best_loss or np.abs(
            neg_gradient
        ).max() <= GRADIENT_TOLERANCE * len(y):
            return float(endpoints[0]), float(endpoints[1])
        best_loss = loss
        curvature = np.where(clipped_residuals == residuals, 1.0, OUTLIER_CURVATURE)
        direction = np.linalg.solve(
            design.T @ (curvature[:, None] * design), neg_gradient
        )
        direction /= np.abs(direction).max()
        endpoints = endpoints + direction * _exact_line_search(
            residuals, design @ direction, delta
        )


def _exact_line_search(
    residuals: np.ndarray, fit_change: np.ndarray, delta: float
) -> float:
    """Return the step size that minimizes the loss, whose slope is linear between breakpoints."""

    def neg_slope(step: float) -> float:
        return fit_change @ np.clip(residuals - step * fit_change, -delta, delta)

    nonzero = fit_change != 0
    breakpoints = (residuals[nonzero] + np.array([[-delta], [delta]])) / fit_change[
        nonzero
    ]
    steps = np.concatenate([[0.0], np.sort(breakpoints[breakpoints > 0])])
    low, high = 0, len(steps) - 1
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if neg_slope(steps[middle]) > 0 else (low, middle)
    value_low = neg_slope(steps[low])
    value_high = neg_slope(steps[high])
    fraction = value_low / (value_low - value_high) if value_low > value_high else 0.0
    return steps[low] + fraction * (steps[high] - steps[low])
