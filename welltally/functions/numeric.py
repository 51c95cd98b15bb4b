"""Floating-point helpers whose results must not depend on summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well above the relative error of summing a month of doubles, far below any significant digit.
FLOAT_TOLERANCE = 1e-14


def round_half_away(column: str, digits: int, magnitude: str | None = None) -> Column:
    """Round ``column`` to ``digits`` decimals, half away from zero, as exact decimals would.

    One in a hundred products of price and volume ends in exactly half a cent. As a double it falls
    slightly above or below the tie, depending on how the rows were partitioned. Adding an epsilon
    away from zero breaks these ties deterministically. For a difference, pass the size of its
    operands as ``magnitude``, since the floating-point error scales with them, not with the result.
    """
    epsilon = f"least(abs({magnitude or column}) * {FLOAT_TOLERANCE}, 1e-{digits + 3})"
    return F.expr(f"round({column} + signum({column}) * {epsilon}, {digits})")


def is_finite(column: str) -> Column:
    """Check that ``column`` is not null, NaN or infinite."""
    return F.expr(f"abs({column}) < double('inf')")
