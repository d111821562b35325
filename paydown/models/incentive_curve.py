"""Fit the refinancing S-curve to the data instead of using the panel's fixed slope and midpoint.

The curve is ``low_rate + (high_rate - low_rate) / (1 + exp(-slope * (incentive - midpoint)))``.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydown.functions.aggregates import count_positive, count_rows
from paydown.functions.features import MAX_INCENTIVE, refi_incentive_sigmoid
from paydown.functions.numeric import to_fixed_point
from paydown.models.periods import Period

MIN_SLOPE, MAX_SLOPE = 0.1, 10.0

_INCENTIVE_DECIMALS = 3
_FIRST_GRID, _ZOOMED_GRID, _ZOOMS = 41, 7, 10


class Curve(NamedTuple):
    """The four parameters of the S-curve."""

    low_rate: float | None = None
    high_rate: float | None = None
    slope: float | None = None
    midpoint: float | None = None


def fit_incentive_curve(panel: DataFrame) -> DataFrame:
    """Fit the least-squares curve to a materialized panel's training rows and report its R-squared.

    Spark aggregates prepayment rates into 0.1 basis point bins, at most 10,001 given the incentive
    bounds. The grid search runs on the bins, and the result is evaluated on the original rows.
    """
    train, _ = Period.of(panel).split()
    train_df = panel.filter(train.holds_row())
    incentive = F.col("refi_incentive")
    curve, r_squared = Curve(), F.lit(None)
    if train.has_both_labels:
        bins = train_df.groupBy(
            to_fixed_point(incentive, _INCENTIVE_DECIMALS).alias("cell")
        )
        bins = (
            bins.agg(F.avg(incentive), F.avg("y_next"), count_rows())
            .toArrow()
            .sort_by("cell")
        )
        curve = _grid_search(*(column.to_numpy() for column in bins.columns[1:]))
        sigmoid = refi_incentive_sigmoid(incentive, curve.slope, curve.midpoint)
        residual = F.col("y_next") - (
            curve.low_rate + (curve.high_rate - curve.low_rate) * sigmoid
        )
        r_squared = 1 - F.avg(residual * residual) / F.var_pop("y_next")
    return train_df.agg(
        count_rows().alias("n_rows"),
        count_positive().alias("n_positive"),
        *(
            F.lit(value).cast("double").alias(name)
            for name, value in curve._asdict().items()
        ),
        r_squared.cast("double").alias("explained"),
    )


def _grid_search(incentive: np.ndarray, rate: np.ndarray, n_rows: np.ndarray) -> Curve:
    """Run a coarse-to-fine grid search on slope and midpoint, solving for each point's rates."""
    lower_bounds = np.array([np.log(MIN_SLOPE), -MAX_INCENTIVE])
    upper_bounds = np.array([np.log(MAX_SLOPE), MAX_INCENTIVE])
    centre = (lower_bounds + upper_bounds) / 2
    radius = (upper_bounds - lower_bounds) / 2
    n_points = _FIRST_GRID
    for _ in range(_ZOOMS):
        axes = np.linspace(centre - radius, centre + radius, n_points).clip(
            lower_bounds, upper_bounds
        )
        log_slopes, midpoints = (axis.ravel() for axis in np.meshgrid(*axes.T))
        slopes = np.exp(log_slopes).clip(MIN_SLOPE, MAX_SLOPE)
        sigmoid = 1 / (1 + np.exp(-slopes[:, None] * (incentive - midpoints[:, None])))
        errors, low_rates, high_rates = _solve_rates(
            sigmoid, rate, n_rows / n_rows.sum()
        )
        best = errors.argmin()
        centre = np.array([log_slopes[best], midpoints[best]])
        radius = 3 * radius / (n_points - 1)
        n_points = _ZOOMED_GRID
    return Curve(
        *(float(values[best]) for values in (low_rates, high_rates, slopes, midpoints))
    )


def _solve_rates(
    sigmoid: np.ndarray, rate: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the minimum squared error (up to a constant) and both rates per row of `sigmoid`.

    The error is quadratic in the rates, so its minimum over the unit square is either the
    unconstrained minimum or lies on one of the four edges.
    """
    complement = 1 - sigmoid
    # Weighted inner products of the complement (c), the sigmoid (s) and the observed rate (y).
    cc = (complement * complement) @ weight
    cs = (complement * sigmoid) @ weight
    ss = (sigmoid * sigmoid) @ weight
    cy = complement @ (weight * rate)
    sy = sigmoid @ (weight * rate)
    with np.errstate(divide="ignore", invalid="ignore"):
        determinant = cc * ss - cs**2
        candidates = [
            ((cy * ss - sy * cs) / determinant, (sy * cc - cy * cs) / determinant)
        ]
        for bound in (np.zeros_like(cc), np.ones_like(cc)):
            candidates += [
                (bound, (sy - bound * cs) / ss),
                ((cy - bound * cs) / cc, bound),
            ]
    low, high = np.nan_to_num(candidates).clip(0, 1).transpose(1, 0, 2)
    errors = (
        low**2 * cc + 2 * low * high * cs + high**2 * ss - 2 * (low * cy + high * sy)
    )
    best = errors.argmin(axis=0), np.arange(len(sigmoid))
    return errors[best], low[best], high[best]
