"""Fit the class-balanced, L2-penalised logistic prepayment model.

The objective is half the sum of squared coefficients, excluding the intercept, plus ``c`` times the
class-weighted log loss, with features standardised on the training rows. Balancing biases scores
toward 0.5, far above real monthly rates; `scenarios.prior_corrected_speeds` corrects for this.
"""

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import functions as F

from paydown.models import newton
from paydown.models.encoding import Design, Scaling
from paydown.models.periods import Period
from paydown.models.scoring import INTERCEPT, LogisticModel, Term

_EPOCH = dt.date(1970, 1, 1)


class TrainingSpec(NamedTuple):
    """A model's training period and inverse regularisation strength."""

    period: Period
    c: float = 1.0


class FitResult(NamedTuple):
    """A fitted model, and its objective divided by ``c`` and by the number of training rows."""

    model: LogisticModel
    objective_per_row: float


def fit_logistic(design: Design, train: Period, c: float = 1.0) -> LogisticModel:
    """Fit a single model on the given training period."""
    return fit_many(design, [TrainingSpec(train, c)])[0].model


def fit_many(design: Design, specs: Sequence[TrainingSpec]) -> list[FitResult]:
    """Fit multiple models on one panel, sharing each pass over the data."""
    for spec in specs:
        spec.period.require_both_labels()
    scalings = design.scalings([spec.period for spec in specs])
    problems = [
        newton.Problem(
            (period.months[0].start - _EPOCH).days,
            (period.months[-1].start - _EPOCH).days,
            scaling.mean,
            scaling.std,
            *period.class_weights,
            penalty=1 / c,
            first_guess=_initial_coefficients(design, period, c, scaling),
        )
        for (period, c), scaling in zip(specs, scalings, strict=True)
    ]
    epoch_day = F.unix_date("act_period_dt")
    solutions = newton.minimise(design.panel, design.encoding, epoch_day, problems)
    return [
        FitResult(
            _build_model(design, scaling, solution.coefficients),
            solution.objective / spec.period.n_rows,
        )
        for spec, scaling, solution in zip(specs, scalings, solutions, strict=True)
    ]


def _initial_coefficients(
    design: Design, train: Period, c: float, scaling: Scaling
) -> np.ndarray:
    """Initialise each dummy's coefficient from the smoothed log odds of its level.

    A rare level with no prepayments converges to a logit near -10, which Newton's method would
    approach by only one unit per pass. The smoothing approximates the L2 shrinkage at that point.
    """
    negatives, positives = scaling.dummy_counts
    dummy_slice = slice(len(design.encoding.numeric), None)
    weights = train.class_weights
    frequency = scaling.mean[dummy_slice]
    std = scaling.std[dummy_slice]
    prior = 8 * std**2 / c
    odds = (weights.positive * positives + prior) / (
        weights.negative * negatives + prior
    )
    log_odds = np.log(odds)
    return np.r_[log_odds @ frequency, np.zeros(dummy_slice.start), log_odds * std]


def _build_model(
    design: Design, scaling: Scaling, coefficients: np.ndarray
) -> LogisticModel:
    names = [INTERCEPT, *design.encoding.names]
    means = [0.0, *scaling.mean.tolist()]
    stds = [1.0, *scaling.std.tolist()]
    return LogisticModel(tuple(map(Term, names, means, stds, coefficients.tolist())))
