"""Tests for row-level formulas at boundary values and bin edges."""

import math

import pytest

from paydown.functions import features, signals, speeds
from tests.building import evaluate_column_function, month

FORMULA_CASES = {
    features.refi_incentive: {
        (1, 8): -5,
        (7, 6): 1,
        (20, 3): 5,
        (None, 3): None,
        (3, None): None,
    },
    features.refi_incentive_sigmoid: {0.5: 0.5, 1: 0.731059, None: None},
    features.rate_ratio: {
        (6, 4): 1.5,
        (1, 4): 0.5,
        (9, 4): 2,
        (6, 0): 2,
        (-6, 0): 0.5,
        (0, 0): None,
        (None, 0): None,
    },
    features.rate_ratio_bin: {0.5: 1, 0.8: 1, 1: 3, 1.01: 4, 2: 5, None: None},
    features.in_money: {0.5: 0, 0.625: 1, None: 0},
    features.burnout_months: {0: 0, 120: 120, 5000: 120},
    features.burnout_factor: {0: 1, 12: 0.5},
    features.seasoning_ramp: {0: 0, 15: 0.5, 31: 1, None: None},
    features.current_ltv: {
        (150_000, 200_000, 80): 60,
        (900, 100, 80): 200,
        (-100, 100, 80): -80,
        (1, 0, 80): 200,
        (0, 0, 80): None,
        (-1, 0, 80): None,
    },
    features.log_orig_upb: {0: 0, math.e - 1: 1, -1: None, -2: None},
    features.ltv_bin: {0: None, 60: 1, 80: 3, 80.5: 4, 200: 6, 201: None},
    speeds.coupon_bucket: {6.125: 6, 6.25: 6, 6.375: 6.5, 6.75: 7, None: None},
    speeds.smm_to_cpr: {0: 0, 0.01: 11.361513, 0.5: 99.975586, 1: 100},
    speeds.pool_event: {0: 0, 1e-9: 1},
    signals.position: {-2.1: 1, -2: 0, 2: 0, 2.1: -1, None: 0},
}


@pytest.mark.parametrize("formula", FORMULA_CASES, ids=lambda formula: formula.__name__)
def test_formula(spark, formula):
    inputs = list(FORMULA_CASES[formula])
    n_args = len(inputs[0]) if isinstance(inputs[0], tuple) else 1
    actual = evaluate_column_function(
        spark, formula, inputs, ", ".join(["double"] * n_args)
    )
    assert actual == pytest.approx(list(FORMULA_CASES[formula].values()), abs=1e-6)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("season_sin", [1, 0, None]),
        ("season_cos", [0, -1, None]),
        ("is_summer", [0, 1, 0]),
    ],
)
def test_seasonality_features_return_exact_zeros_and_handle_null_dates(
    spark, name, expected
):
    dates = [month(2023, 3), month(2023, 6), None]
    assert (
        evaluate_column_function(
            spark, lambda date: features.seasonality_features(date)[name], dates, "date"
        )
        == expected
    )
