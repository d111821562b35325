"""Feature expressions for the prepayment model. Rates and loan-to-value ratios are in percent."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from paydown.functions.constants import constant_array
from paydown.functions.numeric import clip, flag, bucketize, logistic

# Feature bounds and bin edges.
MAX_INCENTIVE = 5.0
MIN_RATE_RATIO, MAX_RATE_RATIO = 0.5, 2.0
MAX_BURNOUT_MONTHS = 120
MAX_CURRENT_LTV = 200.0
LTV_EDGES = (0.0, 60.0, 70.0, 80.0, 90.0, 100.0, 200.0)
RATE_RATIO_EDGES = (0.0, 0.8, 0.9, 1.0, 1.1, 2.0)

_MONTH_ANGLES = [2 * math.pi * month / 12 for month in range(1, 13)]


def refi_incentive(note_rate: Column, market_rate: Column) -> Column:
    """Return the note rate minus the market rate in percentage points, clipped to [-5, 5]."""
    return clip(note_rate - market_rate, -MAX_INCENTIVE, MAX_INCENTIVE)


def refi_incentive_sigmoid(
    incentive: Column, slope: float = 2.0, midpoint: float = 0.5
) -> Column:
    """Map the refinance incentive to a borrower response from 0 to 1 with a logistic S-curve."""
    return logistic(slope * (incentive - midpoint))


def rate_ratio(note_rate: Column, market_rate: Column) -> Column:
    """Return note rate / market rate, clipped to [0.5, 2]; x/0 gives a bound and 0/0 gives null."""
    return (
        F.when(
            market_rate != 0,
            clip(note_rate / market_rate, MIN_RATE_RATIO, MAX_RATE_RATIO),
        )
        .when((market_rate == 0) & (note_rate > 0), MAX_RATE_RATIO)
        .when((market_rate == 0) & (note_rate < 0), MIN_RATE_RATIO)
    )


def rate_ratio_bin(ratio: Column) -> Column:
    """Return the rate ratio bin, from 1 to 5."""
    return bucketize(ratio, RATE_RATIO_EDGES)


def in_money(incentive: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the refinance incentive exceeds `threshold`, or 0 if it does not or is null."""
    return flag(incentive > threshold)


def burnout_months(months_in_money: Column, cap: int = MAX_BURNOUT_MONTHS) -> Column:
    """Return the cumulative number of in-the-money months, capped at `cap`."""
    return F.least(months_in_money, F.lit(cap)).cast("int")


def burnout_factor(months: Column) -> Column:
    """Return the decay factor for refinance response: 1 initially, 0.5 after 12 burnout months."""
    return 1.0 / (1.0 + months / 12.0)


def seasoning_ramp(age: Column, months: int = 30) -> Column:
    """Return the seasoning factor, which rises linearly from 0 to 1 over the first `months`."""
    return clip(age / float(months), 0.0, 1.0)


def seasonality_features(date: Column) -> dict[str, Column]:
    """Return a sine/cosine encoding of the month and a flag for the summer moving season."""
    month = F.month(date)

    def lookup_by_month(values: list[float]) -> Column:
        cleaned_values = [value if abs(value) > 1e-12 else 0.0 for value in values]
        return F.element_at(constant_array(cleaned_values, "double"), month)

    return {
        "season_sin": lookup_by_month([math.sin(angle) for angle in _MONTH_ANGLES]),
        "season_cos": lookup_by_month([math.cos(angle) for angle in _MONTH_ANGLES]),
        "is_summer": flag(month.between(6, 8)),
    }


def current_ltv(current_upb: Column, orig_upb: Column, ltv: Column) -> Column:
    """Return the current balance as a percentage of the original property value, capped at 200.

    If the original balance is zero, return the cap for a positive current balance, otherwise null.
    """
    numerator = current_upb * ltv
    return F.when((orig_upb == 0) & (numerator > 0), MAX_CURRENT_LTV).otherwise(
        clip(F.try_divide(numerator, orig_upb), high=MAX_CURRENT_LTV)
    )


def log_orig_upb(orig_upb: Column) -> Column:
    """Return ln(1 + original balance), or null where the logarithm is undefined."""
    return F.log1p(orig_upb)


def ltv_bin(ltv: Column) -> Column:
    """Return the original loan-to-value bin, from 1 to 6, or null outside (0, 200]."""
    return bucketize(ltv, LTV_EDGES)


def interaction_features(
    incentive: Column, fico: Column, age: Column, log_upb: Column
) -> dict[str, Column]:
    """Return interaction terms of the incentive with credit score, loan age and log balance."""
    return {
        "fico_x_incentive": fico * incentive,
        "age_x_incentive": age * incentive,
        "upb_x_incentive": log_upb * incentive,
    }
