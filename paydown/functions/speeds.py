"""Prepayment events, coupons and speeds.

SMM (single monthly mortality) is the monthly prepayment probability. CPR (conditional prepayment
rate) is its annualized equivalent, in percent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paydown.functions.numeric import flag

# The zero-balance code of a voluntary payoff, with and without its leading zero.
PREPAID_CODES = ("01", "1")


def prepay_event(
    code: Column, month: Column, exit_month: Column | None = None
) -> Column:
    """Return 1 if the row records a voluntary payoff in its reporting month, otherwise 0.

    Omit `exit_month` for layouts without an exit date; only the zero-balance code is then checked.
    """
    is_prepaid = code.isin(*PREPAID_CODES)
    return flag(
        is_prepaid if exit_month is None else is_prepaid & (exit_month == month)
    )


def coupon_bucket(note_rate: Column, step: float = 0.5) -> Column:
    """Round to a multiple of `step`, with ties to even: by default, 6.25 -> 6 and 6.75 -> 7."""
    # Adding 0.0 normalizes the negative zero produced by a slightly negative rate.
    return F.rint(note_rate / step) * step + 0.0


def smm_to_cpr(smm: Column) -> Column:
    """Convert a monthly prepayment probability (SMM) to an annualized rate (CPR), in percent."""
    return 100.0 * (1.0 - F.pow(1.0 - smm, 12.0))


def cpr_error(cpr_model: Column, cpr_actual: Column) -> Column:
    """Return model CPR minus actual CPR."""
    return cpr_model - cpr_actual


def pool_event(smm_actual: Column) -> Column:
    """Return 1 if the pool had any prepayment, otherwise 0."""
    return flag(smm_actual > 0)
