"""The model panel: labelled loan-months with the features that predict prepayment.

All features except age and burnout are row-level. They are computed in four steps, so that a
scenario can change an input and recompute only the steps that depend on it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydown.functions import features
from paydown.functions.months import month_key
from paydown.operators.histories import LoanHistories
from paydown.operators.labels import build_labelled_histories
from paydown.operators.rates import RateCalendar, fill_in_table_order
from paydown.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, get_existing_columns

PANEL_KEYS = ("row_id", "loan_id", "act_period_dt", "year_month", "orig_rate", "y_next")

# Other features can be null only when one of these is null.
_NULLABLE_FEATURES = (
    "rate_ratio",
    "age_m",
    "current_ltv",
    "log_orig_upb",
    "fico",
    "dti",
    "ltv_bin",
)

RateFillStrategy = Callable[[LoanHistories, RateCalendar], LoanHistories]


def model_panel(
    staged: DataFrame,
    market_rates: DataFrame,
    fill_strategy: RateFillStrategy = fill_in_table_order,
) -> DataFrame:
    """Build the panel with the schema used for storage and model fitting."""
    return select_model_columns(build_panel_rows(staged, market_rates, fill_strategy))


def build_panel_rows(
    staged: DataFrame,
    market_rates: DataFrame,
    fill_strategy: RateFillStrategy = fill_in_table_order,
) -> DataFrame:
    """Build the panel rows, keeping all cleaned columns alongside the features."""
    return drop_incomplete(
        compute_features(
            build_histories_with_rates(staged, market_rates, fill_strategy)
        )
    )


def build_histories_with_rates(
    staged: DataFrame,
    market_rates: DataFrame,
    fill_strategy: RateFillStrategy = fill_in_table_order,
) -> LoanHistories:
    """Build labelled loan histories with a ``market_rate`` on each row."""
    return fill_strategy(
        build_labelled_histories(staged), RateCalendar.of(market_rates)
    )


def compute_features(histories: LoanHistories) -> DataFrame:
    """Compute features for all rows. Incomplete rows are kept and count toward burnout."""
    # Run half of the steps before the window. In one stage, all four plus a model's terms would
    # generate a method too large for the JVM to compile, which triples the run time.
    with_base_features = histories.transform(with_equity).transform(with_incentive)
    with_running_sums = with_base_features.scan_loans(
        running_sums={"months_in_money": F.col("in_money")}
    )
    return with_responses(with_calendar(with_running_sums.rows))


def with_equity(rows: DataFrame) -> DataFrame:
    """Add the loan size and loan-to-value features."""
    orig_upb, ltv = F.col("orig_upb"), F.col("ltv")
    return rows.withColumns(
        {
            "current_ltv": features.current_ltv(F.col("current_upb"), orig_upb, ltv),
            "log_orig_upb": features.log_orig_upb(orig_upb),
            "ltv_bin": features.ltv_bin(ltv),
        }
    )


def with_incentive(rows: DataFrame) -> DataFrame:
    """Add the refinance incentive features derived from the note rate and ``market_rate``."""
    note_rate = F.col("orig_rate")
    market_rate = F.col("market_rate")
    with_rate_features = rows.withColumns(
        {
            "refi_incentive": features.refi_incentive(note_rate, market_rate),
            "rate_ratio": features.rate_ratio(note_rate, market_rate),
        }
    )
    return with_rate_features.withColumn(
        "in_money", features.in_money(F.col("refi_incentive"))
    )


def with_calendar(rows: DataFrame) -> DataFrame:
    """Add the month key, the seasonality features and the seasoning ramp based on ``age_m``."""
    month = F.col("act_period_dt")
    return rows.withColumns(
        {
            "year_month": month_key(month),
            "seasoning_ramp": features.seasoning_ramp(F.col("age_m")),
            **features.seasonality_features(month),
        }
    )


def with_responses(rows: DataFrame) -> DataFrame:
    """Add nonlinear incentive, burnout and interaction features. Requires ``months_in_money``."""
    incentive = F.col("refi_incentive")
    burnout = features.burnout_months(F.col("months_in_money"))
    return rows.withColumns(
        {
            "refi_incentive_sigmoid": features.refi_incentive_sigmoid(incentive),
            "rate_ratio_bin": features.rate_ratio_bin(F.col("rate_ratio")),
            "burnout_months": burnout,
            "burnout_factor": features.burnout_factor(burnout),
            **features.interaction_features(
                incentive, *map(F.col, ("fico", "age_m", "log_orig_upb"))
            ),
        }
    )


def has_complete_features() -> Column:
    """Return whether all numeric features are non-null. Categorical features may be null."""
    return F.expr(" and ".join(f"{name} is not null" for name in _NULLABLE_FEATURES))


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows with a null in any numeric feature."""
    return rows.filter(has_complete_features())


def select_model_columns(rows: DataFrame) -> DataFrame:
    """Select the keys, the label, the numeric features and any categorical features present."""
    return rows.select(
        *PANEL_KEYS,
        *NUMERIC_FEATURES,
        *get_existing_columns(rows, CATEGORICAL_FEATURES),
    )
