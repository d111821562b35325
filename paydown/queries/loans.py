"""Loan-month cleaning, labelling, features and sampling, from staged tape to model panel."""

from pyspark.sql import DataFrame, SparkSession

from paydown.operators import labels, sampling
from paydown.operators.cleaning import clean_loans
from paydown.operators.panel import (
    compute_features,
    build_histories_with_rates,
    with_calendar,
    with_equity,
)
from paydown.operators.rates import RateCalendar, attach_latest_rate
from paydown.queries.inputs import Inputs, create_scratch_results


def clean_loan_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return fixed-rate loan-months with standardised column names and parsed dates and numbers."""
    return clean_loans(Inputs(spark, folder).loan_tape()).select(
        *("row_id", "loan_id", "act_period_dt", "year_month"),
        *("orig_rate", "orig_upb", "current_upb", "orig_term", "ltv", "dti", "fico"),
        *("state", "purpose", "channel", "zb_code", "zb_date_dt"),
    )


def clean_wide_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten additional fields of the update feed's wide layout as typed columns."""
    return clean_loans(Inputs(spark, folder).tape_updates()).select(
        *("update_id", "loan_id", "act_period_dt", "curr_rate", "remain_term", "cltv"),
        *("orig_date_dt", "first_pay_date_dt", "maturity_date_dt"),
        *("servicer", "property_type", "occupancy", "num_borrowers"),
    )


def prepayment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan-month's prepayment flag and next-row label, up to the loan's second event."""
    return labels.prepayment_labels(Inputs(spark, folder).loan_tape())


def calendar_month_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per at-risk loan-month, labelled using only the next calendar month."""
    return labels.build_calendar_month_labels(Inputs(spark, folder).loan_tape())


def market_rate_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled row's market rate and its source, filling nulls in table order."""
    inputs = Inputs(spark, folder)
    histories = build_histories_with_rates(inputs.loan_tape(), inputs.market_rates())
    return histories.rows.select(
        "row_id", "loan_id", "year_month", "market_rate", "rate_source"
    )


def market_rate_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cleaned row's as-of market rate and its staleness in months."""
    inputs = Inputs(spark, folder)
    with_rates = attach_latest_rate(
        clean_loans(inputs.loan_tape()), RateCalendar.of(inputs.market_rates())
    )
    return with_rates.select(
        "row_id", "loan_id", "year_month", "rate_month", "market_rate", "months_stale"
    )


def incentive_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute refinancing incentive, rate ratio and burnout features for each labelled row."""
    inputs = Inputs(spark, folder)
    return compute_features(
        build_histories_with_rates(inputs.loan_tape(), inputs.market_rates())
    ).select(
        *("row_id", "loan_id", "refi_incentive", "refi_incentive_sigmoid"),
        *(
            "rate_ratio",
            "rate_ratio_bin",
            "in_money",
            "burnout_months",
            "burnout_factor",
        ),
    )


def seasoning_ltv_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute loan age, seasonality, current LTV and loan size features for each labelled row."""
    labelled = labels.build_labelled_histories(Inputs(spark, folder).loan_tape())
    return with_equity(with_calendar(labelled.rows)).select(
        *("row_id", "loan_id", "age_m", "seasoning_ramp", "season_sin", "season_cos"),
        *("is_summer", "current_ltv", "log_orig_upb", "ltv_bin"),
    )


def model_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the model panel from the full tape, save it and read it back."""
    return Inputs(spark, folder).saved_panel(create_scratch_results(spark))


def sample_quarter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically sample exactly 3% of the rows in each staged quarter."""
    return sampling.sample_rows(Inputs(spark, folder).loan_tape())


def sample_whole_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically sample about 3% of loans, keeping their full histories."""
    return sampling.sample_loans(Inputs(spark, folder).loan_tape())
