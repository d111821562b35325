"""Model-free descriptive statistics for the loan portfolio and its prepayment history."""

from pyspark.sql import DataFrame, SparkSession

from paydown.operators import bootstrap, outcomes, profiles
from paydown.operators.cleaning import clean_loans
from paydown.operators.correlations import compute_correlations
from paydown.queries.inputs import Inputs


def panel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the panel's row count, prepayment count and prepayment rate per reporting month."""
    return profiles.summarise_panel(Inputs(spark, folder).panel(), by=["year_month"])


def loan_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per loan with its observation period and any exit date and reason."""
    return outcomes.compute_loan_outcomes(
        clean_loans(Inputs(spark, folder).loan_tape())
    )


def vintage_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the prepayment survival curve for each quarterly vintage."""
    return outcomes.compute_vintage_survival(loan_outcomes(spark, folder))


def prepay_rate_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the prepayment rate by observed loan age."""
    return profiles.rate_by_age(Inputs(spark, folder).panel())


def prepay_rate_by_ltv_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the prepayment rate by exact decile of original LTV."""
    return profiles.rate_by_ltv_decile(Inputs(spark, folder).panel())


def prepay_rate_by_incentive_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the prepayment rate by exact decile of rate incentive."""
    return profiles.rate_by_incentive_decile(Inputs(spark, folder).panel())


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label."""
    return compute_correlations(Inputs(spark, folder).panel())


def approx_feature_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate decile boundaries for all numeric features."""
    return profiles.estimate_deciles(Inputs(spark, folder).panel())


def approx_distinct_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct loan counts by state and month, with subtotals and a grand total."""
    return profiles.estimate_distinct_loans(
        clean_loans(Inputs(spark, folder).loan_tape())
    )


def bootstrap_coupon_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute actual prepayment rates per coupon with loan-level bootstrap confidence intervals."""
    return bootstrap.bootstrap_coupon_speeds(Inputs(spark, folder).panel())
