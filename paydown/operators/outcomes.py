"""Loan outcomes and survival curves by vintage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paydown.functions.aggregates import count_rows
from paydown.functions.months import calendar_months_between, quarter_key
from paydown.functions.speeds import PREPAID_CODES
from paydown.schemas import LOAN_MONTH_KEYS


def is_exit() -> Column:
    """Return whether a cleaned row has any zero-balance code effective in its reporting month."""
    return (F.col("zb_code") != "") & (F.col("zb_date_dt") == F.col("act_period_dt"))


def get_exited_loans(cleaned: DataFrame) -> DataFrame:
    """Return the distinct IDs of loans with an exit event."""
    return cleaned.filter(is_exit()).select("loan_id").distinct()


def get_first_reported_months(cleaned: DataFrame) -> DataFrame:
    """Return each loan's earliest reporting month as ``first_month``."""
    by_loan = cleaned.dropna(subset="loan_id").groupBy("loan_id")
    return by_loan.agg(F.min("act_period_dt").alias("first_month")).dropna()


def compute_loan_outcomes(cleaned: DataFrame) -> DataFrame:
    """Return each loan's observation period, outcome, exit month and post-exit row count."""
    month = F.col("act_period_dt")
    exit_month = F.col("exit_month")
    loan_months = (
        cleaned.dropna(subset=LOAN_MONTH_KEYS)
        .groupBy(LOAN_MONTH_KEYS)
        .agg(
            count_rows().alias("n_rows"),
            F.bool_or(F.when(is_exit(), F.col("zb_code").isin(*PREPAID_CODES))).alias(
                "prepaid"
            ),
        )
    )
    # With one row per loan-month, each window partition is bounded by the number of months.
    first_exit = F.min(F.when(F.isnotnull("prepaid"), month)).over(
        Window.partitionBy("loan_id")
    )
    outcome = (
        F.when(exit_month.isNull(), "active")
        .when(F.bool_or(F.col("prepaid") & (month == exit_month)), "prepaid")
        .otherwise("other_exit")
    )
    loans = (
        loan_months.withColumn("exit_month", first_exit)
        .groupBy("loan_id", "exit_month")
        .agg(
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            count_rows().cast("int").alias("n_months"),
            outcome.alias("outcome"),
            F.sum(F.when(month > exit_month, F.col("n_rows")).otherwise(0)).alias(
                "after_exit"
            ),
        )
    )
    duration = calendar_months_between(
        F.col("first_month"), F.coalesce("exit_month", "last_month")
    )
    return loans.select(
        *("loan_id", "first_month", "last_month", "n_months", "outcome", "exit_month"),
        duration.alias("duration_m"),
        F.col("after_exit").alias("n_rows_after_exit"),
    )


def compute_vintage_survival(outcomes: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve per quarterly vintage. Non-prepayment exits are censored."""
    vintage = quarter_key(F.col("first_month"))
    is_prepaid = F.col("outcome") == "prepaid"
    event_counts = outcomes.groupBy(vintage.alias("vintage"), "duration_m").agg(
        F.count_if(is_prepaid).alias("n_prepaid"),
        F.count_if(~is_prepaid).alias("n_censored"),
    )
    duration_window = Window.partitionBy("vintage").orderBy("duration_m")
    at_risk_window = duration_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    intervals = event_counts.withColumns(
        {
            "n_at_risk": F.sum(F.col("n_prepaid") + F.col("n_censored")).over(
                at_risk_window
            ),
            "ages": F.sequence(
                F.lag("duration_m", 1, -1).over(duration_window) + 1, "duration_m"
            ),
        }
    )
    is_interval_end = F.col("age_m") == F.col("duration_m")
    life_table = intervals.withColumn("age_m", F.explode("ages")).select(
        "vintage",
        "age_m",
        "n_at_risk",
        *(
            F.when(is_interval_end, F.col(name)).otherwise(0).alias(name)
            for name in ("n_prepaid", "n_censored")
        ),
    )
    hazard = F.col("n_prepaid") / F.col("n_at_risk")
    age_window = Window.partitionBy("vintage").orderBy("age_m")
    return life_table.withColumns(
        {"hazard": hazard, "survival": F.product(1 - hazard).over(age_window)}
    )
