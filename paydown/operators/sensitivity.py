"""Compare the default sampling and rate-fill strategies with their alternatives on the panel."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydown.execution import materialize, run_concurrently
from paydown.functions.aggregates import count_rows
from paydown.functions.features import in_money, refi_incentive
from paydown.operators.labels import build_labelled_histories
from paydown.operators.panel import build_panel_rows
from paydown.operators.rates import (
    RateCalendar,
    attach_latest_rate,
    fill_in_table_order,
)
from paydown.operators.sampling import DEFAULT_FRACTION, sample_loans, sample_rows


def measure_sampling_bias(
    staged: DataFrame, market_rates: DataFrame, fraction: float = DEFAULT_FRACTION
) -> DataFrame:
    """Compute panel size, prepayment rate, age and burnout without sampling and for each sampler.

    Row sampling drops the month before most payoffs and most of each loan's history, so it
    understates prepayment rate, age and burnout. Loan sampling does not.
    """

    def compute_stats(sample_name: str, df: DataFrame) -> DataFrame:
        return build_panel_rows(df, market_rates).select(
            F.lit(sample_name).alias("sample"),
            count_rows().alias("n_rows"),
            F.avg("y_next").alias("prepay_rate"),
            F.avg("age_m").alias("mean_age"),
            F.avg("burnout_months").alias("mean_burnout"),
        )

    variants = [
        lambda: compute_stats("none", staged),
        lambda: compute_stats("rows", materialize(sample_rows(staged, fraction))),
        lambda: compute_stats("loans", materialize(sample_loans(staged, fraction))),
    ]
    return reduce(DataFrame.union, run_concurrently(staged.sparkSession, variants))


def measure_rate_fill_impact(staged: DataFrame, market_rates: DataFrame) -> DataFrame:
    """Compare table-order fills with the latest known rate for each month with a missing rate.

    ``n_flipped`` counts the rows that are in the money under one fill but not under the other.
    """
    calendar = RateCalendar.of(market_rates)
    filled_df = fill_in_table_order(build_labelled_histories(staged), calendar).rows
    gaps_df = filled_df.filter("rate_source != 'direct' and act_period_dt is not null")
    comparison_df = attach_latest_rate(
        gaps_df.withColumnRenamed("market_rate", "filled_rate"), calendar
    )
    in_money_filled, in_money_as_of = (
        in_money(refi_incentive(F.col("orig_rate"), F.col(rate_col)))
        for rate_col in ("filled_rate", "market_rate")
    )
    return comparison_df.groupBy(
        "year_month", F.col("market_rate").alias("latest_known_rate")
    ).agg(
        count_rows().alias("n_rows"),
        F.min("filled_rate").alias("min_filled_rate"),
        F.avg("filled_rate").alias("mean_filled_rate"),
        F.max("filled_rate").alias("max_filled_rate"),
        F.count_if(in_money_filled != in_money_as_of).alias("n_flipped"),
    )
