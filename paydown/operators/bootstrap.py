"""Confidence intervals for prepayment rates, using a loan-level cluster bootstrap."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from paydown.functions.aggregates import count_positive, count_rows
from paydown.operators.pools import with_coupon_bucket
from paydown.operators.sampling import DEFAULT_SEED

_BANDS_SCHEMA = (
    "coupon_bucket double, n_rows bigint, n_distinct_loans bigint, smm_actual double, "
    "std_error double, smm_low double, smm_high double"
)


def bootstrap_coupon_speeds(
    panel: DataFrame, n_resamples: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each coupon's prepayment rate with its standard error and 95% confidence interval.

    Loans are resampled rather than rows because a loan's months are not independent. The rate
    depends only on each loan's row and prepayment counts, so Spark first builds a frequency table
    of those pairs. Each resample with replacement is then a multinomial draw over a few hundred
    categories, regardless of the number of loans.
    """
    loan_stats_df = (
        with_coupon_bucket(panel)
        .groupBy("coupon_bucket", "loan_id")
        .agg(count_rows().alias("months"), count_positive().alias("prepayments"))
    )
    frequency_df = loan_stats_df.groupBy("coupon_bucket", "months", "prepayments").agg(
        count_rows().alias("loans")
    )

    def compute_confidence_interval(frequency_pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = frequency_pdf.sort_values(["months", "prepayments"])
        months, prepayments, counts = (
            sorted_pdf[["months", "prepayments", "loans"]].to_numpy().T
        )
        coupon = sorted_pdf.coupon_bucket.iloc[0]
        n_loans = counts.sum()
        n_rows = counts @ months
        rng = np.random.default_rng([seed, zlib.crc32(str(coupon).encode())])
        resampled_counts = rng.multinomial(n_loans, counts / n_loans, size=n_resamples)
        rates = (resampled_counts @ prepayments) / (resampled_counts @ months)
        ci_low, ci_high = np.quantile(rates, [0.025, 0.975])
        observed_rate = counts @ prepayments / n_rows
        return pd.DataFrame(
            [
                (
                    coupon,
                    n_rows,
                    n_loans,
                    observed_rate,
                    rates.std(ddof=1),
                    ci_low,
                    ci_high,
                )
            ]
        )

    return frequency_df.groupBy("coupon_bucket").applyInPandas(
        compute_confidence_interval, _BANDS_SCHEMA
    )
