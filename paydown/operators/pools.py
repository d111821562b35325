"""Aggregate loan-months into prepayment speeds. A pool is one month and one half-point coupon.

Pool table size scales with the number of months and coupons, not the number of loans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydown.functions.aggregates import count_positive, count_rows, alias_columns
from paydown.functions.months import month_key
from paydown.functions.speeds import coupon_bucket, smm_to_cpr
from paydown.schemas import CATEGORICAL_FEATURES, POOL_KEYS


def with_coupon_bucket(df: DataFrame) -> DataFrame:
    """Add the ``coupon_bucket`` of each row's note rate."""
    return df.withColumn("coupon_bucket", coupon_bucket(F.col("orig_rate")))


def aggregate_by_pool(
    df: DataFrame, measures: dict[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `measures` per pool and `by` group, excluding rows with a null month or rate."""
    grouped = with_coupon_bucket(df).groupBy(*by, "act_period_dt", "coupon_bucket")
    pools = grouped.agg(*alias_columns(measures))
    year_month = month_key(F.col("act_period_dt")).alias("year_month")
    valid_pools = pools.filter(
        "act_period_dt is not null and coupon_bucket is not null"
    )
    return valid_pools.select(*by, year_month, "coupon_bucket", *measures)


def actual_pool_speeds(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each pool's actual speed. A payoff is attributed to the preceding row's month."""
    counts = aggregate_by_pool(
        labelled, {"n_loans": count_rows(), "n_prepay": count_positive()}, by
    )
    return with_actual_speed(counts)


def with_actual_speed(counts: DataFrame) -> DataFrame:
    """Add actual SMM and CPR, computed from each pool's ``n_loans`` and ``n_prepay``."""
    smm = F.try_divide("n_prepay", "n_loans")
    return counts.withColumns({"smm_actual": smm, "cpr_actual": smm_to_cpr(smm)})


def pool_speeds(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute model and actual speeds per pool, weighting all rows equally."""
    measures = {
        "smm_model": F.avg("smm_pred"),
        "smm_actual": F.avg("y_next"),
        "n_loans": count_rows(),
    }
    return _with_cpr(aggregate_by_pool(scored, measures, by))


def compute_balance_weighted_speeds(scored: DataFrame) -> DataFrame:
    """Compute pool speeds weighted by current unpaid balance, reflecting bondholder exposure."""
    balance = F.col("current_upb")
    source_columns = {
        "mean_rate": "orig_rate",
        "mean_age": "age_m",
        "smm_model": "smm_pred",
        "smm_actual": "y_next",
    }
    measures = {"n_loans": count_rows(), "total_upb": F.sum(balance)} | {
        name: F.sum(balance * F.col(source)) / F.sum(balance)
        for name, source in source_columns.items()
    }
    return _with_cpr(aggregate_by_pool(scored.filter(balance > 0), measures))


def compute_segment_speeds(
    scored: DataFrame, segments: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Compute model and actual speeds for every segment and subtotal.

    ``rolled_up`` is the grouping ID: one bit is set per rolled-up column, with the first column
    as the most significant bit. It distinguishes subtotal nulls from nulls in the data.
    """
    # Pre-aggregate by loan so that the cube does not expand every loan-month.
    loans = scored.groupBy("loan_id", *segments).agg(
        count_rows().alias("n_rows"),
        count_positive().alias("n_prepay"),
        F.sum("smm_pred").alias("n_expected"),
    )
    measures = {
        "n_rows": F.sum("n_rows"),
        "n_distinct_loans": F.count_distinct("loan_id"),
        "n_prepay": F.sum("n_prepay"),
        "cpr_model": smm_to_cpr(F.sum("n_expected") / F.sum("n_rows")),
        "cpr_actual": smm_to_cpr(F.sum("n_prepay") / F.sum("n_rows")),
    }
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    cube = loans.cube(*segments).agg(grouping_id, *alias_columns(measures))
    return cube.select("rolled_up", *segments, *measures)


def first_pools(pools: DataFrame, n: int = 10) -> DataFrame:
    """Return the first `n` pools ordered by month, then coupon."""
    return pools.orderBy(POOL_KEYS).limit(n)


def _with_cpr(pools: DataFrame) -> DataFrame:
    return pools.withColumns(
        {
            f"cpr_{suffix}": smm_to_cpr(F.col(f"smm_{suffix}"))
            for suffix in ("model", "actual")
        }
    )
