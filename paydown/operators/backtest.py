"""Backtest the relative-value strategy on priced pools, ignoring transaction costs.

Only nine coupons are priced, so a backtest has at most nine rows per calendar month, regardless
of the number of loans. This makes it safe to use windows that span an entire backtest.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paydown.functions import signals
from paydown.functions.aggregates import count_rows, stddev_or_null
from paydown.functions.constants import constant_array
from paydown.functions.parsing import parse_year_month
from paydown.operators.distributions import Distribution
from paydown.schemas import POOL_KEYS

Z_SCALES = (2, 5, 10)
BANDS = (0, 1, 2, 4)


def trades(
    priced_df: DataFrame,
    z_scale: Column | float = signals.DEFAULT_Z_SCALE,
    band: Column | float = signals.DEFAULT_BAND,
    point_in_time: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each pool's position and the resulting P&L at the coupon's next price.

    By default, price statistics and mean CPR use all months, so look-ahead bias inflates the
    result. With `point_in_time`, they use only the current and earlier months.
    Each `by` group is backtested independently.
    """
    frame_end = Window.currentRow if point_in_time else Window.unboundedFollowing
    coupon_window = Window.partitionBy(*by, "coupon_bucket").orderBy("year_month")
    price_window = coupon_window.rangeBetween(Window.unboundedPreceding, frame_end)
    cpr_window = (
        Window.partitionBy(*by)
        .orderBy("year_month")
        .rangeBetween(Window.unboundedPreceding, frame_end)
    )
    price = F.col("price")
    z_score = F.try_divide(
        price - F.avg(price).over(price_window), stddev_or_null(price, price_window)
    )
    implied_cpr = signals.implied_cpr(F.col("mean_cpr"), F.col("price_z"), z_scale)
    return (
        priced_df.withColumn("mean_cpr", F.avg("cpr_model").over(cpr_window))
        .withColumn("price_z", F.zeroifnull(z_score))
        .withColumn("cpr_implied_market", implied_cpr)
        .withColumn(
            "signal", signals.signal(F.col("cpr_model"), F.col("cpr_implied_market"))
        )
        .withColumn("position", signals.position(F.col("signal"), band))
        .withColumn(
            "price_return", F.try_divide(price, F.lag(price).over(coupon_window)) - 1
        )
        # Adding 0.0 normalizes the -0.0 that a flat position can produce.
        .withColumn(
            "pnl", F.lag("position").over(coupon_window) * F.col("price_return") + 0.0
        )
        .withColumn(
            "cum_pnl", F.when(F.isnotnull("pnl"), F.sum("pnl").over(coupon_window))
        )
        .drop("mean_cpr")
    )


def summarize_performance(booked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute trade and win counts, win rate, P&L and the annualized Sharpe ratio.

    Every nonzero position counts as a trade, including one in a coupon's final month, which never
    earns a return. The mean P&L and Sharpe ratio include the zero P&L of flat months.
    """
    n_trades = F.count_if(F.col("position") != 0)
    n_wins = F.count_if(F.col("pnl") > 0)
    return booked.groupBy(*by).agg(
        n_trades.alias("n_trades"),
        n_wins.alias("n_wins"),
        F.try_divide(100.0 * n_wins, n_trades).alias("win_rate"),
        F.zeroifnull(F.sum("pnl")).alias("total_pnl"),
        F.avg("pnl").alias("mean_pnl"),
        F.zeroifnull(
            F.try_divide(F.avg("pnl"), stddev_or_null("pnl")) * math.sqrt(12)
        ).alias("sharpe"),
    )


def evaluate_parameter_grid(
    priced_df: DataFrame,
    runs: DataFrame,
    z_scales: Sequence[int] = Z_SCALES,
    bands: Sequence[int] = BANDS,
) -> DataFrame:
    """Summarize performance per scale, band and row of `runs`, including runs with no pools.

    The columns of `runs`, such as a model name, are the join keys that identify each backtest in
    `priced_df`.
    """
    group_keys = [*runs.columns, "z_scale", "band"]
    grid_df = (
        runs.join(priced_df, runs.columns, "left")
        .withColumn("z_scale", F.explode(constant_array(z_scales, "int")))
        .withColumn("band", F.explode(constant_array(bands, "int")))
    )
    return summarize_performance(
        trades(grid_df, F.col("z_scale"), F.col("band"), by=group_keys), group_keys
    )


def portfolio_series(booked: DataFrame, sharpe_rows: int = 20) -> DataFrame:
    """Compute cumulative P&L and a rolling Sharpe ratio over all coupons' trades in time order."""
    portfolio_window = Window.orderBy(*POOL_KEYS)
    rolling_window = portfolio_window.rowsBetween(1 - sharpe_rows, Window.currentRow)
    trade_no = F.row_number().over(portfolio_window)
    pnl = F.zeroifnull("pnl")
    sharpe = F.try_divide(
        F.avg(pnl).over(rolling_window), stddev_or_null(pnl, rolling_window)
    )
    return booked.select(
        *POOL_KEYS,
        trade_no.alias("trade_no"),
        pnl.alias("pnl_filled"),
        F.sum(pnl).over(portfolio_window).alias("cum_pnl"),
        F.when(trade_no >= sharpe_rows, sharpe).alias("rolling_sharpe"),
    )


def monthly_pnl(booked: DataFrame) -> DataFrame:
    """Compute total P&L, mean cumulative P&L and mean rolling Sharpe ratio per month."""
    series_df = portfolio_series(booked)
    return series_df.groupBy(
        parse_year_month(F.col("year_month")).alias("month_start")
    ).agg(
        count_rows().alias("n_rows"),
        F.sum("pnl_filled").alias("pnl"),
        F.avg("cum_pnl").alias("mean_cum_pnl"),
        F.avg("rolling_sharpe").alias("mean_rolling_sharpe"),
    )


def pnl_distribution(booked: DataFrame) -> DataFrame:
    """Return the P&L histogram and scaled kernel density of materialized trades as two series."""
    distribution = Distribution.of(booked, F.zeroifnull("pnl"))
    histogram_df = distribution.histogram().selectExpr(
        "'histogram'", "bin_no", "bin_low", "double(count)"
    )
    density_df = distribution.density().selectExpr(
        "'density'", "point_no", "place", "scaled_count"
    )
    return histogram_df.union(density_df).toDF("series", "point_no", "pnl", "height")
