"""Fully out-of-sample walk-forward backtest: no position depends on future data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydown.execution import materialize
from paydown.functions.numeric import flag
from paydown.models.encoding import Design
from paydown.models.validation import score_out_of_sample, walk_forward
from paydown.operators import backtest
from paydown.operators.labels import (
    drop_censored_rows,
    build_event_histories,
    add_next_row_label,
)
from paydown.operators.panel import (
    drop_incomplete,
    compute_features,
    select_model_columns,
)
from paydown.operators.pools import pool_speeds
from paydown.operators.prices import join_prices, monthly_prices
from paydown.operators.rates import RateCalendar, fill_as_of


def run_walk_forward_backtest(
    staged: DataFrame, market_rates: DataFrame, prices: DataFrame
) -> DataFrame:
    """For each month, refit on prior months, score the pools and trade on point-in-time prices.

    Scores are prior-corrected with each fold's training prepayment rate to undo class weighting,
    so predicted speeds are on the same scale as actual speeds. Months before the first prepayment
    have no model and produce no rows. All folds share the same few passes over the panel.
    """
    point_in_time_panel = build_point_in_time_panel(staged, market_rates)
    panel = materialize(point_in_time_panel.drop("row_id", "loan_id", "year_month"))
    # Keep all dummies: a reference category chosen from the full panel may only appear later.
    folds = walk_forward(
        Design.of(panel, drop_first=False), start_of=lambda month: month
    )
    scored = score_out_of_sample(panel, folds, prior_corrected=True)
    priced_pools = join_prices(pool_speeds(scored), monthly_prices(prices))
    return backtest.trades(priced_pools, point_in_time=True)


def build_point_in_time_panel(staged: DataFrame, market_rates: DataFrame) -> DataFrame:
    """Build a panel with point-in-time features and a one-month label horizon.

    The standard panel has two sources of look-ahead bias: it backfills rates from later rows, and
    its label spans reporting gaps. This panel uses as-of rates, and a row is labelled positive
    only if the prepayment occurs by the next calendar month.
    """
    month = F.col("act_period_dt")
    histories = build_event_histories(staged).transform(
        lambda df: df.filter(month.isNotNull())
    )
    labelled = drop_censored_rows(
        add_next_row_label(histories.scan_loans(next_values={"next_month": month}))
    )
    next_month_label = flag(
        (F.col("y_next") == 1) & (F.col("next_month") <= F.add_months(month, 1))
    )
    with_rates = fill_as_of(labelled, RateCalendar.of(market_rates))
    return select_model_columns(
        drop_incomplete(compute_features(with_rates)).withColumn(
            "y_next", next_month_label
        )
    )
