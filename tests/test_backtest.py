"""Tests for the trading rule on worked examples and for look-ahead bias in backtests."""

import pytest
from pyspark.sql import functions as F

from paydown.execution import create_local_dataframe
from paydown.functions.parsing import parse_mmyyyy
from paydown.operators import backtest
from paydown.operators.prices import unpivot_quotes
from paydown.plans.walk_forward import (
    build_point_in_time_panel,
    run_walk_forward_backtest,
)
from paydown.queries import trading
from paydown.sources.tables import TableReader
from tests.building import collect_column, make_loan_month, month, rates, make_tape
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def priced(spark):
    rows = [
        (5.0, "2022-01", 100.0, 10.0),
        (5.0, "2022-02", 110.0, 13.0),
        (5.0, "2022-04", 120.0, 10.0),
        (6.0, "2022-01", 100.0, 7.0),
        (6.0, "2022-02", 100.0, 10.0),
    ]
    return create_local_dataframe(
        spark,
        rows,
        "coupon_bucket double, year_month string, price double, cpr_model double",
    )


def test_trades_match_worked_example(priced):
    trades_df = (
        backtest.trades(priced)
        .orderBy("coupon_bucket", "year_month")
        .drop(*priced.columns)
    )
    expected = [
        (-1, 15, -5, 1, None, None, None),
        (0, 10, 3, -1, 0.1, 0.1, 0.1),
        (1, 5, 5, -1, 1 / 11, -1 / 11, 0.1 - 1 / 11),
        (0, 10, -3, 1, None, None, None),
        (0, 10, 0, 0, 0, 0, 0),
    ]
    assert [tuple(row) for row in trades_df.collect()] == [
        pytest.approx(row) for row in expected
    ]


def test_summary_matches_worked_example(priced):
    metrics = tuple(backtest.summarize_performance(backtest.trades(priced)).first())
    assert metrics == pytest.approx((4, 1, 25, 0.009091, 0.003030, 0.109930), abs=1e-6)


def test_summary_handles_no_trades_and_empty_input(priced):
    assert backtest.summarize_performance(backtest.trades(priced, band=99)).first() == (
        0,
        0,
        None,
        0,
        0,
        0,
    )
    assert backtest.summarize_performance(backtest.trades(priced.limit(0))).first() == (
        0,
        0,
        None,
        0,
        None,
        0,
    )


def test_rolling_sharpe_requires_twenty_rows_with_nonzero_variance(spark):
    profits = [*range(1, 21), *[0.1] * 20]
    rows = (
        ("2022-01", float(coupon), float(pnl)) for coupon, pnl in enumerate(profits)
    )
    trades_df = create_local_dataframe(
        spark, rows, "year_month string, coupon_bucket double, pnl double"
    )
    sharpe = collect_column(
        backtest.portfolio_series(trades_df), "rolling_sharpe", "trade_no"
    )
    assert sharpe[:20] == [None] * 19 + [pytest.approx(1.774824)]
    assert sharpe[-2] is not None and sharpe[-1] is None


def test_point_in_time_trades_ignore_later_months(priced):
    up_to_cutoff = F.col("year_month") <= "2022-02"
    assert_same_rows(
        backtest.trades(priced.filter(up_to_cutoff), point_in_time=True),
        backtest.trades(priced, point_in_time=True).filter(up_to_cutoff),
    )


def test_point_in_time_label_does_not_span_missing_months(spark):
    rows = [make_loan_month("A", "012022"), make_loan_month("A", "022022", payoff=True)]
    rows += [
        make_loan_month("B", "012022"),
        make_loan_month("B", "032022", payoff=True),
    ]
    panel_df = build_point_in_time_panel(
        make_tape(spark, rows), rates(spark, {"2022-01": 5.0})
    )
    assert collect_column(panel_df, "y_next", "row_id") == [1, 0, 0, 0]


def test_walk_forward_trades_have_no_look_ahead_bias(spark, small_folder):
    tables = TableReader(spark, small_folder)
    up_to_cutoff = F.col("year_month") <= "2024-06"
    as_of_tape = tables.loan_tape().filter(
        parse_mmyyyy(F.col("act_period")) <= month(2024, 6)
    )
    as_of_prices = unpivot_quotes(tables.price_quotes()).filter(up_to_cutoff)
    as_of_trades = run_walk_forward_backtest(
        as_of_tape, tables.market_rates().filter(up_to_cutoff), as_of_prices
    )
    full_run_trades = trading.walk_forward_backtest(spark, small_folder).filter(
        up_to_cutoff
    )

    # Actual prepayment speed depends on the next month, so it is unknown for the cutoff month.
    has_outcome = F.col("year_month") < "2024-06"
    outcomes = {
        name: F.when(has_outcome, F.col(name)) for name in ("smm_actual", "cpr_actual")
    }
    as_of_trades, full_run_trades = (
        df.withColumns(outcomes).toArrow() for df in (as_of_trades, full_run_trades)
    )
    assert sum(position != 0 for position in as_of_trades["position"].to_pylist()) > 10
    assert_same_rows(full_run_trades, as_of_trades, tolerance=1e-6)
