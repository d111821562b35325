"""Bond prices and backtests of a trading strategy based on predicted prepayment speeds."""

from pyspark.sql import DataFrame, SparkSession

from paydown.execution import materialize, create_local_dataframe
from paydown.functions.aggregates import count_rows
from paydown.models.scoring import score_with_each_model, load_models
from paydown.operators import backtest, prices
from paydown.operators.pools import aggregate_by_pool, pool_speeds
from paydown.plans import walk_forward
from paydown.plans.modelling import save_priced_pools
from paydown.queries.inputs import Inputs, create_scratch_results
from paydown.sources.results import TRADES


def monthly_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean bond price by month and coupon."""
    return prices.monthly_prices(Inputs(spark, folder).prices())


def priced_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Join pool speeds to prices, save the result and read it back."""
    inputs = Inputs(spark, folder)
    return save_priced_pools(
        create_scratch_results(spark), inputs.pools(), inputs.prices()
    )


def price_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find unpriced pools, which the backtest drops, and prices with no matching pool."""
    inputs = Inputs(spark, folder)
    pool_sizes = aggregate_by_pool(inputs.panel(), {"n_loans": count_rows()})
    return prices.find_coverage_gaps(pool_sizes, prices.monthly_prices(inputs.prices()))


def backtest_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each priced pool's position and PnL, save the result and read it back."""
    return create_scratch_results(spark).save(TRADES, Inputs(spark, folder).trades())


def backtest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the backtest's trades, wins, PnL and annualised Sharpe ratio."""
    return backtest.summarize_performance(Inputs(spark, folder).trades())


def portfolio_pnl_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative PnL across all coupons and the rolling Sharpe ratio."""
    return backtest.portfolio_series(Inputs(spark, folder).trades())


def monthly_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the strategy's PnL per month."""
    return backtest.monthly_pnl(Inputs(spark, folder).trades())


def pnl_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the histogram and density of trade-level PnL."""
    return backtest.pnl_distribution(
        materialize(Inputs(spark, folder).trades().select("pnl"))
    )


def backtest_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Run the backtest with price statistics and mean speed computed as of each month."""
    priced = Inputs(spark, folder).priced_pools()
    backtest_input = priced.select("year_month", "coupon_bucket", "cpr_model", "price")
    return backtest.trades(backtest_input, point_in_time=True)


def backtest_parameter_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the backtest for each combination of stored model, price scale and no-trade band."""
    inputs = Inputs(spark, folder)
    models = load_models(inputs.model_terms())
    pools = pool_speeds(
        score_with_each_model(inputs.panel(), models), by=["model_name"]
    )
    priced = prices.join_prices(pools, prices.monthly_prices(inputs.prices()))
    model_names_df = create_local_dataframe(
        spark, ([name] for name in models), "model_name string"
    )
    return backtest.evaluate_parameter_grid(priced, runs=model_names_df)


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trades from a backtest with monthly refits and no look-ahead bias."""
    inputs = Inputs(spark, folder)
    return walk_forward.run_walk_forward_backtest(
        inputs.loan_tape(), inputs.market_rates(), inputs.prices()
    )
