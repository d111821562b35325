"""The model run: from staged loan-months to the panel, the fit, pool speeds and the backtest."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paydown.execution import materialize, run_concurrently, scratch_scope
from paydown.models.encoding import Design
from paydown.models.logistic import fit_logistic
from paydown.models.scoring import top_coefficients
from paydown.models.validation import period_auc
from paydown.operators import backtest
from paydown.operators.panel import model_panel
from paydown.operators.pool_fit import fit_summary
from paydown.operators.pools import first_pools, pool_speeds
from paydown.operators.prices import join_prices, monthly_prices
from paydown.operators.profiles import summarise_panel
from paydown.operators.rates import fill_as_of, fill_in_table_order
from paydown.operators.sampling import (
    DEFAULT_FRACTION,
    DEFAULT_SEED,
    sample_loans,
    sample_rows,
)
from paydown.sources.market_data import load_market_rates, load_prices
from paydown.sources.results import POOLS, PRICED_POOLS, TRADES, ResultStore
from paydown.sources.staged import StagedTape, load_staged

log = logging.getLogger(__name__)

SAMPLERS = {"rows": sample_rows, "loans": sample_loans}
RATE_FILL_STRATEGIES = {"table-order": fill_in_table_order, "as-of": fill_as_of}
REPORTED_COEFFICIENTS = 15


@dataclass(frozen=True)
class Settings:
    """The choices of a model run."""

    quarters: Sequence[str] | None = None
    """The staged quarters to use; by default all."""
    sample_fraction: float = DEFAULT_FRACTION
    """The share of the tape to draw before anything else; 1 uses all of it."""
    sample_by: str = "rows"
    """A key of ``SAMPLERS``."""
    seed: int = DEFAULT_SEED
    rate_fill: str = "table-order"
    """A key of ``RATE_FILLS``."""
    c: float = 1.0
    """The inverse strength of the model's penalty."""


DEFAULT_SETTINGS = Settings()
UNSAMPLED_SETTINGS = Settings(sample_fraction=1)


@scratch_scope()
def run_model(
    spark: SparkSession,
    staged_path: str,
    results_folder: str,
    rates_path: str | None = None,
    prices_path: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict:
    """Run the whole job, replacing earlier results, and return its headline figures.

    The figures are also saved. Without prices the run ends after the pools. A run that fails
    once it has found its input leaves the folder marked as unfinished.
    """
    results = ResultStore(spark, results_folder)
    tape = load_staged(spark, staged_path, settings.quarters)
    with results.replacing():
        panel = build_panel(results, tape, rates_path, settings)
        summary = _fit_and_backtest(results, panel, prices_path, settings.c)
        results.save_report("summary", summary)
    return summary


def _fit_and_backtest(
    results: ResultStore, panel: DataFrame, prices_path: str | None, c: float
) -> dict:
    spark, design = results.spark, Design.of(panel)
    train, test = design.period.split()
    log.info(
        "Fitting on %d train rows, holding out %d test rows", train.n_rows, test.n_rows
    )
    model = fit_logistic(design, train, c)

    def describe_model() -> dict:
        coefficients = results.save_coefficients(model.to_table(spark))
        strongest = top_coefficients(coefficients, REPORTED_COEFFICIENTS).collect()
        return {
            "test_auc": period_auc(panel, model, test),
            "top_coefficients": {
                row.feature: row.coefficient for row in sorted(strongest)
            },
        }

    def describe_pools() -> dict:
        pools = save_pools(results, model.score(panel))
        trades = save_backtest(results, pools, load_prices(spark, prices_path))
        traded = (
            None
            if trades is None
            else backtest.summarize_performance(trades).first().asDict()
        )
        n_priced = 0 if trades is None else trades.count()
        return fit_summary(pools).first().asDict() | {
            "n_priced": n_priced,
            "backtest": traded,
        }

    about_model, about_pools = run_concurrently(spark, [describe_model, describe_pools])
    return {
        "n_panel": design.period.n_rows,
        "prepay_rate": design.period.n_positive / design.period.n_rows,
        "n_train": train.n_rows,
        "n_test": test.n_rows,
        **about_model,
        **about_pools,
    }


def build_panel(
    results: ResultStore,
    tape: StagedTape,
    rates_path: str | None,
    settings: Settings = UNSAMPLED_SETTINGS,
) -> DataFrame:
    """Sample the loaded quarters, then build and save the model panel and its report."""
    rows, absent, rows_per_quarter = tape
    if settings.sample_fraction < 1:
        sample = SAMPLERS[settings.sample_by]
        rows = materialize(sample(rows, settings.sample_fraction, settings.seed))
    rates = load_market_rates(results.spark, rates_path)
    panel = results.save_panel(
        model_panel(rows, rates, RATE_FILL_STRATEGIES[settings.rate_fill])
    )
    loaded = {"rows_loaded": rows_per_quarter, "absent_quarters": absent}
    results.save_report(
        "panel_report", loaded | summarise_panel(panel).first().asDict()
    )
    return panel


def save_pools(results: ResultStore, scored: DataFrame) -> DataFrame:
    """Roll scored loan-months up to pools, and save those and their report."""
    pools = results.save(POOLS, pool_speeds(scored))
    fit, first = run_concurrently(
        results.spark, [fit_summary(pools).first, first_pools(pools).collect]
    )
    listed = [pool.asDict() for pool in first]
    results.save_report("pools_report", fit.asDict() | {"first_pools": listed})
    return pools


def save_priced_pools(
    results: ResultStore, pools: DataFrame, prices: DataFrame
) -> DataFrame:
    """Set pools beside their mean prices and save those that have one."""
    return results.save(PRICED_POOLS, join_prices(pools, monthly_prices(prices)))


def save_backtest(
    results: ResultStore, pools: DataFrame, prices: DataFrame | None
) -> DataFrame | None:
    """Price and trade the pools, save both tables and return the trades; None without prices."""
    if prices is None:
        log.warning("There are no prices, so the run ends after the pools")
        results.blank_out(PRICED_POOLS, TRADES)
        return None
    return results.save(
        TRADES, backtest.trades(save_priced_pools(results, pools, prices))
    )
