"""End-to-end jobs over a data folder, each returning its main output table."""

from pyspark.sql import DataFrame, SparkSession

from paydown.execution import scratch_folder
from paydown.plans import diagnostics, maintenance, modelling
from paydown.queries.inputs import BALANCED, Inputs, create_scratch_results
from paydown.sources.results import TRADES


def model_and_backtest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the model job on the full tape and return the trades."""
    return _run_model_job(Inputs(spark, folder), modelling.UNSAMPLED_SETTINGS)


def sampled_model_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the model job with default settings (3% of rows per quarter) and return the trades."""
    return _run_model_job(Inputs(spark, folder), modelling.DEFAULT_SETTINGS)


def diagnostics_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run diagnostics for the stored balanced model and return an index of the output tables."""
    inputs = Inputs(spark, folder)
    results = create_scratch_results(spark)
    model = inputs.model(BALANCED)
    results.save_coefficients(model.to_table(spark))
    panel = inputs.saved_panel(results)
    pools = modelling.save_pools(results, model.score(panel))
    modelling.save_backtest(results, pools, inputs.prices())
    tables = diagnostics.run_diagnostics(
        spark, results.folder, scratch_folder(spark, "charts")
    )
    return diagnostics.index(spark, tables)


def upsert_tape_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the update feed into the stored tape and return one current row per loan-month."""
    inputs = Inputs(spark, folder)
    tape = maintenance.CurrentTape(spark, scratch_folder(spark, "tape"))
    tape.load(inputs.loan_tape())
    tape.merge(inputs.tape_updates())
    return tape.read()


def refresh_pool_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stored pool speeds before and after applying the update feed."""
    inputs = Inputs(spark, folder)
    tape = maintenance.CurrentTape(spark, scratch_folder(spark, "tape"))
    pools = maintenance.open_pool_speeds_table(spark, scratch_folder(spark, "pools"))
    tape.load(inputs.loan_tape())
    maintenance.refresh_pool_speeds(tape, pools)
    previous_speeds = pools.read()
    tape.merge(inputs.tape_updates())
    maintenance.refresh_pool_speeds(tape, pools)
    return maintenance.compare_pool_speeds(previous_speeds, pools.read())


def _run_model_job(inputs: Inputs, settings: modelling.Settings) -> DataFrame:
    results = create_scratch_results(inputs.spark)
    tape_path, rates_path, prices_path = map(
        inputs.path, ("loan_tape", "market_rates", "price_quotes")
    )
    modelling.run_model(
        inputs.spark, tape_path, results.folder, rates_path, prices_path, settings
    )
    return results.load(TRADES)
