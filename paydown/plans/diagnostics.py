"""Load a model run's results and write the source table for each diagnostic chart."""

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from paydown.execution import run_concurrently, scratch_scope, create_local_dataframe
from paydown.models.scoring import top_coefficients
from paydown.operators import backtest, pool_fit, profiles
from paydown.schemas import require_columns
from paydown.sources.filesystem import Location
from paydown.sources.results import (
    COEFFICIENTS,
    CSV_OPTIONS,
    POOLS,
    TRADES,
    ResultStore,
)

log = logging.getLogger(__name__)

# Maps each loan profile to the panel column it is plotted against and its builder function.
LOAN_PROFILES = {
    "prepay_rate_by_age": ("age_m", profiles.rate_by_age),
    "prepay_rate_by_ltv_decile": ("ltv", profiles.rate_by_ltv_decile),
    "prepay_rate_by_incentive_decile": (
        "refi_incentive",
        profiles.rate_by_incentive_decile,
    ),
}
POOL_CHARTS = {
    "monthly_cpr": pool_fit.monthly_cpr,
    "pool_fit_summary": pool_fit.fit_summary,
    "cpr_error_histogram": pool_fit.error_histogram,
    "cpr_error_density": pool_fit.error_density,
    "cpr_heatmaps": pool_fit.heatmaps,
    "pool_roc_curve": pool_fit.roc_curve,
    "pool_pr_curve": pool_fit.pr_curve,
    "pool_calibration": pool_fit.calibration,
}
TRADE_CHARTS = {
    "portfolio_pnl_series": backtest.portfolio_series,
    "monthly_pnl": backtest.monthly_pnl,
    "pnl_distribution": backtest.pnl_distribution,
}


@scratch_scope()
def run_diagnostics(
    spark: SparkSession, results_folder: str, output_folder: str
) -> dict[str, DataFrame]:
    """Write each chart's table as Parquet, overwriting existing output, and return them by name.

    Charts with missing inputs are skipped, and any existing tables for them are truncated.
    """
    builders = _get_chart_builders(ResultStore(spark, results_folder))
    for name in (LOAN_PROFILES | TRADE_CHARTS).keys() - builders.keys():
        if Location(spark, path := f"{output_folder}/{name}").listing():
            schema_ddl = spark.read.parquet(path).schema.toDDL()
            create_local_dataframe(spark, [], schema_ddl).write.parquet(
                path, mode="overwrite"
            )

    def write_table(name: str) -> DataFrame:
        df = builders[name]()
        path = f"{output_folder}/{name}"
        df.write.parquet(path, mode="overwrite")
        return spark.read.schema(df.schema).parquet(path)

    written_dfs = run_concurrently(
        spark, (partial(write_table, name) for name in builders)
    )
    tables = dict(zip(builders, written_dfs, strict=True))
    write_wide_heatmaps(tables["cpr_heatmaps"], output_folder)
    return tables


def write_wide_heatmaps(heatmaps_df: DataFrame, folder: str) -> None:
    """Write each measure's matrix as CSV, with a row per month and a column per coupon."""
    wide_df = pool_fit.pivot_heatmaps(heatmaps_df).orderBy("measure", "year_month")
    path = f"{folder}/cpr_heatmaps_wide"
    wide_df.write.partitionBy("measure").csv(path, mode="overwrite", **CSV_OPTIONS)


def index(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, non-null count and numeric min/max for each column of each table."""
    # A zero-weight placeholder row per column keeps empty tables in the index.
    placeholders_df = create_local_dataframe(
        spark,
        (
            (name, column, 0, False, None)
            for name in tables
            for column in tables[name].columns
        ),
        "table_name string, column_name string, weight int, has_value boolean, number double",
    )
    cells_df = reduce(
        DataFrame.union,
        (_unpivot_cells(name, df) for name, df in tables.items()),
        placeholders_df,
    )
    return cells_df.groupBy("table_name", "column_name").agg(
        F.sum("weight").alias("n_rows"),
        F.count_if("has_value").alias("n_values"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def _unpivot_cells(table_name: str, df: DataFrame) -> DataFrame:
    cell_exprs = (
        f"('{table_name}', '{field.name}', 1, isnotnull({field.name}), "
        f"double({field.name if isinstance(field.dataType, NumericType) else 'null'}))"
        for field in df.schema
    )
    return df.selectExpr(f"inline(array({', '.join(cell_exprs)}))")


def _get_chart_builders(results: ResultStore) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each chart whose inputs exist. Invalid input fails before any build."""
    results.require_finished()
    panel_df, pools_df, coefficients_df = run_concurrently(
        results.spark,
        [
            results.load_panel,
            partial(results.load, POOLS),
            partial(results.load, COEFFICIENTS),
        ],
    )
    require_columns(panel_df, ["y_next"], "The saved panel")
    builders = {}
    for name, (column, build_profile) in LOAN_PROFILES.items():
        if column in panel_df.columns:
            builders[name] = partial(build_profile, panel_df.dropna(subset="y_next"))
        else:
            log.warning("Skipping %s: the panel has no column %s", name, column)
    builders |= {name: partial(build, pools_df) for name, build in POOL_CHARTS.items()}
    builders["top_coefficients"] = partial(top_coefficients, coefficients_df)
    if results.has(TRADES):
        trades_df = results.load(TRADES)
        builders |= {
            name: partial(build, trades_df) for name, build in TRADE_CHARTS.items()
        }
    else:
        log.warning("Skipping the trading charts: the run had no prices")
    return builders
