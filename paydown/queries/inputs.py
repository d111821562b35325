"""Intermediate tables shared across reports."""

from pyspark.sql import DataFrame, SparkSession

from paydown.execution import materialize, scratch_folder
from paydown.models.encoding import Design
from paydown.models.scoring import LogisticModel, load_model
from paydown.operators import backtest
from paydown.operators.panel import build_panel_rows
from paydown.operators.pools import pool_speeds
from paydown.operators.prices import join_prices, monthly_prices, unpivot_quotes
from paydown.plans.modelling import build_panel
from paydown.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, get_existing_columns
from paydown.sources.results import ResultStore
from paydown.sources.staged import load_staged
from paydown.sources.tables import TableReader

# Stored model names: calibrated to actual monthly rates, class-balanced, and for streaming.
MONTHLY = "monthly"
BALANCED = "balanced"
COMPACT = "compact"


class Inputs(TableReader):
    """A data folder's input tables and the datasets derived from them with default settings."""

    def panel(self) -> DataFrame:
        """Build the panel with all cleaned columns. Not materialized, so avoid repeated scans."""
        return build_panel_rows(self.loan_tape(), self.market_rates())

    def saved_panel(self, results: ResultStore) -> DataFrame:
        """Build the panel from the full tape, save it with its report and read it back."""
        tape = load_staged(self.spark, self.path("loan_tape"))
        return build_panel(results, tape, self.path("market_rates"))

    def stored_features(self, *extra_columns: str) -> DataFrame:
        """Materialize the panel's month, label and feature columns for reuse across passes."""
        panel = self.panel()
        feature_columns = [
            *NUMERIC_FEATURES,
            *get_existing_columns(panel, CATEGORICAL_FEATURES),
        ]
        features_df = panel.select(
            *extra_columns, "act_period_dt", "y_next", *feature_columns
        )
        return materialize(features_df, small_row_groups=True)

    def design(self, *extra_columns: str) -> Design:
        """Return the materialized panel with the statistics needed for model fitting."""
        return Design.of(self.stored_features(*extra_columns))

    def model(self, name: str = MONTHLY) -> LogisticModel:
        """Load a stored model by name."""
        return load_model(self.model_terms(), name)

    def scored(self, model_name: str = MONTHLY) -> DataFrame:
        """Score the panel with a stored model."""
        return self.model(model_name).score(self.panel())

    def pools(self, model_name: str = MONTHLY) -> DataFrame:
        """Compute predicted and actual prepayment speeds per pool."""
        return pool_speeds(self.scored(model_name))

    def prices(self) -> DataFrame:
        """Unpivot the price quotes to one row per quote and coupon."""
        return unpivot_quotes(self.price_quotes())

    def priced_pools(self) -> DataFrame:
        """Join pools to monthly prices, dropping pools without a price."""
        return join_prices(self.pools(), monthly_prices(self.prices()))

    def trades(self) -> DataFrame:
        """Backtest the priced pools and return the trades."""
        return backtest.trades(self.priced_pools())


def create_scratch_results(spark: SparkSession) -> ResultStore:
    """Create an empty result store in a new scratch folder."""
    return ResultStore(spark, scratch_folder(spark, "results"))
