"""Run ingestion, modelling and diagnostics in sequence, from raw files to summary metrics."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from paydown.execution import run_concurrently, create_local_dataframe
from paydown.plans.diagnostics import run_diagnostics
from paydown.plans.ingest import QuarterIngestResult, ingest_prices, ingest_quarters
from paydown.plans.modelling import DEFAULT_SETTINGS, Settings, run_model
from paydown.schemas import DEFAULT_QUARTERS
from paydown.sources.filesystem import Location
from paydown.sources.results import ResultStore

_SUMMARY_COLUMN_TYPES = {
    "n_staged": "bigint",
    "n_panel": "bigint",
    "n_train": "bigint",
    "n_test": "bigint",
    "n_pools": "bigint",
    "n_priced": "bigint",
    "prepay_rate": "double",
    "test_auc": "double",
    "pool_correlation": "double",
    "n_trades": "bigint",
    "total_pnl": "double",
}


@dataclass(frozen=True)
class FullRun:
    """A three-job pipeline in one working folder. Data passes via files, so each job can run alone.

    Output goes to ``staged``, ``prices``, ``results`` and ``diagnostics`` under `folder`.
    """

    spark: SparkSession
    raw_loans: str
    folder: str
    raw_prices: str | None = None
    rates_path: str | None = None
    settings: Settings = DEFAULT_SETTINGS

    def run(self) -> DataFrame:
        """Run all jobs and return one row of summary metrics. Completed ingestion is skipped."""
        n_staged = sum(result.n_rows for result in self.ingest())
        self.model()
        self.diagnose()
        summary = ResultStore(self.spark, self._path("results")).load_report("summary")
        metrics = summary | (summary["backtest"] or {"n_trades": 0, "total_pnl": 0.0})
        metrics["n_staged"] = n_staged
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _SUMMARY_COLUMN_TYPES.items()
        )
        return create_local_dataframe(
            self.spark, [[metrics[name] for name in _SUMMARY_COLUMN_TYPES]], schema
        )

    def ingest(self) -> list[QuarterIngestResult]:
        """Stage the raw loan files and any price exports."""
        spark = self.spark
        staged_path = self._path("staged")
        jobs = [
            lambda: ingest_quarters(spark, self.raw_loans, staged_path, self._quarters)
        ]
        if self._has_prices():
            jobs.append(lambda: ingest_prices(spark, self.raw_prices, self.folder))
        return run_concurrently(spark, jobs)[0]

    def model(self) -> dict:
        """Fit the model on the ingested data, aggregate to pools and run the backtest."""
        return run_model(
            self.spark,
            self._path("staged"),
            self._path("results"),
            self.rates_path,
            self._path("prices") if self._has_prices() else None,
            replace(self.settings, quarters=self._quarters),
        )

    def diagnose(self) -> dict[str, DataFrame]:
        """Write the diagnostic tables for the saved model results."""
        return run_diagnostics(
            self.spark, self._path("results"), self._path("diagnostics")
        )

    @property
    def _quarters(self) -> Sequence[str]:
        return self.settings.quarters or DEFAULT_QUARTERS

    def _has_prices(self) -> bool:
        return self.raw_prices is not None and bool(
            Location(self.spark, self.raw_prices).listing()
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"
