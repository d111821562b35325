"""Save the results of a model run and reload them for diagnostics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paydown.execution import create_local_dataframe
from paydown.models.scoring import INTERCEPT, importance_order
from paydown.reporting import load_report, save_report
from paydown.schemas import POOL_KEYS, get_existing_columns, require_columns
from paydown.sources.filesystem import Location

# Standard quoting, and no trimming: "state_TX " and "state_TX" are different features.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_STATUS, _FINISHED = "_status", "finished"


class ResultTable(NamedTuple):
    """The specification of a CSV result table: its name, column types and required columns."""

    name: str
    types: dict[str, str]
    required: tuple[str, ...]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )


COEFFICIENTS = ResultTable(
    "coefficients",
    {"feature": "string", "coefficient": "double"},
    ("feature", "coefficient"),
)
POOLS = ResultTable(
    "pools",
    {
        "year_month": "string",
        "coupon_bucket": "double",
        "smm_model": "double",
        "smm_actual": "double",
        "n_loans": "bigint",
        "cpr_model": "double",
        "cpr_actual": "double",
    },
    (*POOL_KEYS, "smm_model", "smm_actual", "cpr_model", "cpr_actual"),
)
PRICED_POOLS = ResultTable(
    "priced_pools", POOLS.types | {"price": "double"}, (*POOL_KEYS, "price")
)
TRADES = ResultTable(
    "trades",
    PRICED_POOLS.types
    | {
        "price_z": "double",
        "cpr_implied_market": "double",
        "signal": "double",
        "position": "int",
        "price_return": "double",
        "pnl": "double",
        "cum_pnl": "double",
    },
    (*POOL_KEYS, "pnl"),
)


@dataclass(frozen=True)
class ResultStore:
    """Saves and loads one run's results. Saving a table overwrites it and returns the saved data."""

    spark: SparkSession
    folder: str

    @contextmanager
    def replacing(self) -> Iterator[None]:
        """Mark the folder as unfinished until the ``with`` block completes successfully.

        Tables are overwritten one at a time, so a failed run leaves a mix of old and new results.
        """
        status_file = Location(self.spark, self._path(_STATUS))
        status_file.write_text("unfinished")
        yield
        status_file.write_text(_FINISHED)

    def require_finished(self) -> None:
        """Raise a ``ValueError`` if a run started overwriting these results but did not finish."""
        status_file = Location(self.spark, self._path(_STATUS))
        if status_file.exists() and status_file.read_text() != _FINISHED:
            raise ValueError(f"{self.folder} was left unfinished; run the model again")

    def save_panel(self, panel: DataFrame) -> DataFrame:
        """Save the model panel as Parquet."""
        panel.write.parquet(self._path("panel"), mode="overwrite")
        return self.spark.read.schema(panel.schema).parquet(self._path("panel"))

    def load_panel(self) -> DataFrame:
        """Load the saved model panel."""
        return self.spark.read.parquet(self._path("panel"))

    def save_coefficients(self, terms: DataFrame) -> DataFrame:
        """Save a model's coefficients by descending magnitude, excluding the intercept."""
        sorted_df = terms.filter(F.col("feature") != INTERCEPT).orderBy(
            *importance_order()
        )
        return self._write(COEFFICIENTS, sorted_df)

    def save(self, table: ResultTable, pools: DataFrame) -> DataFrame:
        """Save a pool-level table, sorted by month and coupon."""
        return self._write(table, pools.orderBy(POOL_KEYS))

    def blank_out(self, *tables: ResultTable) -> None:
        """Truncate existing tables that this run has no rows for, so no stale results remain."""
        for table in filter(self.has, tables):
            self._write(table, create_local_dataframe(self.spark, [], table.schema))

    def has(self, table: ResultTable) -> bool:
        """Return whether the table has been saved."""
        return Location(self.spark, self._path(table.name)).exists()

    def load(self, table: ResultTable) -> DataFrame:
        """Load a saved table, matching columns by header and casting to the declared types."""
        raw_df = self.spark.read.csv(
            self._path(table.name), multiLine=True, **CSV_OPTIONS
        )
        require_columns(raw_df, table.required, f"The saved table {table.name!r}")
        return raw_df.selectExpr(
            [
                f"cast({name} as {table.types[name]}) as {name}"
                for name in get_existing_columns(raw_df, table.types)
            ]
        )

    def save_report(self, name: str, metrics: dict) -> None:
        """Save run metrics as a JSON report."""
        save_report(Location(self.spark, self.folder), name, metrics)

    def load_report(self, name: str) -> dict:
        """Load a finished run's report: ``summary``, ``panel_report`` or ``pools_report``."""
        self.require_finished()
        return load_report(Location(self.spark, self.folder), name)

    def _write(self, table: ResultTable, sorted_df: DataFrame) -> DataFrame:
        path = self._path(table.name)
        sorted_df.select(*table.types).write.csv(path, mode="overwrite", **CSV_OPTIONS)
        return self.spark.read.csv(path, table.schema, multiLine=True, **CSV_OPTIONS)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"
