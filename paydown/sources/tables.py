"""Read the input tables in a data folder, each stored as ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paydown import schemas


@dataclass(frozen=True)
class TableReader:
    """Reads the input tables in a data folder.

    Schemas are inferred for loan and quote tables, because the rules depend on which columns are
    present. The other tables have fixed schemas, and declaring them avoids a schema inference job.
    """

    spark: SparkSession
    folder: str

    def loan_tape(self) -> DataFrame:
        """Read the staged loan-months, with all fields as strings."""
        return self._read("loan_tape")

    def tape_updates(self) -> DataFrame:
        """Read the feed of new and corrected loan-months, in wide format."""
        return self._read("tape_updates")

    def tape_lines(self) -> DataFrame:
        """Read the lines of the raw quarterly loan files."""
        return self._read("tape_lines", schemas.TAPE_LINES_SCHEMA)

    def price_quotes(self) -> DataFrame:
        """Read the bond price snapshots, with one column per coupon."""
        return self._read("price_quotes")

    def price_lines(self) -> DataFrame:
        """Read the lines of the raw price exports."""
        return self._read("price_lines", schemas.PRICE_LINES_SCHEMA)

    def market_rates(self) -> DataFrame:
        """Read the prevailing 30-year mortgage rate for each month."""
        return self._read("market_rates", schemas.MARKET_RATES_SCHEMA)

    def model_terms(self) -> DataFrame:
        """Read the terms of the stored logistic regression models."""
        return self._read("model_terms", schemas.MODEL_TERMS_SCHEMA)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str | None = None) -> DataFrame:
        return self.spark.read.load(self.path(name), format="parquet", schema=schema)
