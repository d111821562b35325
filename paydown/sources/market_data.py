"""Load market rates and bond prices from any supported storage format."""

import logging

from pyspark.sql import DataFrame, SparkSession

from paydown.execution import create_local_dataframe
from paydown.operators.prices import unpivot_quotes
from paydown.schemas import MARKET_RATES_SCHEMA
from paydown.sources.filesystem import Location
from paydown.sources.raw_files import read_price_exports

log = logging.getLogger(__name__)

# The average US 30-year fixed mortgage rate in percent, January to December.
THIRTY_YEAR_RATES = {
    2022: (3.45, 3.76, 4.17, 4.98, 5.25, 5.70, 5.41, 5.22, 6.02, 6.90, 6.58, 6.27),
    2023: (6.09, 6.32, 6.42, 6.35, 6.57, 6.71, 6.78, 7.07, 7.18, 7.63, 7.44, 6.95),
}


def load_market_rates(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load rates from Parquet or a CSV file with a header, defaulting to the built-in rates."""
    if path is None:
        rates = (
            (f"{year}-{month:02}", rate)
            for year, monthly_rates in THIRTY_YEAR_RATES.items()
            for month, rate in enumerate(monthly_rates, start=1)
        )
        return create_local_dataframe(spark, rates, MARKET_RATES_SCHEMA)
    if path.endswith(".csv"):
        return spark.read.csv(
            path, MARKET_RATES_SCHEMA, header=True, enforceSchema=False
        )
    return spark.read.parquet(path)


def load_prices(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Load one price per quote and coupon, or return None if there is no data at `path`.

    The path may contain raw CSV exports, ingested prices, or a Parquet table of wide snapshots.
    """
    entries = Location(spark, path).listing() if path else []
    if not entries:
        return None
    if any(entry.name.endswith(".csv") for entry in entries):
        prices, undated_files = read_price_exports(spark, path)
        if n_undated := undated_files.count():
            log.warning(
                "%d exports have no Date heading; ingest-prices lists them", n_undated
            )
        return prices
    df = spark.read.parquet(path)
    return df if "coupon_bucket" in df.columns else unpivot_quotes(df)
