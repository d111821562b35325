"""Streaming aggregation of bond price snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydown.functions.aggregates import count_rows
from paydown.operators.prices import unpivot_quotes
from paydown.schemas import POOL_KEYS
from paydown.sources.keyed_table import KeyedTable
from paydown.streaming.jobs import StreamJob, commit_batches, get_table_path

_MONTHLY_PRICES_SCHEMA = (
    "year_month string, coupon_bucket double, n_quotes bigint, price double, low_price double, "
    "high_price double"
)


def keep_monthly_prices(quotes: DataFrame, folder: str) -> StreamJob:
    """Maintain the mean, minimum and maximum price for each month and coupon."""
    monthly_prices = (
        unpivot_quotes(quotes)
        .groupBy(POOL_KEYS)
        .agg(
            count_rows().alias("n_quotes"),
            F.avg("price").alias("price"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
    )
    table = KeyedTable(
        quotes.sparkSession, get_table_path(folder), _MONTHLY_PRICES_SCHEMA, POOL_KEYS
    )
    return commit_batches(monthly_prices, folder, table)
