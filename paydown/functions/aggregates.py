"""Aggregate expressions shared across reports."""

from collections.abc import Mapping

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def count_rows() -> Column:
    """Count all rows."""
    return F.count(F.lit(1))


def count_positive() -> Column:
    """Count rows with a positive prepayment label."""
    return F.expr("count_if(y_next = 1)")


def stddev_or_null(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Return the sample standard deviation, or null if there are fewer than two distinct values.

    Constant columns are detected by comparing min and max, because floating-point error can give
    them a tiny nonzero deviation that would inflate any ratio using it.
    """
    aggs = F.min(value), F.max(value), F.stddev_samp(value)
    min_value, max_value, stddev = (
        aggs if window is None else (agg.over(window) for agg in aggs)
    )
    return F.when(min_value < max_value, stddev)


def correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant."""
    is_complete = F.isnotnull(x_col) & F.isnotnull(y_col)
    x = F.when(is_complete, F.col(x_col))
    y = F.when(is_complete, F.col(y_col))
    corr = F.try_divide(F.covar_samp(x, y), stddev_or_null(x) * stddev_or_null(y))
    return F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)
