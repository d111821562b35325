"""Null-preserving numeric helpers."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    non_nan = F.nanvl(value, F.lit(None))
    return F.nullif(F.nullif(non_nan, F.lit(math.inf)), F.lit(-math.inf))


def clip(value: Column, low: float = -math.inf, high: float = math.inf) -> Column:
    """Clip a value to [low, high]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def logistic(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1.0 / (1.0 + F.exp(-logit))


def bucketize(value: Column, edges: Sequence[float]) -> Column:
    """Assign a value to a right-inclusive bin between ascending `edges`, numbered from 1.0.

    Return null for values outside all bins.
    """
    bucket = F.when(value <= edges[0], None)
    for index, upper in enumerate(edges[1:], start=1):
        bucket = bucket.when(value <= upper, float(index))
    return bucket


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def to_fixed_point(value: Column, decimals: int) -> Column:
    """Scale by 10**decimals and round to an integer, with ties toward positive infinity."""
    return F.floor(value * 10.0**decimals + 0.5)
