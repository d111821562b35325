"""Distributed histograms, kernel density estimates and exact quantile binning."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydown.functions.aggregates import count_rows, stddev_or_null
from paydown.functions.numeric import flag
from paydown.operators.ordering import compute_cumulative_counts


@dataclass(frozen=True)
class Distribution:
    """A column's non-null values and the statistics that determine bin edges and bandwidth."""

    values: DataFrame
    n: int
    low: float
    high: float
    deviation: float
    bins: int

    @classmethod
    def of(cls, df: DataFrame, value: Column, n_bins: int = 40) -> Distribution:
        """Compute a column's summary statistics. `df` is rescanned later, so it should be materialized.

        The range of a constant column is padded by 0.5 on each side.
        """
        values_df = df.select(value.cast("double").alias("value")).dropna()
        stats_df = values_df.agg(
            count_rows(), F.min("value"), F.max("value"), stddev_or_null("value")
        )
        n, low, high, stddev = stats_df.fillna(0).first()
        padding = 0.5 if low == high else 0.0
        return cls(values_df, n, low - padding, high + padding, stddev, n_bins)

    @property
    def bin_width(self) -> float:
        """The width of each histogram bin."""
        return (self.high - self.low) / self.bins

    def histogram(self) -> DataFrame:
        """Return the ``count`` per bin, including empty bins. Only the last bin is right-closed."""
        value, bin_no = F.col("value"), F.col("bin_no")
        estimated_bin = F.floor((value - self.low) / self.bin_width)
        # Rounding can leave a value on an edge off by one bin, so correct against the output edges.
        corrected_bin = (
            estimated_bin
            - flag(value < self._grid(estimated_bin, self.bins))
            + flag(value >= self._grid(estimated_bin + 1, self.bins))
        )
        binned_df = self.values.select(
            F.least(corrected_bin, F.lit(self.bins - 1)), F.lit(1)
        )
        all_bins_df = self.values.sparkSession.range(
            0, self.bins if self.n else 0, numPartitions=1
        )
        counts_df = (
            all_bins_df.select(F.col("id").alias("bin_no"), F.lit(0).alias("count"))
            .union(binned_df)
            .groupBy(bin_no.cast("int").alias("bin_no"))
            .agg(F.sum("count").alias("count"))
        )
        return counts_df.select(
            "bin_no",
            self._grid(bin_no, self.bins).alias("bin_low"),
            self._grid(bin_no + 1, self.bins).alias("bin_high"),
            "count",
        )

    def density(self, n_points: int = 200) -> DataFrame:
        """Compute a Gaussian KDE using Scott's rule, both as a density and scaled to histogram counts.

        The result is empty if there are fewer than two distinct values.
        """
        values_df = self.values if self.deviation else self.values.limit(0)
        bandwidth = self.deviation * self.n**-0.2 if self.deviation else 1.0
        grid_point = self._grid(F.col("point_no"), n_points - 1)
        distance = (grid_point - F.col("value")) / bandwidth
        raw_density = F.avg(F.exp(-0.5 * distance * distance)) / (
            bandwidth * math.sqrt(2 * math.pi)
        )
        density = F.when(raw_density >= 1e-12, raw_density).otherwise(0.0)
        return (
            values_df.withColumn(
                "point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
            )
            .groupBy("point_no")
            .agg(
                grid_point.alias("place"),
                density.alias("density"),
                (density * (self.n * self.bin_width)).alias("scaled_count"),
            )
        )

    def _grid(self, index: Column, n_steps: int) -> Column:
        grid_point = self.low + index * ((self.high - self.low) / n_steps)
        return F.when(index == n_steps, self.high).otherwise(grid_point)


def assign_quantile_bins(
    df: DataFrame, value_col: str, aggs: Mapping[str, Column], n_bins: int = 10
) -> DataFrame:
    """Return each distinct value with its exact ``quantile_bin``, ``n_rows`` and the given `aggs`.

    The bin is the number of quantile edges strictly below the value, so equal values share a bin
    and duplicate edges leave some bin numbers unused.

    The edges are never computed explicitly. Edge k is the sorted value at index
    ``k * (n - 1) / n_bins``, and is below a value exactly when ``n_rows_below`` exceeds that index.
    """
    cumulative_df = compute_cumulative_counts(
        df, value_col, {"n_rows": count_rows(), **aggs}
    )
    edges_below_sql = f"(n_rows_below * {n_bins} - 1) div (n_rows_total - 1)"
    bin_no = F.expr(f"case when n_rows_below > 0 then {edges_below_sql} else 0 end")
    return cumulative_df.withColumn("quantile_bin", bin_no.cast("int"))
