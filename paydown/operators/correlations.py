"""Compute pairwise column correlations in a single pass."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paydown.functions.numeric import clip
from paydown.schemas import NUMERIC_FEATURES

_FEATURE_PAIR_KEYS = ["feature_a", "feature_b"]
_PARTITION_MOMENTS_SCHEMA = (
    "feature_a string, feature_b string, n bigint, mean_a double, mean_b double, "
    "product_aa double, product_ab double, product_bb double"
)


def compute_correlations(
    panel: DataFrame, columns: Sequence[str] = (*NUMERIC_FEATURES, "y_next")
) -> DataFrame:
    """Compute the Pearson correlation of each column pair, or null if either column is constant.

    The columns must not contain nulls. Hundreds of ``corr`` aggregates would exceed codegen limits,
    so each partition is reduced to a matrix of centred cross-products, which Spark then merges.
    """
    n = F.col("n")
    pair_window = Window.partitionBy(_FEATURE_PAIR_KEYS)

    def compute_mean_offset(suffix: str) -> Column:
        """Return the partition mean minus the global mean, or exactly 0 if all means are equal."""
        mean = F.when(n > 0, F.col(f"mean_{suffix}"))
        global_mean = F.try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )
        means_differ = F.min(mean).over(pair_window) < F.max(mean).over(pair_window)
        return F.when(means_differ, mean - global_mean).otherwise(0.0)

    def merge_moments(left: str, right: str) -> Column:
        return F.expr(
            f"sum(product_{left}{right} + n * offset_{left} * offset_{right})"
        )

    corr = F.try_divide(
        merge_moments("a", "b"),
        F.sqrt(merge_moments("a", "a")) * F.sqrt(merge_moments("b", "b")),
    )
    return (
        _compute_partition_moments(panel, sorted(columns))
        .withColumns(
            {"offset_a": compute_mean_offset("a"), "offset_b": compute_mean_offset("b")}
        )
        .groupBy(_FEATURE_PAIR_KEYS)
        .agg(F.sum(n).alias("n_rows"), clip(corr, -1.0, 1.0).alias("correlation"))
    )


def _compute_partition_moments(panel: DataFrame, columns: list[str]) -> DataFrame:
    """Compute the row count, means and centred cross-products per partition and column pair."""
    feature_names = np.array(columns)
    n_cols = len(columns)
    a, b = np.triu_indices(n_cols, k=1)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n = 0
        origin = np.zeros(n_cols)
        sums = np.zeros(n_cols)
        products = np.zeros((n_cols, n_cols))
        for batch in filter(len, batches):
            values = batch["values"].flatten().to_numpy().reshape(-1, n_cols)
            # Shift by the first row to avoid catastrophic cancellation and keep constants at exactly 0.
            origin = origin if n else values[0].copy()
            values = values - origin
            n = n + len(batch)
            sums = sums + values.sum(0)
            products = products + values.T @ values
        shifted_means = sums / max(n, 1)
        means = origin + shifted_means
        centred_products = products - np.outer(sums, shifted_means)
        yield pa.record_batch(
            {
                "feature_a": feature_names[a],
                "feature_b": feature_names[b],
                "n": np.full(len(a), n),
                "mean_a": means[a],
                "mean_b": means[b],
                "product_aa": centred_products[a, a],
                "product_ab": centred_products[a, b],
                "product_bb": centred_products[b, b],
            }
        )

    # Add an empty partition so every pair is emitted even if the panel has no partitions.
    empty_df = panel.sparkSession.range(0, 1, numPartitions=1).filter("id < 0")
    vectors_df = panel.select(F.array(*columns).cast("array<double>").alias("values"))
    return vectors_df.union(empty_df.select(F.array("id"))).mapInArrow(
        aggregate_batches, _PARTITION_MOMENTS_SCHEMA
    )
