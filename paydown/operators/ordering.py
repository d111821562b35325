"""Distributed ranks and cumulative sums using deterministic range partitioning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from paydown.execution import materialize, compute_slice_count, small_scans
from paydown.functions.aggregates import count_rows, alias_columns
from paydown.functions.constants import constant_array

SLICE_COLUMN = "slice_no"

SAMPLED_KEYS_PER_SLICE = 20
MIN_SAMPLED_KEYS = 1_000
MIN_VALUES_PER_SLICE = 50_000


def sample_keys(
    df: DataFrame,
    key: Column,
    unique_key_columns: Sequence[str],
    n_rows: int,
    n_slices: int,
) -> list:
    """Sample keys for choosing range boundaries. The sample size scales with slices, not rows.

    Rows are selected by a hash of `unique_key_columns`, so retries return the same sample.
    """
    row_hash = F.xxhash64(F.lit(SLICE_COLUMN), *unique_key_columns)
    stride = max(n_rows // max(n_slices * SAMPLED_KEYS_PER_SLICE, MIN_SAMPLED_KEYS), 1)
    return [
        value for (value,) in df.filter(row_hash % stride == 0).select(key).collect()
    ]


def pick_range_boundaries(sorted_keys: Sequence, n_slices: int) -> list:
    """Return the boundaries that split a sorted sample into `n_slices` equal-sized ranges."""
    if not sorted_keys:
        return []
    return [sorted_keys[i * len(sorted_keys) // n_slices] for i in range(1, n_slices)]


def with_slice_number(
    df: DataFrame, key: Column, boundaries: Sequence, key_type: str
) -> DataFrame:
    """Add each row's slice number: the count of sorted `boundaries` at or below its key.

    The boundaries are literals, so the assignment is deterministic across task retries and jobs,
    which ``repartitionByRange`` does not guarantee. The binary search is unrolled into one
    projection per step, because a higher-order function would fall back to interpreted evaluation.
    """
    slice_no = F.col(SLICE_COLUMN)
    slice_key = F.col("slice_key")
    df = df.withColumns({"slice_key": key.cast(key_type), SLICE_COLUMN: F.lit(0)})
    for power in reversed(range(len(boundaries).bit_length())):
        step = 2**power
        midpoints = constant_array(boundaries[step - 1 :: 2 * step], key_type)
        in_upper_half = slice_key >= F.get(midpoints, F.shiftright(slice_no, power + 1))
        df = df.withColumn(
            SLICE_COLUMN, F.when(in_upper_half, slice_no + step).otherwise(slice_no)
        )
    # The generator blocks predicate pushdown. Without it, Spark would push a filter on the slice
    # number through every step, tripling the size of the expression each time.
    return df.drop("slice_key").withColumn(SLICE_COLUMN, F.explode(F.array(slice_no)))


def compute_cumulative_counts(
    df: DataFrame,
    value_column: str,
    aggregates: Mapping[str, Column],
    by: Sequence[str] = (),
    within_slices: bool = False,
) -> DataFrame:
    """Compute exact cumulative counts per `by` group and distinct value of a numeric column.

    `aggregates` maps names to additive aggregates. Each produces three columns: ``<name>`` for the
    current value, ``<name>_below`` for the group's smaller values and ``<name>_total`` for the
    whole group. Rows with a missing value or group key are dropped.

    To avoid skew from frequent values or large groups, equal values are aggregated before the
    shuffle and the cumulative sums are computed per slice (a range partition of the values).

    Adding the offsets from preceding slices takes a second pass over the values. Callers that
    aggregate each slice to one row can set `within_slices` and add the offsets themselves. The
    result then keeps `SLICE_COLUMN`, resets ``<name>_below`` in each slice and omits the totals.
    """
    value_counts = df.groupBy(*by, value_column).agg(*alias_columns(aggregates))
    observation = Observation()
    # Keep scan partitions small: each task holds all its distinct values, and scores rarely repeat.
    with small_scans(df.sparkSession):
        materialized = materialize(
            value_counts.observe(observation, count_rows().alias("n_values"))
        )
    # Filtering any earlier would make Spark compute a derived value, such as a score, twice.
    valid_counts = materialized.dropna(subset=[*by, value_column])
    n_values = observation.get["n_values"]
    n_slices = compute_slice_count(df.sparkSession, n_values, MIN_VALUES_PER_SLICE)
    if n_slices == 1 and not within_slices:
        return valid_counts.withColumns(
            _build_preceding_sums(aggregates, by, value_column)
            | _build_group_totals(aggregates, by)
        )

    key = F.col(value_column).cast("double")
    sample = (
        sample_keys(valid_counts, key, [*by, value_column], n_values, n_slices)
        if n_slices > 1
        else []
    )
    sliced = with_slice_number(
        valid_counts, key, pick_range_boundaries(sorted(sample), n_slices), "double"
    )
    local_sums = _build_preceding_sums(aggregates, [*by, SLICE_COLUMN], value_column)
    if within_slices:
        # Partition by ID, since hash partitioning would put several slices in the same task.
        partitioned = (
            sliced.repartitionById(n_slices, SLICE_COLUMN) if n_slices > 1 else sliced
        )
        return partitioned.withColumns(local_sums)

    slice_totals = sliced.groupBy(*by, SLICE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in aggregates)
    )
    offsets = F.struct(
        *alias_columns(_build_preceding_sums(aggregates, by, SLICE_COLUMN))
    )
    slice_totals = slice_totals.withColumns(
        {"earlier_slices": offsets} | _build_group_totals(aggregates, by)
    )
    return (
        sliced.withColumns(local_sums)
        .join(slice_totals.drop(*aggregates), [*by, SLICE_COLUMN])
        .withColumns(
            {name: F.col(name) + F.col(f"earlier_slices.{name}") for name in local_sums}
        )
        .drop("earlier_slices", SLICE_COLUMN)
    )


def _build_preceding_sums(
    aggregates: Mapping[str, Column], by: Sequence[str], order_by: str
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        f"{name}_below": F.zeroifnull(F.sum(name).over(window)) for name in aggregates
    }


def _build_group_totals(
    aggregates: Mapping[str, Column], by: Sequence[str]
) -> dict[str, Column]:
    return {
        f"{name}_total": F.sum(name).over(Window.partitionBy(*by))
        for name in aggregates
    }
