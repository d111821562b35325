"""Loan-level profiles: prepayment rates by feature and summary statistics for the panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydown.functions.aggregates import count_positive, count_rows
from paydown.functions.months import month_key
from paydown.operators.distributions import assign_quantile_bins
from paydown.schemas import NUMERIC_FEATURES

SKETCHES_PER_MERGE = 256


def summarise_panel(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count, prepayment count and monthly prepayment rate, overall or per group."""
    counts = count_rows().alias("n_rows"), count_positive().alias("n_prepay")
    return _with_prepay_rate(panel.groupBy(*by).agg(*counts))


def rate_by_age(panel: DataFrame) -> DataFrame:
    """Compute the seasoning curve: the prepayment rate at each observed loan age."""
    return summarise_panel(panel.dropna(subset="age_m"), ["age_m"])


def rate_by_ltv_decile(panel: DataFrame) -> DataFrame:
    """Compute the prepayment rate per exact decile of original loan-to-value."""
    return _compute_rate_by_decile(panel, "ltv", decile="ltv_decile", short_name="ltv")


def rate_by_incentive_decile(panel: DataFrame) -> DataFrame:
    """Compute the refinancing curve: the prepayment rate per exact decile of rate incentive."""
    return _compute_rate_by_decile(
        panel, "refi_incentive", decile="inc_bin", short_name="incentive"
    )


def estimate_deciles(
    panel: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    sketch_size: int = 10_000,
) -> DataFrame:
    """Estimate decile edges for multiple non-null columns in a single pass using KLL sketches.

    At the default size the rank error is about 0.0001, and edges vary by that much between runs.
    Sketches are merged in two stages, so that no single task receives all of them.
    """
    merge_group = F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
    sketches = (
        F.kll_sketch_agg_double(name, sketch_size).alias(name) for name in features
    )
    merged_sketches = (
        panel.selectExpr([f"double({name}) as {name}" for name in features])
        .withColumn("group", merge_group)
        .groupBy("group")
        .agg(count_rows().alias("n_rows"), *sketches)
        .unpivot("n_rows", list(features), "feature", "sketch")
        .groupBy("feature")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
    )
    probabilities = F.lit([decile / 10 for decile in range(1, 10)])
    edges = F.posexplode(F.kll_sketch_get_quantile_double("sketch", probabilities))
    return merged_sketches.select(
        "feature", "n_rows", edges.alias("position", "edge")
    ).selectExpr("feature", "position + 1 as decile_no", "n_rows", "edge")


def estimate_distinct_loans(cleaned: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct loan counts per state and month, with subtotals and a grand total.

    Each row is added to one HyperLogLog sketch, and the totals are unions of those sketches.
    The standard error is under 1% at the default precision.
    """
    sketches = (
        cleaned.dropna(subset=["loan_id", "state", "act_period_dt"])
        .groupBy("state", "act_period_dt")
        .agg(
            count_rows().alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("loan_id"), precision_bits).alias("loans"),
        )
        .withColumn("year_month", month_key(F.col("act_period_dt")))
    )
    # The estimate of an unmerged sketch depends on insertion order. An extra union
    # makes it depend only on the set of loans.
    merged_sketch = F.hll_union(F.hll_union_agg("loans"), F.hll_union_agg("loans"))
    return sketches.cube("state", "year_month").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(merged_sketch).alias("approx_loans"),
    )


def _compute_rate_by_decile(
    panel: DataFrame, feature: str, decile: str, short_name: str
) -> DataFrame:
    binned_values = assign_quantile_bins(panel, feature, {"n_prepay": count_positive()})
    counts = binned_values.groupBy(F.col("quantile_bin").alias(decile)).agg(
        F.min(feature).alias(f"min_{short_name}"),
        F.max(feature).alias(f"max_{short_name}"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_prepay").alias("n_prepay"),
    )
    return _with_prepay_rate(counts)


def _with_prepay_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("prepay_rate", F.try_divide("n_prepay", "n_rows"))
