"""Loan-level ranking and calibration metrics, exact unless stated otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paydown.execution import materialize
from paydown.functions.aggregates import count_positive, count_rows, alias_columns
from paydown.functions.numeric import flag, to_fixed_point
from paydown.operators.distributions import assign_quantile_bins
from paydown.operators.ordering import SLICE_COLUMN, compute_cumulative_counts

# Scores equal to this many decimals differ only by floating-point error and are treated as ties.
SCORE_DECIMALS = 9


def compute_roc_auc(
    scored_df: DataFrame,
    score: Column,
    by: Sequence[str] = (),
    means: dict[str, Column] | None = None,
) -> DataFrame:
    """Compute the exact ROC AUC of `score` per group.

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counting half. Pairs
    are never enumerated: they are counted from the cumulative negatives within each slice and in
    the preceding slices. Also returns ``n_rows``, ``n_positive`` and the mean of each expression in
    `means`, computed in the same pass.
    """
    means = means or {}
    aggs = _build_label_count_aggs() | {
        name: F.sum(value) for name, value in means.items()
    }
    keyed_df = scored_df.withColumn("level", score)
    cumulative_df = compute_cumulative_counts(
        keyed_df, "level", aggs, by, within_slices=True
    )
    slice_totals_df = cumulative_df.groupBy(*by, SLICE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in aggs),
        _pairs(F.col("negatives_below") + F.col("negatives") / 2).alias("pairs_within"),
    )
    preceding_negatives = F.sum("negatives").over(
        Window.partitionBy(*by).orderBy(SLICE_COLUMN)
    ) - F.col("negatives")
    slice_totals_df = slice_totals_df.withColumn(
        "negatives_earlier", preceding_negatives.cast("double")
    )
    n_rows = F.sum(F.col("positives") + F.col("negatives"))
    return slice_totals_df.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        F.sum("positives").alias("n_positive"),
        *((F.sum(name) / n_rows).alias(name) for name in means),
        _compute_pair_fraction(F.col("negatives_earlier"), F.sum("pairs_within")).alias(
            "auc"
        ),
    )


def approx_auc(
    scored_df: DataFrame,
    by: Sequence[str],
    tolerance: float = 0.002,
    bins_per_logit: int = 1024,
) -> DataFrame:
    """Approximate the ROC AUC of ``smm_pred`` within `tolerance`, shuffling bins instead of rows.

    Only pairs in the same score bin can be miscounted, which gives an error bound per group. Groups
    whose bound exceeds `tolerance` (small groups or tightly clustered scores) fall back to
    `compute_roc_auc`. The input is scanned twice, so it should be materialized.
    """
    score = F.col("smm_pred")
    # The epsilon keeps the logit finite for scores of exactly 0 and 1, bounding the number of bins.
    logit = F.log(score + 1e-300) - F.log(1 - score + 1e-300)
    binned_df = scored_df.dropna(subset=list(by)).withColumn(
        "cell", F.floor(logit * bins_per_logit)
    )
    bin_counts_df = binned_df.groupBy(*by, "cell").agg(
        *alias_columns(_build_label_count_aggs())
    )
    negatives_below = F.sum("negatives").over(
        Window.partitionBy(*by).orderBy("cell")
    ) - F.col("negatives")
    estimates_df = (
        bin_counts_df.withColumn("negatives_below", negatives_below)
        .groupBy(*by)
        .agg(
            F.sum(F.col("positives") + F.col("negatives")).alias("n_rows"),
            F.sum("positives").alias("n_positive"),
            _compute_pair_fraction(
                F.col("negatives_below") + F.col("negatives") / 2
            ).alias("estimate"),
            _compute_pair_fraction(F.col("negatives") / 2).alias("worst_error"),
        )
    )
    estimates_df = materialize(estimates_df)
    fallback_keys_df = estimates_df.filter(F.col("worst_error") > tolerance).select(*by)
    exact_df = compute_roc_auc(
        binned_df.join(fallback_keys_df, list(by), "left_semi"), score, by
    ).select(*by, "auc")
    return estimates_df.join(exact_df, list(by), "left").select(
        *by, "n_rows", "n_positive", F.coalesce("auc", "estimate").alias("approx_auc")
    )


def compute_threshold_curves(scored_df: DataFrame, decimals: int = 6) -> DataFrame:
    """Compute ROC and precision-recall points per ``threshold`` (fixed-point, `decimals` places)."""
    thresholds_df = scored_df.withColumn(
        "threshold", to_fixed_point(F.col("smm_pred"), decimals)
    )
    tp = _count_at_or_above_threshold("positives")
    fp = _count_at_or_above_threshold("negatives")
    return compute_cumulative_counts(
        thresholds_df, "threshold", _build_label_count_aggs()
    ).select(
        "threshold",
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        F.try_divide(tp, "positives_total").alias("tpr"),
        F.try_divide(fp, "negatives_total").alias("fpr"),
        (tp / (tp + fp)).alias("precision"),
    )


def compute_decile_lift(scored_df: DataFrame) -> DataFrame:
    """Compute calibration, lift and cumulative gain (from the top) per exact score decile."""
    keyed_df = scored_df.withColumn(
        "level", to_fixed_point(F.col("smm_pred"), SCORE_DECIMALS)
    )
    aggs = {"n_prepay": count_positive(), "score": F.sum("smm_pred")}
    binned_df = assign_quantile_bins(keyed_df, "level", aggs)
    n_rows = F.sum("n_rows")
    n_prepay = F.sum("n_prepay")
    n_prepay_total = F.max("n_prepay_total")
    return binned_df.groupBy(F.col("quantile_bin").alias("score_decile")).agg(
        n_rows.alias("n_rows"),
        n_prepay.alias("n_prepay"),
        (F.sum("score") / n_rows).alias("mean_score"),
        (n_prepay / n_rows).alias("prepay_rate"),
        F.try_divide(n_prepay / n_rows, n_prepay_total / F.max("n_rows_total")).alias(
            "lift"
        ),
        F.try_divide(
            F.max(_count_at_or_above_threshold("n_prepay")), n_prepay_total
        ).alias("captured_share"),
    )


def compute_calibration_curve(
    df: DataFrame, label: Column, score: Column, n_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed positive rate in equal-width, right-closed bins."""
    bin_no = sum((flag(score > edge / n_bins) for edge in range(1, n_bins)), F.lit(0))
    return df.groupBy(bin_no.alias("bin_no")).agg(
        count_rows().alias("count"),
        F.avg(score).alias("mean_score"),
        F.avg(label).alias("observed_share"),
    )


def _build_label_count_aggs() -> dict[str, Column]:
    return {"positives": count_positive(), "negatives": F.expr("count_if(y_next = 0)")}


def _count_at_or_above_threshold(count_col: str) -> Column:
    """Return the total of `count_col` over scores at or above the current one."""
    return F.col(f"{count_col}_total") - F.col(f"{count_col}_below")


def _pairs(negatives_per_positive: Column) -> Column:
    return F.sum(F.col("positives") * negatives_per_positive)


def _compute_pair_fraction(
    negatives_per_positive: Column, additional_pairs: Column | int = 0
) -> Column:
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(_pairs(negatives_per_positive) + additional_pairs, total_pairs)
