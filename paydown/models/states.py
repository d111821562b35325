"""Per-state logistic models and calibration offsets. All states are fitted in the same passes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydown.execution import broadcast_if_small, materialize
from paydown.functions.aggregates import count_positive, count_rows
from paydown.functions.numeric import logistic
from paydown.models.encoding import Design, standardized_numbers
from paydown.models.per_group import fit_per_group
from paydown.models.periods import Period

STATE_MODEL_FEATURES = ("refi_incentive", "burnout_months", "age_m")

_BOTH_LABELS = "n_positive > 0 and n_positive < n_rows"


def fit_state_models(panel_df: DataFrame, c: float = 1.0) -> DataFrame:
    """Fit an incentive, burnout and age model per state on a materialized panel's training rows.

    Class weights are balanced per state, but feature scaling is shared so that coefficients are
    comparable. A state with only one label is returned with null coefficients.
    """
    design = Design.of(panel_df, STATE_MODEL_FEATURES, categories=())
    train_df = panel_df.filter(design.train.holds_row())
    counts_df = _label_counts(train_df)
    weights_df = counts_df.filter(_BOTH_LABELS).selectExpr(
        "state",
        "n_rows / (2 * n_positive) as positive_weight",
        "n_rows / (2 * (n_rows - n_positive)) as negative_weight",
    )
    features = standardized_numbers(design.encoding, design.scaling(design.train))
    fits_df = fit_per_group(train_df, weights_df, "state", features, penalty=1 / c)
    return counts_df.join(fits_df, "state", "left").selectExpr(
        *counts_df.columns,
        "b0 as intercept",
        "b1 as coef_incentive",
        "b2 as coef_burnout",
        "b3 as coef_age",
        "objective / n_rows as objective_per_row",
    )


def calibrate_state_offsets(scored_df: DataFrame) -> DataFrame:
    """Compute the per-state logit offset that makes predicted prepayments match actual ones.

    Uses the training rows of a materialized, scored panel. The offset is the intercept of an
    unweighted logistic regression with the existing logit held fixed. It is null for a state with
    only one label.
    """
    train, _ = Period.of(scored_df).split()
    train_df = scored_df.filter(train.holds_row()).dropna(subset="state")
    weights_df = _label_counts(train_df).filter(_BOTH_LABELS)
    weights_df = weights_df.selectExpr(
        "state", "1D as positive_weight", "1D as negative_weight"
    )
    fits_df = fit_per_group(
        train_df, weights_df, "state", offset="logit", tolerance=1e-19
    )
    offsets_df = broadcast_if_small(fits_df.selectExpr("state", "b0 as logit_offset"))
    return (
        train_df.join(offsets_df, "state", "left")
        .groupBy("state")
        .agg(
            count_rows().alias("n_rows"),
            F.avg("y_next").alias("smm_actual"),
            F.avg(logistic(F.col("logit"))).alias("smm_before"),
            F.max("logit_offset").alias("logit_offset"),
            F.avg(logistic(F.col("logit") + F.col("logit_offset"))).alias("smm_after"),
        )
    )


def _label_counts(df: DataFrame) -> DataFrame:
    count_aggs = count_rows().alias("n_rows"), count_positive().alias("n_positive")
    return materialize(df.dropna(subset="state").groupBy("state").agg(*count_aggs))
