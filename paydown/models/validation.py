"""Out-of-sample model validation and hyperparameter tuning."""

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paydown.execution import create_local_dataframe
from paydown.functions.constants import constant_array
from paydown.functions.numeric import to_fixed_point
from paydown.models.encoding import Design
from paydown.models.logistic import FitResult, TrainingSpec, fit_many
from paydown.models.periods import Period, split_name
from paydown.models.scoring import (
    LogisticModel,
    score_by_model_index,
    score_with_each_model,
)
from paydown.operators.curves import SCORE_DECIMALS, compute_roc_auc

LOG10_C_GRID = (-4, -3, -2, -1, 0)


class Fold(NamedTuple):
    """A walk-forward fold. ``fit`` is None unless the training period contains both classes."""

    start: dt.date
    train: Period
    test: Period
    fit: FitResult | None


def period_auc(panel: DataFrame, model: LogisticModel, period: Period) -> float | None:
    """Return the model's exact AUC for a period, or None if either class is missing."""
    if not period.has_both_labels:
        return None
    return (
        compute_roc_auc(
            model.score(panel.filter(period.holds_row())), F.col("smm_pred")
        )
        .first()
        .auc
    )


def holdout_auc(design: Design, model: LogisticModel) -> DataFrame:
    """Return one row with the time-based split sizes and the exact train and test AUC."""
    train, test = design.period.split()
    scored_df = model.score(design.panel).withColumn("is_train", train.holds_row())
    is_train, auc = F.col("is_train"), F.col("auc")
    return compute_roc_auc(scored_df, F.col("smm_pred"), ["is_train"]).select(
        F.lit(train.n_rows).cast("bigint").alias("n_train"),
        F.lit(test.n_rows).cast("bigint").alias("n_test"),
        F.lit(test.n_positive).cast("bigint").alias("n_test_positive"),
        F.lit(len(design.encoding.names)).alias("n_features"),
        F.max(F.when(is_train, auc)).alias("train_auc"),
        F.max(F.when(~is_train, auc)).alias("test_auc"),
    )


def compare_models(panel: DataFrame, models: Mapping[str, LogisticModel]) -> DataFrame:
    """Compute mean score, Brier score and exact AUC per model and split of a materialized panel."""
    train, _ = Period.of(panel).split()
    score = F.col("smm_pred")
    return compute_roc_auc(
        score_with_each_model(
            panel.withColumn("split_name", split_name(train)), models
        ),
        to_fixed_point(score, SCORE_DECIMALS),
        by=["model_name", "split_name"],
        means={"mean_score": score, "brier": (score - F.col("y_next")) ** 2},
    )


def penalty_search(design: Design, log10_cs: Sequence[int] = LOG10_C_GRID) -> DataFrame:
    """Grid-search regularization strength, validating on the later training months only.

    ``is_best`` marks the highest validation AUC, with ties going to the strongest regularization.
    """
    fit_period, validation_period = design.train.split()
    fit_period.require_both_labels("fit rows")
    fits = fit_many(
        design, [TrainingSpec(fit_period, 10.0**log10_c) for log10_c in log10_cs]
    )

    candidates = F.posexplode(constant_array(log10_cs, "int")).alias(
        "model_no", "log10_c"
    )
    validation_df = design.panel.filter(validation_period.holds_row()).select(
        "*", candidates
    )
    scored_df = score_by_model_index(
        validation_df, [fit.model for fit in fits], F.col("model_no")
    )
    auc_df = compute_roc_auc(scored_df, F.col("smm_pred"), ["log10_c"])
    results_df = create_local_dataframe(
        design.panel.sparkSession,
        (
            (
                log10_c,
                fit_period.n_rows,
                validation_period.n_rows,
                fit.objective_per_row,
            )
            for log10_c, fit in zip(log10_cs, fits, strict=True)
        ),
        "log10_c int, n_fit bigint, n_validation bigint, objective_per_row double",
    ).join(auc_df.selectExpr("log10_c", "auc as validation_auc"), "log10_c", "left")
    rank_window = Window.orderBy(F.desc_nulls_last("validation_auc"), "log10_c")
    return results_df.withColumn("is_best", F.row_number().over(rank_window) == 1)


def half_year(date: dt.date) -> dt.date:
    """Return the first day of the half-year containing `date`."""
    return dt.date(date.year, 1 if date.month <= 6 else 7, 1)


def walk_forward(design: Design, start_of: Callable[[dt.date], dt.date]) -> list[Fold]:
    """Build expanding-window folds, refitting on all prior data for each period after the first."""
    test_periods = list(design.period.grouped(start_of).items())[1:]
    train_periods = {start: design.period.before(start) for start, _ in test_periods}
    specs = {
        start: TrainingSpec(train)
        for start, train in train_periods.items()
        if train.has_both_labels
    }
    fits = dict(zip(specs, fit_many(design, list(specs.values())), strict=True))
    return [
        Fold(start, train_periods[start], test, fits.get(start))
        for start, test in test_periods
    ]


def score_out_of_sample(
    panel: DataFrame, folds: Sequence[Fold], prior_corrected: bool = False
) -> DataFrame:
    """Score each fitted fold's test rows with that fold's model, and add its ``fold_start``.

    With `prior_corrected`, each model is shifted by the log odds of its training data.
    """
    fitted_folds = [fold for fold in folds if fold.fit]
    models = [
        f.fit.model.shifted(f.train.log_odds if prior_corrected else 0.0)
        for f in fitted_folds
    ]
    assignments = (
        (month.start, fold.start, model_index)
        for model_index, fold in enumerate(fitted_folds)
        for month in fold.test.months
    )
    fold_lookup_df = create_local_dataframe(
        panel.sparkSession,
        assignments,
        "act_period_dt date, fold_start date, model_no int",
    )
    test_df = panel.join(F.broadcast(fold_lookup_df), "act_period_dt")
    return score_by_model_index(test_df, models, F.col("model_no"))


def walk_forward_auc(design: Design) -> DataFrame:
    """Refit before each half-year and compute the out-of-sample AUC for that half-year."""
    folds = walk_forward(design, half_year)
    auc_df = compute_roc_auc(
        score_out_of_sample(design.panel, folds), F.col("smm_pred"), ["fold_start"]
    )
    return create_local_dataframe(
        design.panel.sparkSession,
        (
            (start, train.n_rows, train.n_positive, test.n_rows, test.n_positive)
            + (fit and fit.objective_per_row,)
            for start, train, test, fit in folds
        ),
        "fold_start date, n_train bigint, n_train_positive bigint, n_test bigint, "
        "n_test_positive bigint, objective_per_row double",
    ).join(auc_df.selectExpr("fold_start", "auc as test_auc"), "fold_start", "left")
