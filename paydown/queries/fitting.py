"""Prepare, fit and validate prepayment models on the panel."""

from pyspark.sql import DataFrame, SparkSession

from paydown.execution import materialize
from paydown.models import encoding, forest, incentive_curve, states, validation
from paydown.models.logistic import fit_logistic
from paydown.models.periods import split_name, split_summary
from paydown.models.scoring import rank_coefficients
from paydown.queries.inputs import Inputs, create_scratch_results

_ROW_KEYS = ("row_id", "loan_id", "year_month")


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the time-based train/test split and the training set's class weights."""
    return split_summary(Inputs(spark, folder).panel())


def feature_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training-set scaling parameters of each feature, including dummy variables."""
    design = Inputs(spark, folder).design()
    return encoding.scaling_table(design, design.train)


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each panel row's standardised features, train/test assignment and sample weight."""
    design = Inputs(spark, folder).design("row_id")
    return encoding.training_matrix(design, design.train)


def fit_logistic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic regression on the training set and return its ranked coefficients."""
    design = Inputs(spark, folder).design()
    coefficients = fit_logistic(design, design.train).to_table(spark)
    create_scratch_results(spark).save_coefficients(coefficients)
    return rank_coefficients(coefficients)


def fitted_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model and predict prepayment probabilities for both training and test rows."""
    design = Inputs(spark, folder).design(*_ROW_KEYS)
    scored = fit_logistic(design, design.train).score(design.panel)
    return scored.select(
        *_ROW_KEYS, split_name(design.train).alias("split_name"), "y_next", "smm_pred"
    )


def fitted_model_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model on the training months and compute its out-of-time holdout AUC."""
    design = Inputs(spark, folder).design()
    return validation.holdout_auc(design, fit_logistic(design, design.train))


def walk_forward_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the AUC for each half-year, refitting the model on all earlier data."""
    return validation.walk_forward_auc(Inputs(spark, folder).design())


def penalty_search(spark: SparkSession, folder: str) -> DataFrame:
    """Compare five regularisation strengths on a validation split of the training months."""
    return validation.penalty_search(Inputs(spark, folder).design())


def fit_state_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one model per state on refinancing incentive, burnout and loan age."""
    panel = Inputs(spark, folder).panel()
    features_df = panel.select(
        "act_period_dt", "y_next", "state", *states.STATE_MODEL_FEATURES
    )
    return states.fit_state_models(materialize(features_df))


def fit_incentive_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the refinancing S-curve on the training set."""
    features_df = (
        Inputs(spark, folder)
        .panel()
        .select("act_period_dt", "y_next", "refi_incentive")
    )
    return incentive_curve.fit_incentive_curve(materialize(features_df))


def nonlinear_challenger_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a random forest on the training set and score the test set."""
    panel = Inputs(spark, folder).stored_features(*_ROW_KEYS)
    return forest.train_and_score_challenger(panel).select(
        *_ROW_KEYS, "y_next", "score"
    )
