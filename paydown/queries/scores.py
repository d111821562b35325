"""Score the panel with the stored models, evaluate the scores and forecast prepayments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paydown.execution import materialize
from paydown.models import scenarios, scoring, states, validation
from paydown.models.periods import Period
from paydown.operators import curves
from paydown.operators.cleaning import clean_loans
from paydown.operators.outcomes import get_exited_loans
from paydown.operators.pools import with_coupon_bucket
from paydown.queries.inputs import BALANCED, Inputs


def score_loan_months(spark: SparkSession, folder: str) -> DataFrame:
    """Score each panel row with the monthly model and add its coupon bucket."""
    return with_coupon_bucket(Inputs(spark, folder).scored()).select(
        "row_id",
        "loan_id",
        "year_month",
        "coupon_bucket",
        "y_next",
        "logit",
        "smm_pred",
    )


def compare_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored model's mean score, Brier score and exact AUC on train and test sets."""
    inputs = Inputs(spark, folder)
    models = scoring.load_models(inputs.model_terms())
    return validation.compare_models(inputs.stored_features(), models)


def loan_score_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly model's ROC and precision-recall curves on the test set."""
    curve_points = curves.compute_threshold_curves(
        _score_test_rows(Inputs(spark, folder)), decimals=6
    )
    return curve_points.withColumnRenamed("threshold", "score_millionths")


def score_decile_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly model's calibration and lift on the test set, by exact score decile."""
    return curves.compute_decile_lift(_score_test_rows(Inputs(spark, folder)))


def approx_state_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the monthly model's AUC per state, accurate to within 0.002."""
    scored = Inputs(spark, folder).scored().select("state", "y_next", "smm_pred")
    return curves.approx_auc(materialize(scored), by=["state"])


def calibrate_state_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Fit per-state logit offsets that calibrate the monthly model to actual prepayments."""
    scored = Inputs(spark, folder).scored()
    logits_df = scored.select("act_period_dt", "y_next", "state", "logit")
    return states.calibrate_state_offsets(materialize(logits_df))


def top_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the balanced model's top 25 features by coefficient magnitude."""
    coefficients = Inputs(spark, folder).model_terms()
    return scoring.top_coefficients(
        coefficients.filter(F.col("model_name") == BALANCED)
    )


def top_risk_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 active loans per state by expected prepaid balance next month."""
    inputs = Inputs(spark, folder)
    return scenarios.top_risk_loans(_get_active_loans(inputs), inputs.model())


def project_pool_runoff(spark: SparkSession, folder: str) -> DataFrame:
    """Project each coupon's balance and prepayments over the next twelve months."""
    inputs = Inputs(spark, folder)
    return scenarios.project_runoff(_get_active_loans(inputs), inputs.model())


def _score_test_rows(inputs: Inputs) -> DataFrame:
    scored = materialize(inputs.scored().select("act_period_dt", "y_next", "smm_pred"))
    _, test_period = Period.of(scored).split()
    return scored.filter(test_period.holds_row())


def _get_active_loans(inputs: Inputs) -> DataFrame:
    return scenarios.get_active_loans(
        inputs.panel(), get_exited_loans(clean_loans(inputs.loan_tape()))
    )
