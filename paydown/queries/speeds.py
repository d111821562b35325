"""Prepayment speeds by pool and segment, with model fit diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from paydown.execution import materialize, scratch_folder
from paydown.models import scenarios
from paydown.operators import pool_fit, pools
from paydown.operators.labels import build_labelled_histories
from paydown.operators.panel import build_histories_with_rates
from paydown.plans.diagnostics import write_wide_heatmaps
from paydown.plans.modelling import save_pools
from paydown.queries.inputs import BALANCED, Inputs, create_scratch_results


def actual_pool_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute actual prepayment speeds by month and coupon directly from the staged tape."""
    return pools.actual_pool_speeds(
        build_labelled_histories(Inputs(spark, folder).loan_tape()).rows
    )


def pool_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute predicted and actual speeds by month and coupon, save them and read them back."""
    return save_pools(create_scratch_results(spark), Inputs(spark, folder).scored())


def first_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten pools ordered by month, then coupon."""
    return pools.first_pools(Inputs(spark, folder).pools())


def balance_weighted_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pool speeds, note rate and loan age, all weighted by unpaid balance."""
    return pools.compute_balance_weighted_speeds(Inputs(spark, folder).scored())


def segment_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute predicted and actual speeds by state, purpose and channel, with all subtotals."""
    return pools.compute_segment_speeds(Inputs(spark, folder).scored())


def prior_corrected_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the balanced model's pool speeds, prior-corrected to the scale of actual speeds."""
    scored = Inputs(spark, folder).scored(BALANCED)
    logits_df = scored.select("act_period_dt", "y_next", "orig_rate", "logit")
    return scenarios.prior_corrected_speeds(materialize(logits_df))


def rate_shock_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Predict pool speeds under market rate shocks of up to +/-100 basis points."""
    inputs = Inputs(spark, folder)
    histories = build_histories_with_rates(inputs.loan_tape(), inputs.market_rates())
    return scenarios.rate_shock_speeds(histories, inputs.model())


def pool_fit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation and combined range of predicted and actual pool speeds."""
    return pool_fit.fit_summary(Inputs(spark, folder).pools())


def monthly_cpr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute predicted and actual CPR per month, averaged across coupons."""
    return pool_fit.monthly_cpr(Inputs(spark, folder).pools())


def cpr_error_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 40-bin histogram of pool-level prediction errors."""
    return pool_fit.error_histogram(materialize(Inputs(spark, folder).pools()))


def cpr_error_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a kernel density estimate of pool-level prediction errors."""
    return pool_fit.error_density(materialize(Inputs(spark, folder).pools()))


def cpr_heatmaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-by-coupon predicted, actual and error CPR matrices and write wide copies."""
    matrices = pool_fit.heatmaps(materialize(Inputs(spark, folder).pools()))
    write_wide_heatmaps(matrices, scratch_folder(spark, "heatmaps"))
    return matrices


def pool_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ROC curve for predicting whether a pool has any prepayment."""
    return pool_fit.roc_curve(Inputs(spark, folder).pools())


def pool_pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the precision-recall curve for predicting whether a pool has any prepayment."""
    return pool_fit.pr_curve(Inputs(spark, folder).pools())


def pool_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the balanced model's pool scores with the fraction of pools that had a prepayment."""
    return pool_fit.calibration(Inputs(spark, folder).pools(BALANCED))
