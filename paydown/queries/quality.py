"""Data quality reports on the raw files and the staged tape."""

from pyspark.sql import DataFrame, SparkSession

from paydown.execution import scratch_folder
from paydown.operators import quality, sensitivity
from paydown.operators.labels import build_labelled_histories
from paydown.operators.records import audit_lines
from paydown.plans import quarantine
from paydown.queries.inputs import Inputs


def raw_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count blank, malformed, short and duplicate lines per file, and flag unexpected files."""
    return audit_lines(Inputs(spark, folder).tape_lines())


def tape_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the values that casting would silently convert to null, per quarter and field."""
    return quality.profile_fields(Inputs(spark, folder).loan_tape())


def quarantine_dropped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged rows excluded from the model panel, with the reason for each."""
    inputs = Inputs(spark, folder)
    return quarantine.quarantine_dropped_rows(
        inputs.loan_tape(), inputs.market_rates(), scratch_folder(spark, "quarantine")
    ).select(
        "row_id", "loan_id", "act_period", "file_quarter", "reason", "missing_features"
    )


def panel_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows remaining after each stage of the panel build, per quarter."""
    inputs = Inputs(spark, folder)
    return quality.compute_panel_funnel(inputs.loan_tape(), inputs.market_rates())


def repeated_loan_months(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate loan-months, classified as exact duplicates or conflicting restatements."""
    return quality.find_duplicate_loan_months(Inputs(spark, folder).loan_tape())


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of one or more consecutive missing months in loan histories."""
    return quality.find_reporting_gaps(
        build_labelled_histories(Inputs(spark, folder).loan_tape())
    )


def sampling_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the bias in the panel's label, age and burnout from sampling 3% of rows or loans."""
    inputs = Inputs(spark, folder)
    return sensitivity.measure_sampling_bias(inputs.loan_tape(), inputs.market_rates())


def rate_fill_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare imputed rates with the as-of rate for each month missing a market rate."""
    inputs = Inputs(spark, folder)
    return sensitivity.measure_rate_fill_impact(
        inputs.loan_tape(), inputs.market_rates()
    )
