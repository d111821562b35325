"""Data quality reports on the staged loan tape and the rows excluded from the model panel."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydown.execution import broadcast_if_small
from paydown.functions.aggregates import count_rows
from paydown.functions.months import calendar_months_between
from paydown.functions.parsing import parse_mmyyyy, parse_number
from paydown.operators.cleaning import (
    CLEAN_NAMES,
    MMYYYY_FIELDS,
    NUMBER_FIELDS,
    is_product,
)
from paydown.operators.histories import LoanHistories
from paydown.operators.labels import (
    build_event_histories,
    is_censored,
    add_next_row_label,
    uncensored,
)
from paydown.operators.panel import (
    compute_features,
    has_complete_features,
    build_histories_with_rates,
)
from paydown.operators.rates import RateCalendar, fill_in_table_order
from paydown.schemas import (
    LOAN_MONTH_KEYS,
    NUMERIC_FEATURES,
    RAW_FIELDS,
    get_existing_columns,
)


def profile_fields(staged: DataFrame) -> DataFrame:
    """Profile each raw field per quarter: null, distinct and unparseable counts, min and max."""
    fields = get_existing_columns(staged, RAW_FIELDS)
    value_counts = (
        staged.unpivot("file_quarter", fields, "field_name", "text")
        .groupBy("file_quarter", "field_name", "text")
        .agg(count_rows().alias("copies"))
    )
    field = F.col("field_name")
    raw_value = F.col("text")
    frequency = F.col("copies")
    is_numeric_field, is_month_field = (
        field.isin(
            [name for name in fields if CLEAN_NAMES.get(name, name) in field_group]
        )
        for field_group in (NUMBER_FIELDS, MMYYYY_FIELDS)
    )
    is_unparseable = raw_value.isNotNull() & (
        (is_numeric_field & F.isnull("number"))
        | (is_month_field & parse_mmyyyy(raw_value).isNull())
    )
    return (
        value_counts.withColumn(
            "number", parse_number(F.when(is_numeric_field, raw_value))
        )
        .groupBy("file_quarter", "field_name")
        .agg(
            F.sum(frequency).alias("n_rows"),
            F.sum(F.when(raw_value.isNull(), frequency).otherwise(0)).alias("n_null"),
            F.count(raw_value).alias("n_distinct"),
            F.sum(F.when(is_unparseable, frequency).otherwise(0)).alias("n_unreadable"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def find_duplicate_loan_months(staged: DataFrame) -> DataFrame:
    """Find duplicate loan-months and list the fields that differ between the duplicates."""
    non_key_fields = sorted(
        set(get_existing_columns(staged, RAW_FIELDS)) - {"loan_id", "act_period"}
    )
    with_month = staged.withColumn("act_period_dt", parse_mmyyyy(F.col("act_period")))
    # Find the duplicate keys first to avoid shuffling full rows for unique loan-months.
    duplicate_keys = (
        with_month.groupBy(LOAN_MONTH_KEYS).count().filter("count > 1").drop("count")
    )
    versions = (
        with_month.join(
            broadcast_if_small(duplicate_keys), LOAN_MONTH_KEYS, "left_semi"
        )
        .groupBy(*LOAN_MONTH_KEYS, *non_key_fields)
        .agg(
            count_rows().alias("copies"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )
    # Wrap each field in a struct to make the comparison null-safe.
    differing_fields = (
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
        for name in non_key_fields
    )
    return versions.groupBy(LOAN_MONTH_KEYS).agg(
        F.sum("copies").alias("n_rows"),
        count_rows().alias("n_versions"),
        F.min("first_row_id").alias("first_row_id"),
        F.max("last_row_id").alias("last_row_id"),
        F.array_compact(F.array(*differing_fields)).alias("differing_fields"),
    )


def find_reporting_gaps(labelled: LoanHistories) -> DataFrame:
    """Find gaps in monthly reporting, where the next-row label looks more than a month ahead."""
    month = F.col("act_period_dt")
    previous_month = F.col("previous_month")
    valid_histories = labelled.transform(lambda df: df.filter(month.isNotNull()))
    with_previous_month = valid_histories.scan_loans(
        previous_values={"previous_month": month}
    ).rows
    follows_gap = calendar_months_between(previous_month, month) > 1
    is_prepay = F.col("event_prepay") == 1
    loan_months = (
        with_previous_month.filter(follows_gap | is_prepay)
        .groupBy("loan_id", month.alias("month_after"))
        .agg(
            F.min(F.when(follows_gap, previous_month)).alias("month_before"),
            F.bool_or(is_prepay).alias("ends_in_prepay"),
        )
    )
    n_missing = calendar_months_between(F.col("month_before"), F.col("month_after")) - 1
    return loan_months.dropna(subset="month_before").select(
        "loan_id",
        "month_before",
        "month_after",
        n_missing.alias("n_missing"),
        "ends_in_prepay",
    )


def compute_panel_funnel(staged: DataFrame, market_rates: DataFrame) -> DataFrame:
    """Compute per-quarter row counts and prepayment rates across the panel build stages."""
    staged_counts = staged.groupBy("file_quarter").agg(
        count_rows().alias("n_staged"),
        F.count_if(is_product(staged)).alias("n_fixed_rate"),
    )
    panel_stats = (
        compute_features(build_histories_with_rates(staged, market_rates))
        .groupBy("file_quarter")
        .agg(
            count_rows().alias("n_labelled"),
            F.count_if(has_complete_features()).alias("n_panel"),
            F.avg("y_next").alias("labelled_rate"),
            F.avg(F.when(has_complete_features(), F.col("y_next"))).alias("panel_rate"),
        )
    )
    return staged_counts.join(panel_stats, "file_quarter", "left").fillna(
        0, ["n_labelled", "n_panel"]
    )


def find_dropped_rows(staged: DataFrame, market_rates: DataFrame) -> DataFrame:
    """Return the raw staged rows excluded from the panel, with ``reason`` and ``missing_features``.

    Product type and loan ID are row-level checks. The other checks take one pass over the loan
    histories, with the raw fields preserved in a struct. Censored rows are kept in that pass but
    are not used to fill other rows' market rates.
    """
    empty_array = F.array().cast("array<string>")
    is_other_product = ~F.coalesce(is_product(staged), F.lit(False))
    rejection_reason = F.when(is_other_product, "not_fixed_rate").otherwise(
        "no_loan_id"
    )
    rejected = staged.filter(is_other_product | F.isnull("loan_id"))
    rejected = rejected.withColumns(
        {"reason": rejection_reason, "missing_features": empty_array}
    )

    events = build_event_histories(staged.withColumn("raw", F.struct("*")))
    labelled = replace(
        add_next_row_label(events), unshuffled=partial(uncensored, events.rows)
    )
    with_rates = fill_in_table_order(
        labelled, RateCalendar.of(market_rates), counts=~is_censored()
    )
    drop_reason = (
        F.when(is_censored(), "censored")
        .when(F.isnull("act_period_dt"), "bad_period")
        .otherwise("missing_feature")
    )
    null_features = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in NUMERIC_FEATURES))
    )
    missing_features = F.when(
        drop_reason == "missing_feature", null_features
    ).otherwise(empty_array)
    dropped = compute_features(with_rates).filter(
        is_censored() | ~has_complete_features()
    )
    return rejected.union(dropped.select("raw.*", drop_reason, missing_features))
