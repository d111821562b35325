"""Derive prepayment events and training labels."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paydown.execution import broadcast_if_small
from paydown.functions.months import month_key, calendar_months_between
from paydown.operators.cleaning import (
    clean_loans,
    get_prepayment_flag,
    filter_product,
    cast_loan_columns,
)
from paydown.operators.histories import LoanHistories, build_sort_key
from paydown.schemas import LOAN_MONTH_KEYS

LABEL_COLUMNS = (
    "row_id",
    "loan_id",
    "act_period_dt",
    "year_month",
    "event_prepay",
    "y_next",
)

HistoryPartitioner = Callable[[DataFrame], LoanHistories]


def build_labelled_histories(
    staged: DataFrame, partitioner: HistoryPartitioner = LoanHistories.of
) -> LoanHistories:
    """Build cleaned, labelled loan histories, censored at each loan's second prepayment."""
    events = build_event_histories(staged, partitioner)
    return replace(
        drop_censored_rows(add_next_row_label(events)),
        unshuffled=partial(uncensored, events.rows),
    )


def prepayment_labels(staged: DataFrame) -> DataFrame:
    """Build the label table from fixed-rate loan-months before each loan's second prepayment."""
    return build_labelled_histories(staged).rows.select(*LABEL_COLUMNS)


def build_event_histories(
    staged: DataFrame, partitioner: HistoryPartitioner = LoanHistories.of
) -> LoanHistories:
    """Build fixed-rate loan histories, with ``event_prepay`` flagging reported prepayments."""
    typed_df = cast_loan_columns(staged)
    return partitioner(
        typed_df.withColumn("event_prepay", get_prepayment_flag(typed_df))
    ).transform(filter_product)


def add_next_row_label(histories: LoanHistories) -> LoanHistories:
    """Add the label ``y_next``, the running count ``events_so_far`` and the observed age ``age_m``.

    The label is the event flag of the loan's next *row*, regardless of gaps between months, and 0
    on its last row. Age is in calendar months since the loan's first row, not since origination.
    """
    event = F.col("event_prepay")
    month = F.col("act_period_dt")
    windowed = histories.scan_loans(
        running_sums={"events_so_far": event},
        first_values={"first_month": month},
        next_values={"y_next": event},
    )
    derived_cols = {
        "y_next": F.zeroifnull("y_next"),
        "age_m": calendar_months_between(F.col("first_month"), month),
        # Recompute after the shuffle to keep this string column out of the shuffled data.
        "year_month": month_key(month),
    }
    return windowed.transform(lambda df: df.withColumns(derived_cols))


def drop_censored_rows(labelled_histories: LoanHistories) -> LoanHistories:
    """Drop each loan's second prepayment and all rows after it. Earlier rows keep their labels."""
    return labelled_histories.transform(lambda df: df.filter(~is_censored()))


def uncensored(events: DataFrame) -> DataFrame:
    """Return the rows that `drop_censored_rows` retains, without sorting the full histories.

    Second prepayments are derived from the event rows alone and are rare enough to broadcast.
    """
    event_number = F.row_number().over(Window.partitionBy("loan_id").orderBy("cut"))
    prepayments_df = events.filter("event_prepay = 1").select(
        "loan_id", build_sort_key().alias("cut")
    )
    cutoffs_df = (
        prepayments_df.withColumn("number", event_number)
        .filter("number = 2")
        .drop("number")
    )
    is_before_cutoff = F.isnull("cut") | (build_sort_key() < F.col("cut"))
    return (
        events.join(broadcast_if_small(cutoffs_df), "loan_id", "left")
        .filter(is_before_cutoff)
        .drop("cut")
    )


def is_censored() -> Column:
    """Return a predicate matching labelled rows at or after the loan's second prepayment."""
    return F.col("events_so_far") > 1


def build_calendar_month_labels(staged: DataFrame) -> DataFrame:
    """Build strict one-month-ahead labels, with one row per at-risk loan-month (before prepayment).

    Loan-months are deduplicated by keeping the highest ``row_id``. ``y_next`` indicates whether the
    loan prepays in the next calendar month, and is null if that month was not reported.
    """
    cleaned_df = clean_loans(staged).dropna(subset=LOAN_MONTH_KEYS)
    deduplicated_df = cleaned_df.groupBy(LOAN_MONTH_KEYS).agg(
        F.max("row_id").alias("row_id"),
        F.max_by(get_prepayment_flag(cleaned_df), "row_id").alias("event"),
    )
    # After deduplication, each loan's window partition is bounded by its number of months.
    loan_window = Window.partitionBy("loan_id").orderBy("act_period_dt")
    has_next_month = F.lead("act_period_dt").over(loan_window) == F.add_months(
        "act_period_dt", 1
    )
    labelled_df = deduplicated_df.withColumns(
        {
            "y_next": F.when(has_next_month, F.lead("event").over(loan_window)),
            "paid_off": F.max("event").over(loan_window) == 1,
        }
    )
    return labelled_df.filter("not paid_off").select(
        *LOAN_MONTH_KEYS, "row_id", "y_next"
    )
