"""Streaming jobs for raw loan lines and staged loan-months."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydown.execution import materialize
from paydown.functions.aggregates import count_rows
from paydown.functions.speeds import smm_to_cpr
from paydown.operators.cleaning import clean_loans, get_prepayment_flag
from paydown.operators.histories import LoanHistories
from paydown.operators.labels import is_censored, add_next_row_label
from paydown.operators.pools import aggregate_by_pool
from paydown.operators.records import parse_records, tag_quarter
from paydown.schemas import DEFAULT_QUARTERS, POOL_KEYS
from paydown.sources.keyed_table import IS_DELETED, KeyedTable
from paydown.streaming.jobs import (
    StreamJob,
    get_checkpoint_path,
    commit_batches,
    get_table_path,
)

_LABELS_SCHEMA = (
    "row_id bigint, loan_id string, act_period_dt date, year_month string, event_prepay int, "
    "y_next int"
)
_PAYOFFS_SCHEMA = (
    "year_month string, coupon_bucket double, n_rows bigint, n_payoffs bigint, "
    "payoff_orig_upb double, cpr_reported double"
)


def stage_lines(
    lines: DataFrame, folder: str, quarters: Sequence[str] = DEFAULT_QUARTERS
) -> StreamJob:
    """Append the given quarters' records exactly once to Parquet partitioned by quarter."""
    records = tag_quarter(parse_records(lines), quarters)
    writer = records.writeStream.format("parquet").partitionBy("file_quarter")
    return StreamJob(
        writer.options(
            path=get_table_path(folder), checkpointLocation=get_checkpoint_path(folder)
        ),
        read=lambda: lines.sparkSession.read.schema(records.schema).parquet(
            get_table_path(folder)
        ),
    )


def keep_labels(staged: DataFrame, folder: str) -> StreamJob:
    """Incrementally maintain prepayment labels, even when loan-months arrive out of order.

    The output table holds the state, so no loan has to fit in one task. Each batch relabels the
    affected loans and commits the changed rows. New rows can only move a loan's second prepayment
    earlier, so rows after that event are permanently deleted. The event row itself is retained
    with a null label to mark the end of the history.
    """
    table = KeyedTable(
        staged.sparkSession,
        get_table_path(folder),
        _LABELS_SCHEMA,
        ["loan_id", "row_id"],
    )
    cleaned = clean_loans(staged).dropna(subset="loan_id")
    incoming = cleaned.select(
        "row_id",
        "loan_id",
        "act_period_dt",
        get_prepayment_flag(cleaned).alias("event_prepay"),
    )

    def compute_label_changes(batch_df: DataFrame) -> DataFrame:
        existing = table.read_for(batch_df)
        existing = existing.selectExpr(
            *batch_df.columns, "true as is_stored", "y_next as stored_label"
        )
        combined = materialize(
            existing.union(batch_df.selectExpr("*", "false", "null"))
        )
        relabelled = add_next_row_label(LoanHistories.of(combined)).rows.withColumns(
            {
                "y_next": F.when(~is_censored(), F.col("y_next")),
                IS_DELETED: F.expr("events_so_far - event_prepay > 1"),
            }
        )
        is_changed = F.col(IS_DELETED) | F.expr("y_next is distinct from stored_label")
        return relabelled.filter(
            F.when(F.col("is_stored"), is_changed).otherwise(~F.col(IS_DELETED))
        )

    job = commit_batches(incoming, folder, table, compute_label_changes)
    return replace(job, read=lambda: table.read().dropna(subset="y_next"))


def keep_pool_payoffs(staged: DataFrame, folder: str) -> StreamJob:
    """Maintain a running count of payoffs per pool, counting each in its reported month."""
    cleaned = clean_loans(staged).dropna(subset="loan_id")
    is_payoff = get_prepayment_flag(cleaned) == 1
    aggregations = {
        "n_rows": count_rows(),
        "n_payoffs": F.count_if(is_payoff),
        "payoff_orig_upb": F.zeroifnull(F.sum(F.when(is_payoff, F.col("orig_upb")))),
        "cpr_reported": smm_to_cpr(F.count_if(is_payoff) / count_rows()),
    }
    table = KeyedTable(
        staged.sparkSession, get_table_path(folder), _PAYOFFS_SCHEMA, POOL_KEYS
    )
    return commit_batches(aggregate_by_pool(cleaned, aggregations), folder, table)
