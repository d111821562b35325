"""Streaming jobs over loan-month inserts and corrections. Messages may be duplicated or late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydown.execution import broadcast_if_small
from paydown.functions import features
from paydown.functions.aggregates import count_rows
from paydown.functions.months import calendar_months_between, utc_day
from paydown.models.scoring import LogisticModel
from paydown.operators.cleaning import (
    clean_loans,
    get_prepayment_flag,
    cast_loan_columns,
)
from paydown.operators.outcomes import get_first_reported_months
from paydown.operators.rates import RateCalendar, attach_latest_rate
from paydown.schemas import LOAN_MONTH_KEYS, build_columns_ddl
from paydown.sources.keyed_table import KeyedTable
from paydown.sources.lookup import LookupTable
from paydown.streaming.jobs import (
    StreamJob,
    commit_batches,
    deduplicate_messages,
    get_table_path,
)

# Features that can be computed from a single message and the loan's first reported month.
STREAM_FEATURES = ("refi_incentive", "seasoning_ramp", "is_summer")

_STATUS_SCHEMA = (
    "loan_id string, update_id bigint, sent_at timestamp, act_period_dt date, current_upb double, "
    "servicer string, is_prepaid boolean, n_messages bigint"
)
_ACTIVITY_KEYS = ["sent_day", "state"]
_ACTIVITY_COUNT_COLUMNS = (
    "n_messages",
    "n_unusable",
    "n_corrections",
    "n_new",
    "n_payoffs",
)
_ACTIVITY_SCHEMA = f"sent_day date, state string, {build_columns_ddl(_ACTIVITY_COUNT_COLUMNS, 'bigint')}"
_SCORES_SCHEMA = (
    "update_id bigint, loan_id string, act_period_dt date, market_rate double, age_m int, "
    "refi_incentive double, smm_pred double"
)


def keep_loan_status(updates: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest status of each loan, ordered by reporting month and then by send time."""
    typed_updates = cast_loan_columns(updates)
    # Field order matters: the struct comparison below uses it to pick the latest message.
    ranking_columns = [
        "act_period_dt",
        "sent_at",
        "update_id",
        "current_upb",
        "servicer",
        "is_prepaid",
    ]
    messages = typed_updates.withColumn(
        "is_prepaid", get_prepayment_flag(typed_updates) == 1
    ).select("loan_id", *ranking_columns)
    table = KeyedTable(
        updates.sparkSession, get_table_path(folder), _STATUS_SCHEMA, ["loan_id"]
    )

    def merge_loan_status(batch: DataFrame) -> DataFrame:
        return (
            table.read_for(batch)
            .unionByName(batch.withColumn("n_messages", F.lit(1)))
            .groupBy("loan_id")
            .agg(
                F.max(F.struct(*ranking_columns)).alias("current"),
                F.sum("n_messages").alias("n_messages"),
            )
            .select("loan_id", "current.*", "n_messages")
        )

    deduplicated = deduplicate_messages(messages.dropna(subset=LOAN_MONTH_KEYS))
    return commit_batches(deduplicated, folder, table, merge_loan_status)


def keep_activity(updates: DataFrame, folder: str, staged: DataFrame) -> StreamJob:
    """Maintain counts of distinct messages by send date and state.

    A message is a correction if its loan-month exists in `staged`. `staged` is read once, at job
    creation, into a lookup table that each micro-batch queries.
    """
    table = KeyedTable(
        updates.sparkSession, get_table_path(folder), _ACTIVITY_SCHEMA, _ACTIVITY_KEYS
    )
    typed_updates = cast_loan_columns(updates)
    staged_months = (
        cast_loan_columns(staged).select(LOAN_MONTH_KEYS).dropna().distinct()
    )
    loan_month_lookup = LookupTable(staged_months, "loan_id", staged.count())
    messages = typed_updates.select(
        "update_id",
        utc_day(F.col("sent_at")).alias("sent_day"),
        "state",
        *LOAN_MONTH_KEYS,
        get_prepayment_flag(typed_updates).alias("event"),
    )

    def merge_activity_counts(batch: DataFrame) -> DataFrame:
        # Aggregate before the join so a frequently corrected loan-month does not become a hot key.
        aggregations = count_rows().alias("n"), F.sum("event").alias("events")
        loan_month_counts = batch.groupBy(*_ACTIVITY_KEYS, *LOAN_MONTH_KEYS).agg(
            *aggregations
        )
        known_months = loan_month_lookup.read_for(batch)
        joined = loan_month_counts.join(
            known_months.withColumn("known", F.lit(True)), LOAN_MONTH_KEYS, "left"
        )
        has_key = "loan_id is not null and act_period_dt is not null"
        increments = joined.selectExpr(
            *_ACTIVITY_KEYS,
            "n as n_messages",
            f"if({has_key}, 0, n) as n_unusable",
            "if(known, n, 0) as n_corrections",
            f"if({has_key} and known is null, n, 0) as n_new",
            f"if({has_key}, events, 0) as n_payoffs",
        )
        grouped = table.read().unionByName(increments).groupBy(_ACTIVITY_KEYS)
        return grouped.agg(
            *(F.sum(name).alias(name) for name in _ACTIVITY_COUNT_COLUMNS)
        )

    return commit_batches(
        deduplicate_messages(messages), folder, table, merge_activity_counts
    )


def score_updates(
    updates: DataFrame,
    folder: str,
    staged: DataFrame,
    market_rates: DataFrame,
    model: LogisticModel,
) -> StreamJob:
    """Score each fixed-rate message once, using the model's terms for ``STREAM_FEATURES``.

    Loan age is measured from the loan's first month in `staged`, and is 0 for a loan not found
    there. First months are computed once, at job creation.
    """
    model = model.restricted_to(STREAM_FEATURES)
    first_month_lookup = LookupTable(
        get_first_reported_months(clean_loans(staged)), "loan_id", staged.count()
    )
    updates_with_rates = attach_latest_rate(
        clean_loans(updates), RateCalendar.of(market_rates)
    )
    messages = updates_with_rates.select(
        "update_id", *LOAN_MONTH_KEYS, "orig_rate", "market_rate"
    )
    month = F.col("act_period_dt")
    age = F.greatest(calendar_months_between(F.col("first_month"), month), F.lit(0))
    feature_columns = {
        "age_m": age,
        "seasoning_ramp": features.seasoning_ramp(age),
        "refi_incentive": features.refi_incentive(
            F.col("orig_rate"), F.col("market_rate")
        ),
        "is_summer": features.seasonality_features(month)["is_summer"],
    }

    def score_batch(batch: DataFrame) -> DataFrame:
        first_months = broadcast_if_small(first_month_lookup.read_for(batch))
        return model.score(
            batch.dropna()
            .join(first_months, "loan_id", "left")
            .withColumns(feature_columns)
        )

    spark = updates.sparkSession
    table = KeyedTable(
        spark, get_table_path(folder), _SCORES_SCHEMA, ["update_id"], inserts_only=True
    )
    return commit_batches(deduplicate_messages(messages), folder, table, score_batch)
