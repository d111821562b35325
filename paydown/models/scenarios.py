"""Model-based scenario analysis and prepayment projections for the loan portfolio."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paydown.functions.aggregates import count_rows
from paydown.functions.features import in_money, refi_incentive
from paydown.functions.numeric import logistic
from paydown.functions.speeds import smm_to_cpr
from paydown.models.periods import Period
from paydown.models.scoring import LogisticModel
from paydown.operators import panel
from paydown.operators.histories import LoanHistories
from paydown.operators.pools import aggregate_by_pool, pool_speeds, with_coupon_bucket
from paydown.schemas import CATEGORICAL_FEATURES, POOL_KEYS, get_existing_columns

SHOCKS_BP = (-100, -50, 0, 50, 100)

# Panel columns needed to derive the remaining features for the current or a future month.
_LOAN_STATE = (
    *("act_period_dt", "age_m", "orig_rate", "current_upb", "fico", "dti"),
    *("ltv", "current_ltv", "ltv_bin", "log_orig_upb"),
    *("refi_incentive", "rate_ratio", "in_money", "months_in_money"),
)


def prior_corrected_speeds(scored_df: DataFrame) -> DataFrame:
    """Compute pool speeds for a class-balanced model before and after prior correction.

    Adding the training set's log odds to each logit recalibrates scores to the actual base rate
    (King and Zeng, 2001). The scored panel is scanned twice, so it should be materialized.
    """
    train, _ = Period.of(scored_df).split()
    prior_shift = F.lit(train.log_odds).cast("double")
    aggregations = {
        "n_loans": count_rows(),
        "prior_shift": prior_shift,
        "cpr_balanced": smm_to_cpr(F.avg(logistic(F.col("logit")))),
        "cpr_corrected": smm_to_cpr(F.avg(logistic(F.col("logit") + prior_shift))),
        "cpr_actual": smm_to_cpr(F.avg("y_next")),
    }
    return aggregate_by_pool(scored_df, aggregations)


def rate_shock_speeds(
    histories_with_rates: LoanHistories,
    model: LogisticModel,
    shocks_bp: Sequence[int] = SHOCKS_BP,
) -> DataFrame:
    """Compute each pool's model speed with the entire market rate history shifted by each shock.

    Burnout is recomputed over each loan's history for every shock. All shocks share one shuffle
    and one window; rows are exploded per shock only afterwards, ahead of the aggregation.
    """
    note_rate = F.col("orig_rate")
    market_rates = [F.col("market_rate") + shock / 100 for shock in shocks_bp]
    in_money_flags = {
        f"months_in_money_{i}": in_money(refi_incentive(note_rate, market_rate))
        for i, market_rate in enumerate(market_rates)
    }
    scenarios = (
        F.struct(
            F.lit(shock).alias("shock_bp"),
            rate.alias("rate"),
            F.col(months_col).alias("months"),
        )
        for shock, rate, months_col in zip(
            shocks_bp, market_rates, in_money_flags, strict=True
        )
    )
    shocked_df = (
        histories_with_rates.transform(panel.with_equity)
        .scan_loans(running_sums=in_money_flags)
        .rows.transform(panel.with_calendar)
        .select("*", F.inline(F.array(*scenarios)))
        .withColumns({"market_rate": F.col("rate"), "months_in_money": F.col("months")})
        .transform(panel.with_incentive)
        .transform(panel.with_responses)
        .transform(panel.drop_incomplete)
    )
    pools_df = pool_speeds(model.score(shocked_df), by=["shock_bp"])
    cpr = F.col("cpr_model")
    base_cpr = F.max(F.when(F.col("shock_bp") == 0, cpr)).over(
        Window.partitionBy(POOL_KEYS)
    )
    return pools_df.select(
        "shock_bp",
        *POOL_KEYS,
        "n_loans",
        "smm_model",
        cpr,
        (cpr - base_cpr).alias("cpr_change"),
    )


def get_active_loans(panel_df: DataFrame, exited_df: DataFrame) -> DataFrame:
    """Return the latest panel row of each loan that has a balance and is not in `exited_df`."""
    loan_state = F.struct(
        *_LOAN_STATE, *get_existing_columns(panel_df, CATEGORICAL_FEATURES)
    )
    latest_state = F.max_by(loan_state, F.struct("act_period_dt", "row_id")).alias(
        "latest"
    )
    latest_df = (
        panel_df.groupBy("loan_id").agg(latest_state).select("loan_id", "latest.*")
    )
    active_df = latest_df.filter("current_upb > 0").join(
        exited_df, "loan_id", "left_anti"
    )
    return panel.with_responses(panel.with_calendar(active_df))


def top_risk_loans(
    active_df: DataFrame, model: LogisticModel, k: int = 25
) -> DataFrame:
    """Return the top `k` active loans per state by balance expected to prepay next month.

    Spark keeps only each task's top `k` per state before the shuffle, so large states cause no skew.
    """
    scored_df = model.score(active_df.dropna(subset="state"))
    expected_upb = F.round("expected_upb", 6)
    risk_window = Window.partitionBy("state").orderBy(expected_upb.desc(), "loan_id")
    return (
        scored_df.withColumn("expected_upb", F.col("smm_pred") * F.col("current_upb"))
        .withColumn("risk_rank", F.row_number().over(risk_window))
        .filter(F.col("risk_rank") <= k)
        .select(
            "state",
            "risk_rank",
            "loan_id",
            "year_month",
            "current_upb",
            "smm_pred",
            "expected_upb",
        )
    )


def project_runoff(
    active_df: DataFrame, model: LogisticModel, n_months: int = 12
) -> DataFrame:
    """Project monthly balances and prepayments per coupon bucket at constant market rates.

    Loan age, burnout and seasonality are updated and loans are rescored at each step. Only
    prepayment reduces balances; scheduled amortisation and defaults are not modelled.
    """
    elapsed_months = F.col("step_no") - 1
    exploded_df = active_df.withColumn(
        "step_no", F.explode(F.sequence(F.lit(1), F.lit(n_months)))
    )
    aged_df = exploded_df.withColumns(
        {
            "act_period_dt": F.add_months("act_period_dt", elapsed_months),
            "age_m": F.col("age_m") + elapsed_months,
            "months_in_money": F.col("months_in_money")
            + elapsed_months * F.col("in_money"),
        }
    )
    loan_window = Window.partitionBy("loan_id").orderBy("step_no")
    balance = F.col("current_upb")
    remaining_balance = balance * F.product(1 - F.col("smm_pred")).over(loan_window)
    runoff_df = (
        with_coupon_bucket(
            model.score(panel.with_responses(panel.with_calendar(aged_df)))
        )
        .withColumn("remaining", remaining_balance)
        .groupBy("coupon_bucket", "step_no")
        .agg(
            count_rows().alias("n_loans"),
            F.sum(balance).alias("start_upb"),
            F.sum("remaining").alias("end_upb"),
        )
    )
    coupon_window = Window.partitionBy("coupon_bucket").orderBy("step_no")
    start_upb = F.col("start_upb")
    end_upb = F.col("end_upb")
    return runoff_df.withColumn(
        "start_upb", F.coalesce(F.lag(end_upb).over(coupon_window), start_upb)
    ).select(
        *("coupon_bucket", "step_no", "n_loans", "start_upb"),
        (start_upb - end_upb).alias("prepaid_upb"),
        "end_upb",
        smm_to_cpr(1 - F.try_divide(end_upb, start_upb)).alias("cpr_projected"),
    )
