"""Test report queries on small loan datasets against hand-calculated expected values."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paydown import schemas
from paydown.queries import loans, profiles, quality, scores, speeds, trading
from tests.building import make_loan_month, month


def write_table(data_dir: Path, name: str, schema: str, rows) -> None:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    pq.write_table(
        pa.Table.from_pylist(list(rows), arrow_schema), data_dir / f"{name}.parquet"
    )


def write_tape_and_rates(data_dir: Path, rows: list[dict]) -> str:
    """Write a loan tape with sequential row IDs and a constant 5% market rate for 2022."""
    tape_rows = (
        {"row_id": n, "file_quarter": "2022Q1"} | row for n, row in enumerate(rows)
    )
    write_table(data_dir, "loan_tape", schemas.LOAN_TAPE_SCHEMA, tape_rows)
    rates = (
        {"year_month": f"2022-{number:02}", "market_rate": 5.0}
        for number in range(1, 13)
    )
    write_table(data_dir, "market_rates", schemas.MARKET_RATES_SCHEMA, rates)
    return str(data_dir)


def assert_rows(df, expected, *sort_cols) -> None:
    actual = df.orderBy(*(sort_cols or df.columns[:2])).collect()
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]


def compute_cpr(smm: float) -> float:
    return 100 * (1 - (1 - smm) ** 12)


JAN, FEB, MAR, APR, MAY, JUN, JUL = (month(2022, number) for number in range(1, 8))


@pytest.fixture(scope="module")
def flawed(spark, tmp_path_factory) -> str:
    """Write a loan tape with data quality issues and return its directory.

    Loan A has a restated month and a reporting gap, B prepays twice, C is sold and D has an
    unparseable DTI.
    """
    second_quarter = {"file_quarter": "2022Q2"}
    rows = [
        make_loan_month("A", "012022"),
        make_loan_month("A", "022022"),
        make_loan_month("A", "22022", current_upb="140000", state=None),
        make_loan_month("A", "052022", payoff=True),
        make_loan_month("B", "012022"),
        make_loan_month("B", "022022", payoff=True),
        make_loan_month("B", "032022", payoff=True),
        make_loan_month("B", "042022"),
        make_loan_month("C", "022022"),
        make_loan_month("C", "032022", payoff=True, zero_bal_code="03"),
        make_loan_month("D", "052022", dti="4O", **second_quarter),
        make_loan_month("D", "072022", dti=" 41", **second_quarter),
        make_loan_month("D", "132022", **second_quarter),
        make_loan_month("E", "052022", product="ARM", dti=None, **second_quarter),
        make_loan_month(None, "052022", **second_quarter),
    ]
    return write_tape_and_rates(tmp_path_factory.mktemp("flawed"), rows)


@pytest.fixture(scope="module")
def scored(spark, tmp_path_factory) -> str:
    """Write a scoring dataset of 5% and 6% loans and return its directory.

    Prepayment odds are 1:3 and triple with each point of refinance incentive, so the 5% loans
    score 1/4 and the 6% loans 1/2. Of the 17 panel rows, the three from May form the test split.
    """
    at_5pct = {"orig_rate": "5", "current_upb": "100"}
    at_6pct = {"orig_rate": "6", "current_upb": "40"}
    periods = [f"0{number}2022" for number in range(1, 6)]
    rows = [
        *(make_loan_month("A", period, **at_5pct) for period in periods),
        *(make_loan_month("B", period, **at_6pct) for period in periods),
        *(make_loan_month("C", period, **at_6pct, state="TX") for period in periods),
        make_loan_month("C", "062022", payoff=True, dti=None),
        make_loan_month("D", "012022", orig_rate="5", current_upb="300", state=None),
        make_loan_month(
            "D", "022022", payoff=True, orig_rate="5", current_upb="0", state=None
        ),
    ]
    data_dir = tmp_path_factory.mktemp("scored")
    coefficients = {"intercept": -math.log(3), "refi_incentive": math.log(3)}
    identity_scaling = {"feature_mean": 0.0, "feature_std": 1.0}
    terms = (
        {"model_name": name, "feature": feature, "coefficient": coefficient}
        | identity_scaling
        for name in ("monthly", "balanced")
        for feature, coefficient in coefficients.items()
    )
    write_table(data_dir, "model_terms", schemas.MODEL_TERMS_SCHEMA, terms)
    quotes = [
        {"quote_id": 1, "quote_date": "2022-01-03", "fncl_5": 90.0},
        {"quote_id": 2, "quote_date": "2022-02-01", "fncl_5": 110.0},
        {"quote_id": 3, "quote_date": "2022-03-01", "fncl_5": 100.0},
        {"quote_id": 4, "quote_date": "2022-04-01", "fncl_3": 80.0},
    ]
    write_table(data_dir, "price_quotes", schemas.PRICE_QUOTES_SCHEMA, quotes)
    return write_tape_and_rates(data_dir, rows)


def test_calendar_labels_use_only_next_calendar_month(spark, flawed):
    expected = [
        ("A", JAN, 0, 0),
        ("A", FEB, 2, None),
        ("B", JAN, 4, 1),
        ("C", FEB, 8, 0),
        ("C", MAR, 9, None),
        ("D", MAY, 10, None),
        ("D", JUL, 11, None),
    ]
    assert_rows(loans.calendar_month_labels(spark, flawed), expected)


def test_each_loan_has_one_outcome(spark, flawed):
    expected = [
        ("A", JAN, MAY, 3, "prepaid", MAY, 4, 0),
        ("B", JAN, APR, 4, "prepaid", FEB, 1, 2),
        ("C", FEB, MAR, 2, "other_exit", MAR, 1, 0),
        ("D", MAY, JUL, 2, "active", None, 2, 0),
    ]
    assert_rows(profiles.loan_outcomes(spark, flawed), expected)


def test_only_prepayments_reduce_vintage_survival(spark, flawed):
    expected = [
        ("2022Q1", 0, 3, 0, 0, 0, 1),
        ("2022Q1", 1, 3, 1, 1, 1 / 3, 2 / 3),
        ("2022Q1", 2, 1, 0, 0, 0, 2 / 3),
        ("2022Q1", 3, 1, 0, 0, 0, 2 / 3),
        ("2022Q1", 4, 1, 1, 0, 1, 0),
        ("2022Q2", 0, 1, 0, 0, 0, 1),
        ("2022Q2", 1, 1, 0, 0, 0, 1),
        ("2022Q2", 2, 1, 0, 1, 0, 1),
    ]
    assert_rows(profiles.vintage_survival(spark, flawed), expected)


def test_finds_gaps_between_reported_months(spark, flawed):
    expected = [("A", FEB, MAY, 2, True), ("D", MAY, JUL, 1, False)]
    assert_rows(quality.reporting_gaps(spark, flawed), expected)


def test_duplicate_loan_months_list_conflicting_fields(spark, flawed):
    actual = quality.repeated_loan_months(spark, flawed).collect()
    assert actual == [("A", FEB, 2, 2, 1, 2, ["current_upb", "state"])]


def test_field_profile_counts_unparseable_values(spark, flawed):
    profile = quality.tape_field_profile(spark, flawed).collect()
    stats_by_field = {
        row.field_name: row[2:] for row in profile if row.file_quarter == "2022Q2"
    }
    assert len(profile) == 30
    assert stats_by_field["dti"] == (5, 1, 3, 1, 35, 41)
    assert stats_by_field["act_period"] == (5, 0, 3, 1, None, None)
    assert stats_by_field["loan_id"] == (5, 1, 2, 0, None, None)


def test_every_row_is_in_panel_or_quarantined_with_one_reason(spark, flawed):
    dropped_rows = sorted(quality.quarantine_dropped_rows(spark, flawed).collect())
    assert dropped_rows == [
        (6, "B", "032022", "2022Q1", "censored", []),
        (7, "B", "042022", "2022Q1", "censored", []),
        (10, "D", "052022", "2022Q2", "missing_feature", ["dti"]),
        (12, "D", "132022", "2022Q2", "bad_period", []),
        (13, "E", "052022", "2022Q2", "not_fixed_rate", []),
        (14, None, "052022", "2022Q2", "no_loan_id", []),
    ]
    panel_rows = loans.model_panel(spark, flawed).collect()
    assert sorted(row.row_id for row in panel_rows + dropped_rows) == list(range(15))


def test_panel_funnel_counts_rows_per_stage(spark, flawed):
    expected = [("2022Q1", 10, 10, 8, 8, 3 / 8, 3 / 8), ("2022Q2", 5, 4, 3, 1, 0, 0)]
    assert_rows(quality.panel_funnel(spark, flawed), expected)


def test_line_audit_assigns_one_category_per_line(spark, tmp_path):
    # A quoted pipe is not a delimiter, so that line is one field short.
    full_line = "|" * 44
    short_line = '"é|b"' + "|" * 43
    files = {
        "2022Q1.csv": [full_line, full_line, short_line, "  ", '"open|x', '"a"b|c'],
        "2022Q1.tmp": ["x"],
    }
    lines = (
        {"file_name": name, "line_text": line} for name in files for line in files[name]
    )
    rows = ({"line_id": line_id} | line for line_id, line in enumerate(lines))
    write_table(tmp_path, "tape_lines", schemas.TAPE_LINES_SCHEMA, rows)
    expected = [
        ("2022Q1.csv", True, 6, 1, 2, 1, 2, 1, 48),
        ("2022Q1.tmp", False, 1, 0, 0, 1, 0, 0, 1),
    ]
    assert_rows(quality.raw_line_audit(spark, str(tmp_path)), expected)


def test_null_state_segment_is_distinct_from_subtotal(spark, scored):
    segments_df = speeds.segment_speeds(spark, scored).where("rolled_up in (3, 4, 7)")
    expected = [
        (3, None, None, None, 2, 1, 1, compute_cpr(1 / 4), compute_cpr(1 / 2)),
        (3, "CA", None, None, 10, 2, 0, compute_cpr(3 / 8), 0),
        (3, "TX", None, None, 5, 1, 1, compute_cpr(1 / 2), compute_cpr(1 / 5)),
        (4, None, "P", "R", 17, 4, 2, compute_cpr(6.75 / 17), compute_cpr(2 / 17)),
        (7, None, None, None, 17, 4, 2, compute_cpr(6.75 / 17), compute_cpr(2 / 17)),
    ]
    assert_rows(segments_df, expected)


def test_speeds_are_balance_weighted_and_exclude_zero_balances(spark, scored):
    pools_df = speeds.balance_weighted_speeds(spark, scored)
    expected = [
        (
            "2022-01",
            5,
            2,
            400,
            5,
            0,
            1 / 4,
            3 / 4,
            compute_cpr(1 / 4),
            compute_cpr(3 / 4),
        ),
        ("2022-02", 5, 1, 100, 5, 1, 1 / 4, 0, compute_cpr(1 / 4), 0),
    ]
    assert_rows(
        pools_df.where("coupon_bucket = 5 and year_month < '2022-03'"), expected
    )


def test_prior_correction_scales_odds_by_training_set_odds(spark, scored):
    pools_df = speeds.prior_corrected_speeds(spark, scored).where(
        "year_month = '2022-01'"
    )
    expected = [
        (
            "2022-01",
            5,
            2,
            math.log(1 / 13),
            compute_cpr(1 / 4),
            compute_cpr(1 / 40),
            compute_cpr(1 / 2),
        ),
        ("2022-01", 6, 2, math.log(1 / 13), compute_cpr(1 / 2), compute_cpr(1 / 14), 0),
    ]
    assert_rows(pools_df, expected)


def test_rate_shock_changes_odds_through_refi_incentive(spark, scored):
    pools_df = speeds.rate_shock_speeds(spark, scored)
    odds_by_shock = {-100: 3, -50: math.sqrt(3), 0: 1, 50: 1 / math.sqrt(3), 100: 1 / 3}
    smms = {shock: odds / (1 + odds) for shock, odds in odds_by_shock.items()}
    expected = [
        (
            bp,
            "2022-03",
            6,
            2,
            smm,
            compute_cpr(smm),
            compute_cpr(smm) - compute_cpr(1 / 2),
        )
        for bp, smm in smms.items()
    ]
    assert_rows(
        pools_df.where("year_month = '2022-03' and coupon_bucket = 6"), expected
    )


def test_active_loans_are_ranked_by_expected_prepayment_amount(spark, scored):
    expected = [
        ("CA", 1, "A", "2022-05", 100, 1 / 4, 25),
        ("CA", 2, "B", "2022-05", 40, 1 / 2, 20),
    ]
    assert_rows(scores.top_risk_loans(spark, scored), expected)


def test_balances_run_off_geometrically_under_constant_scores(spark, scored):
    expected = [
        (
            coupon,
            step + 1,
            1,
            start_upb,
            start_upb * smm,
            start_upb * (1 - smm),
            compute_cpr(smm),
        )
        for coupon, initial_upb, smm in ((5, 100, 1 / 4), (6, 40, 1 / 2))
        for step, start_upb in enumerate(
            initial_upb * (1 - smm) ** n for n in range(12)
        )
    ]
    assert_rows(scores.project_pool_runoff(spark, scored), expected)


def test_price_coverage_gaps_report_first_matching_reason(spark, scored):
    gaps_df = trading.price_coverage_gaps(spark, scored)
    expected = [
        ("2022-04", 3, "no_pool", 0, 80),
        ("2022-04", 5, "quote_missing", 1, None),
        ("2022-05", 5, "month_not_quoted", 1, None),
        *(
            (f"2022-0{number}", 6, "coupon_never_quoted", 2, None)
            for number in range(1, 6)
        ),
    ]
    assert_rows(gaps_df, expected, "coupon_bucket", "year_month")


def test_tied_test_scores_share_a_decile(spark, scored):
    # The decile boundaries are 0.3, 0.35, 0.4, 0.45 and then 0.5, so four are below a score of 0.5.
    expected = [(0, 1, 0, 1 / 4, 0, 0, 1), (4, 2, 1, 1 / 2, 1 / 2, 3 / 2, 1)]
    assert_rows(scores.score_decile_lift(spark, scored), expected)


def test_score_curves_have_one_point_per_distinct_test_score(spark, scored):
    expected = [(250_000, 1, 2, 1, 1, 1 / 3), (500_000, 1, 1, 1, 1 / 2, 1 / 2)]
    assert_rows(scores.loan_score_curves(spark, scored), expected)


def test_no_trades_when_signal_is_within_band(spark, scored):
    # The prices 90, 110 and 100 have z-scores of -1, 1 and 0: long, short and flat positions.
    grid = trading.backtest_parameter_grid(spark, scored).collect()
    metrics = {row[:3]: row[3:] for row in grid}
    long_return, short_return = 20 / 90, 10 / 110
    mean = (long_return + short_return) / 2
    stddev = (long_return - short_return) / math.sqrt(2)
    expected = (
        2,
        2,
        100,
        long_return + short_return,
        mean,
        mean / stddev * math.sqrt(12),
    )
    assert len(grid) == 24
    assert (
        metrics["monthly", 5, 2] == metrics["balanced", 2, 1] == pytest.approx(expected)
    )
    assert metrics["monthly", 2, 4] == (0, 0, None, 0, 0, 0)
