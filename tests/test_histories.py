"""Tests for labels, rate fills and burnout, including invariance to partitioning."""

from random import Random

import pytest
from pyspark.sql import functions as F

from paydown.execution import ROWS_PER_SLICE_SETTING
from paydown.operators import labels, panel
from paydown.operators.cleaning import clean_loans
from paydown.operators.rates import fill_as_of, fill_in_table_order
from paydown.queries.sql import load_query
from paydown.schemas import NUMERIC_FEATURES
from paydown.sources.tables import TableReader
from tests.awkward import SKEWED_LOAN_ID
from tests.building import collect_column, make_loan_month, rates, make_tape
from tests.comparing import assert_same_rows, run_sql


def test_events_labels_censoring_and_age(spark):
    cases = [
        (make_loan_month("A", "012022"), (0, 0, 0)),
        (make_loan_month("A", "022022"), (0, 1, 1)),
        (make_loan_month("A", "032022", payoff=True), (1, 0, 2)),
        (make_loan_month("B", "12022"), (0, 1, 0)),
        (make_loan_month("B", "062022", zero_bal_code="1", zb_dte="62022"), (1, 0, 5)),
        (make_loan_month("C", "042022"), None),
        (make_loan_month("C", "032022", payoff=True), None),
        (make_loan_month("C", "022022"), (0, 1, 1)),
        (make_loan_month("C", "012022", payoff=True), (1, 0, 0)),
        (make_loan_month("D", None), (0, 0, None)),
        (make_loan_month("D", "012022", payoff=True, zero_bal_code="03"), (0, 0, 0)),
        (make_loan_month("E", "012022", payoff=True, zb_dte="022022"), (0, 0, 0)),
        (make_loan_month("F", "012022", payoff=True, zero_bal_code="011"), (0, 0, 0)),
        (make_loan_month("G", "012022", payoff=True, zb_dte=None), (0, 0, 0)),
        (make_loan_month("H", "012022", product="ARM"), None),
        (make_loan_month(None, "012022"), None),
    ]
    labelled_df = labels.build_labelled_histories(
        make_tape(spark, (row for row, _ in cases))
    ).rows
    actual = {
        row.row_id: (row.event_prepay, row.y_next, row.age_m)
        for row in labelled_df.collect()
    }
    assert actual == {
        row_id: expected for row_id, (_, expected) in enumerate(cases) if expected
    }


def test_labels_use_only_zero_balance_code_without_product_and_exit_date(spark):
    rows = [
        make_loan_month("A", "012022", product="ARM"),
        make_loan_month("A", "bad", zero_bal_code="1"),
    ]
    labelled_df = labels.prepayment_labels(
        make_tape(spark, rows).drop("product", "zb_dte")
    )
    assert collect_column(labelled_df, "event_prepay", "row_id") == [0, 1]
    assert collect_column(labelled_df, "y_next", "row_id") == [1, 0]


def test_panel_accepts_uppercase_columns_and_omits_missing_categorical(spark):
    staged_df = make_tape(spark, [make_loan_month("A", "012022")]).drop("purpose")
    uppercase_df = staged_df.toDF(*map(str.upper, staged_df.columns))
    panel_df = panel.model_panel(uppercase_df, rates(spark, {"2022-01": 5.0}))
    assert panel_df.columns[-2:] == ["state", "channel"]
    assert collect_column(panel_df, "fico_x_incentive") == [740 * 1.25]


def test_clean_loans_raises_on_missing_period_column(spark):
    with pytest.raises(ValueError, match="lacks required column.*act_period"):
        clean_loans(make_tape(spark, []).drop("act_period"))


@pytest.mark.parametrize(
    ("fill", "expected"),
    [
        (fill_in_table_order, [6.95, 4.17, 4.17, 4.17, None]),
        (fill_as_of, [6.95, 6.95, 4.17, 4.17, 6.95]),
    ],
)
def test_fills_missing_market_rates(spark, fill, expected):
    loan_months = [
        ("A", "122023"),
        ("A", "012024"),
        ("B", "032022"),
        ("B", "042022"),
        ("B", "012024"),
    ]
    staged_df = make_tape(spark, (make_loan_month(*key) for key in loan_months))
    histories = panel.build_histories_with_rates(
        staged_df, rates(spark, {"2022-03": 4.17, "2023-12": 6.95}), fill
    )
    assert collect_column(histories.rows, "market_rate", "row_id") == expected


@pytest.mark.parametrize("fill", [fill_in_table_order, fill_as_of])
def test_panel_is_empty_when_all_rates_are_null(spark, fill):
    staged_df = make_tape(spark, [make_loan_month("A", "012022")])
    assert panel.model_panel(staged_df, rates(spark, {"2022-01": None}), fill).isEmpty()


@pytest.mark.parametrize(
    ("seed", "rows_per_slice"), [(1, 1), (2, 2), (3, 3), (4, 5), (5, 12)]
)
def test_panel_is_invariant_to_partition_boundaries(
    spark, tmp_path, seed, rows_per_slice
):
    """Use sparse rates to force fills across many partition boundaries."""
    rng = Random(seed)
    periods = [
        f"{month:02}{year}" for year in (2022, 2023, 2024) for month in (1, 2, 3)
    ] + ["bad"]
    loan_ids = rng.choices("AAAAAABCDEEEFGHIJKL", k=60)
    rows = [
        make_loan_month(loan_id, rng.choice(periods), rng.random() < 0.1)
        for loan_id in loan_ids
    ]
    make_tape(spark, rows).write.parquet(str(tmp_path / "loan_tape.parquet"))
    sparse_rates_df = rates(spark, {"2022-02": 3.0, "2023-03": 7.0})
    sparse_rates_df.write.parquet(str(tmp_path / "market_rates.parquet"))
    session = spark.newSession()
    session.conf.set(ROWS_PER_SLICE_SETTING, rows_per_slice)
    reader = TableReader(session, str(tmp_path))

    panel_df = panel.model_panel(reader.loan_tape(), reader.market_rates())
    assert_same_rows(panel_df, run_sql(tmp_path, load_query("model_panel")))


def test_skewed_loan_is_split_across_partitions(finely_sliced, awkward_folder):
    histories = labels.build_event_histories(
        TableReader(finely_sliced, awkward_folder).loan_tape()
    )
    partition_sizes = collect_column(
        histories.gathered().rows.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert histories.split_loans == (SKEWED_LOAN_ID,)
    assert (
        histories.rows.where(F.col("loan_id") == SKEWED_LOAN_ID).count()
        > sum(partition_sizes) / 3.2
    )
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_has_complete_features_matches_rows_without_nulls(spark, awkward_folder):
    reader = TableReader(spark, awkward_folder)
    features_df = panel.compute_features(
        panel.build_histories_with_rates(reader.loan_tape(), reader.market_rates())
    )
    actual = features_df.select(
        *NUMERIC_FEATURES, panel.has_complete_features().alias("complete")
    ).toPandas()
    assert not actual.complete.all()
    assert actual.complete.equals(actual.notna().all(axis=1))
