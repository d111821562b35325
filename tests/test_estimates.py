"""Tests that approximate results stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from paydown.execution import create_local_dataframe
from paydown.operators import profiles
from paydown.operators.bootstrap import bootstrap_coupon_speeds
from paydown.operators.cleaning import clean_loans
from paydown.operators.correlations import compute_correlations
from paydown.queries import profiles as reports
from paydown.queries.inputs import Inputs
from paydown.queries.scores import approx_state_auc
from tests.brute_force import compute_pairwise_auc
from tests.comparing import assert_same_rows


def test_approx_deciles_are_within_rank_error_bound(spark, medium_folder, panel):
    panel_pdf = panel.toPandas()
    edges = reports.approx_feature_deciles(spark, medium_folder).collect()
    assert len(edges) == 20 * 9
    for feature, decile_no, n_rows, edge in edges:
        assert n_rows == len(panel_pdf)
        assert (panel_pdf[feature] < edge).mean() <= decile_no / 10 + 0.001
        assert (panel_pdf[feature] <= edge).mean() >= decile_no / 10 - 0.001
    assert profiles.estimate_deciles(panel.limit(0)).isEmpty()


def test_approx_distinct_loans_are_within_tolerance_for_groups_and_totals(
    spark, medium_folder
):
    group_keys = ["state", "year_month"]
    cleaned_df = clean_loans(Inputs(spark, medium_folder).loan_tape())
    loans_pdf = cleaned_df.select("loan_id", *group_keys).dropna().toPandas()
    cube_inputs = [loans_pdf, loans_pdf.assign(state="all")]
    cube_inputs += [pdf.assign(year_month="all") for pdf in cube_inputs]
    expected = (
        pd.concat(cube_inputs).groupby(group_keys).loan_id.agg(["size", "nunique"])
    )
    actual = (
        reports.approx_distinct_loans(spark, medium_folder).fillna("all").toPandas()
    )
    actual = actual.set_index(group_keys).sort_index()
    assert actual.n_rows.equals(expected["size"])
    tolerance = (0.05 * expected["nunique"]).clip(lower=3)
    assert ((actual.approx_loans - expected["nunique"]).abs() <= tolerance).all()


@pytest.mark.parametrize("n_loans", [1_000, 3_000, 200_000])
def test_distinct_loan_estimate_is_invariant_to_duplicates_and_partitioning(
    spark, n_loans
):
    loans_df = spark.range(0, n_loans, numPartitions=1).selectExpr(
        "string(id) as loan_id", "'CA' as state", "date'2022-01-01' as act_period_dt"
    )
    baseline_counts, duplicated_counts = (
        profiles.estimate_distinct_loans(df).drop("n_rows")
        for df in (loans_df, loans_df.union(loans_df).repartition(7))
    )
    assert_same_rows(baseline_counts, duplicated_counts)
    assert baseline_counts.first().approx_loans == pytest.approx(n_loans, rel=0.03)


def test_approx_state_auc_is_within_tolerance(spark, medium_folder):
    scored_pdf = (
        Inputs(spark, medium_folder)
        .scored()
        .select("state", "y_next", "smm_pred")
        .toPandas()
    )
    actual = {
        row.state: row[1:] for row in approx_state_auc(spark, medium_folder).collect()
    }
    expected = {
        state: (
            len(group),
            group.y_next.sum(),
            compute_pairwise_auc(group.y_next, group.smm_pred),
        )
        for state, group in scored_pdf.groupby("state")
    }
    assert actual == {
        state: pytest.approx(stats, abs=0.002) for state, stats in expected.items()
    }


def test_bootstrap_intervals_match_analytic_standard_error(spark, medium_folder, panel):
    panel_pdf = panel.toPandas().assign(
        coupon=lambda pdf: (pdf.orig_rate * 2).round() / 2
    )
    intervals_df = reports.bootstrap_coupon_speeds(spark, medium_folder)
    n_checked = 0
    for interval in intervals_df.collect():
        loans = (
            panel_pdf[panel_pdf.coupon == interval.coupon_bucket]
            .groupby("loan_id")
            .y_next
        )
        n_rows = loans.size().sum()
        n_prepaid = loans.sum().sum()
        assert interval[1:4] == pytest.approx(
            (n_rows, loans.ngroups, n_prepaid / n_rows)
        )
        assert 0 <= interval.smm_low <= interval.smm_high <= 1
        if loans.ngroups >= 100 and n_prepaid >= 30:
            std_error = (
                np.sqrt(((loans.sum() - interval.smm_actual * loans.size()) ** 2).sum())
                / n_rows
            )
            bounds = interval.smm_actual + np.array([-1.96, 1.96]) * std_error
            assert interval.std_error == pytest.approx(std_error, rel=0.3)
            assert [interval.smm_low, interval.smm_high] == pytest.approx(
                bounds, abs=1.25 * std_error
            )
            n_checked += 1
    assert n_checked
    assert_same_rows(
        bootstrap_coupon_speeds(panel.repartition(3)), intervals_df, tolerance=0
    )


def test_correlations_handle_large_means_constant_columns_and_empty_input(spark):
    x, y = np.random.default_rng(0).normal(size=(2, 50))
    rows = zip(1e8 + x, x + y, [0.1] * 50, strict=True)
    df = create_local_dataframe(
        spark, rows, "far double, near double, still double"
    ).repartition(7)
    assert sorted(compute_correlations(df, df.columns).collect()) == [
        ("far", "near", 50, pytest.approx(np.corrcoef(x, x + y)[0, 1], abs=1e-7)),
        ("far", "still", 50, None),
        ("near", "still", 50, None),
    ]
    empty_input_result = compute_correlations(df.limit(0), df.columns).collect()
    assert [row[2:] for row in empty_input_result] == [(0, None)] * 3
