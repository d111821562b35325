"""Test sample size, bias and reproducibility."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paydown.operators.sampling import sample_loans, sample_rows
from paydown.queries.loans import sample_quarter_rows, sample_whole_loans
from paydown.queries.quality import sampling_bias
from paydown.queries.sql import load_query
from paydown.sources.tables import TableReader
from tests.building import collect_column, make_loan_month, make_tape
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def staged(spark, medium_folder):
    return TableReader(spark, medium_folder).loan_tape()


def is_plausible_sample_size(n_sampled: int, n_total: int) -> bool:
    return abs(n_sampled - 0.03 * n_total) <= 5 * math.sqrt(0.03 * n_total) + 5


def test_sample_size_per_quarter_rounds_half_to_even(spark):
    sizes = {"a": 16, "b": 17, "c": 50, "d": 150, "e": 250}
    rows = (
        make_loan_month(None, None, file_quarter=quarter)
        for quarter in Counter(sizes).elements()
    )
    counts_df = sample_rows(make_tape(spark, rows)).groupBy("file_quarter").count()
    assert dict(counts_df.collect()) == {"b": 1, "c": 2, "d": 4, "e": 8}


def test_sampled_rows_are_unchanged_and_uniformly_distributed(
    spark, medium_folder, staged
):
    population = staged.toPandas().set_index("row_id")
    sample = sample_quarter_rows(spark, medium_folder).toPandas().set_index("row_id")
    assert sample.index.is_unique
    assert sample.equals(population.loc[sample.index])
    population["drawn"] = population.index.isin(sample.index)
    for group_key in (
        "state",
        "act_period",
        population.index // 1000,
        population.index % 7,
    ):
        assert all(
            is_plausible_sample_size(group.sum(), len(group))
            for _, group in population.groupby(group_key).drawn
        )


def test_sample_depends_only_on_seed(staged):
    sampled_ids = collect_column(sample_rows(staged), "row_id")
    assert (
        collect_column(sample_rows(staged.repartition(5, "state")), "row_id")
        == sampled_ids
    )
    assert (
        collect_column(sample_rows(staged, max_ranked_rows=1), "row_id") == sampled_ids
    )
    assert collect_column(sample_rows(staged, seed=1), "row_id") != sampled_ids


def test_loans_are_sampled_independently_with_full_history(
    spark, medium_folder, staged
):
    sample_df = sample_whole_loans(spark, medium_folder)
    loan_ids = collect_column(sample_df.select("loan_id").distinct(), "loan_id")
    assert is_plausible_sample_size(
        len(loan_ids), staged.select("loan_id").distinct().count()
    )
    assert_same_rows(sample_df, staged.where(F.col("loan_id").isin(loan_ids)))
    in_2022 = F.col("act_period").endswith("2022")
    assert_same_rows(sample_loans(staged.where(in_2022)), sample_df.where(in_2022))


def test_sample_fraction_boundary_values(staged):
    assert sample_rows(staged, 1) is staged
    with pytest.raises(ValueError, match="above 0"):
        sample_rows(staged, 0)


def test_bias_report_uses_panel_built_from_each_sample(spark, medium_folder, staged):
    stats = {row.sample: row for row in sampling_bias(spark, medium_folder).collect()}
    samples = {
        "none": staged,
        "rows": sample_rows(staged),
        "loans": sample_loans(staged),
    }
    for name, sample_df in samples.items():
        (expected,) = run_sql(
            medium_folder,
            f"""
            WITH loan_tape AS (
                FROM main.loan_tape WHERE row_id IN (SELECT unnest({collect_column(sample_df, "row_id")}))
            )
            SELECT count(*), avg(y_next), avg(age_m), avg(burnout_months)
            FROM ({load_query("model_panel")})
            """,
        ).to_pylist()
        assert stats[name][1:] == pytest.approx(tuple(expected.values()))
    assert stats["rows"].mean_age < stats["none"].mean_age / 2 < stats["loans"].mean_age
