"""Tests for ranking metrics, quantile bins, histograms and densities against brute force."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paydown.execution import create_local_dataframe
from paydown.operators import curves, pool_fit
from paydown.operators.distributions import Distribution, assign_quantile_bins
from paydown.sources.results import POOLS
from tests.brute_force import compute_pairwise_auc
from tests.building import collect_column
from tests.measuring import measured


def make_scored_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "state string, y_next int, smm_pred double"
    ).repartition(3)


def make_pools_df(spark, scores_and_labels):
    rows = (
        ("2022-01", float(coupon), score, label / 10, 10, 100 * score, 10.0 * label)
        for coupon, (score, label) in enumerate(scores_and_labels)
    )
    return create_local_dataframe(spark, rows, POOLS.schema)


def make_values_df(spark, values):
    return create_local_dataframe(
        spark, ([value] for value in values), "x double"
    ).repartition(3)


@pytest.fixture(scope="module")
def scores():
    """Return uniform, heavily tied, tightly clustered, tiny and single-class score groups."""
    rng = np.random.default_rng(0)
    base = rng.uniform(size=3000)
    labels = (rng.uniform(size=3000) < base / 3).astype(int)
    groups = {
        "spread": base,
        "tied": np.where(base < 0.4, 0.0, np.where(base > 0.9, 1.0, base.round(2))),
        "crowded": 0.01 + base * 1e-13,
    }
    rows = [
        (name, y, s)
        for name, group in groups.items()
        for y, s in zip(labels, group, strict=True)
    ]
    rows += [
        ("tiny", 1, 0.2),
        ("tiny", 0, 0.2000001),
        ("negative", 0, 0.3),
        (None, 1, 0.5),
    ]
    return pd.DataFrame(rows, columns=["state", "y_next", "smm_pred"])


def compute_exact_aucs(scores):
    return {
        name: compute_pairwise_auc(group.y_next, group.smm_pred)
        for name, group in scores.groupby("state")
    }


@pytest.mark.parametrize("session", ["spark", "finely_sliced"])
def test_auc_is_exact(request, session, scores):
    scored_df = make_scored_df(request.getfixturevalue(session), scores.to_numpy())
    auc_df = curves.compute_roc_auc(scored_df, F.col("smm_pred"), ["state"]).select(
        "state", "auc"
    )
    assert dict(auc_df.collect()) == pytest.approx(
        compute_exact_aucs(scores), abs=1e-12
    )


def test_auc_scans_distinct_scores_only_for_partitioning_and_ranking(finely_sliced):
    rows = [("CA", int(n % 3 == 0), n / 1000) for n in range(1000)]
    with measured(finely_sliced) as metrics:
        (actual,) = curves.compute_roc_auc(
            make_scored_df(finely_sliced, rows), F.col("smm_pred")
        ).collect()
    assert actual == (1000, 334, 0.5)
    assert metrics.rows_read == 2 * len(rows)


@pytest.mark.parametrize("session", ["spark", "finely_sliced"])
def test_auc_counts_duplicates_and_excludes_rows_with_nulls(request, session):
    rows = [("CA", n % 2, n / 400) for n in range(400)] * 2
    rows += [("CA", 1, None), ("CA", None, 0.5), ("TX", 0, None), (None, 1, 0.5)]
    scored_df = make_scored_df(request.getfixturevalue(session), rows)
    auc_df = curves.compute_roc_auc(
        scored_df, F.col("smm_pred"), ["state"], {"rate": F.col("y_next")}
    )
    assert auc_df.collect() == [("CA", 800, 400, 0.5, 201 / 400)]


def test_auc_is_null_for_empty_input(spark):
    empty_df = make_scored_df(spark, [])
    score = F.col("smm_pred")
    assert curves.compute_roc_auc(empty_df, score).collect() == [(None, None, None)]
    assert curves.compute_roc_auc(empty_df, score, ["state"]).isEmpty()


def test_approx_auc_is_within_tolerance_for_every_group(spark, scores):
    auc_df = curves.approx_auc(make_scored_df(spark, scores.to_numpy()), ["state"])
    estimates = dict(auc_df.select("state", "approx_auc").collect())
    assert estimates == pytest.approx(compute_exact_aucs(scores), abs=0.002)


@pytest.mark.parametrize("n", [1, 2, 11, 997])
def test_quantile_bin_equals_number_of_edges_below_value(finely_sliced, n):
    values = np.random.default_rng(n).integers(-300, 600, n).clip(0).astype(float)
    edges = np.sort(values)[np.arange(1, 10) * (n - 1) // 10]
    binned_df = assign_quantile_bins(
        make_values_df(finely_sliced, [*values, None]), "x", {}
    )
    assert dict(binned_df.select("x", "quantile_bin").collect()) == {
        v: sum(edges < v) for v in values
    }


@pytest.mark.parametrize(
    "values", [np.arange(41) / 10, np.arange(300) ** 0.5 - 3, [2.0, 2.0]]
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=40)
    actual = (
        Distribution.of(make_values_df(spark, [*values, None]), F.col("x"))
        .histogram()
        .toPandas()
    )
    actual = actual.sort_values("bin_no")
    assert actual["count"].tolist() == counts.tolist()
    assert [*actual.bin_low, actual.bin_high.iloc[-1]] == pytest.approx(edges)


def test_density_matches_gaussian_kde(spark):
    values = np.array([0.0, 0.0, 1.0, 4.0, 9.0])
    bandwidth = values.std(ddof=1) * 5**-0.2
    distances = (np.linspace(0, 9, 200)[:, None] - values) / bandwidth
    expected = np.exp(-(distances**2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    density_df = Distribution.of(make_values_df(spark, values), F.col("x")).density()
    assert collect_column(density_df, "scaled_count", "point_no") == pytest.approx(
        expected * 5 * 9 / 40
    )


def test_constant_and_empty_columns_have_no_density(spark):
    constant, empty = (
        Distribution.of(make_values_df(spark, v), F.col("x")) for v in ([0.1] * 7, [])
    )
    assert constant.density().isEmpty()
    assert empty.density().isEmpty() and empty.histogram().isEmpty()


def test_pool_curves_handle_tied_scores(spark):
    pools = make_pools_df(spark, [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)])
    assert sorted(pool_fit.roc_curve(pools).collect()) == [
        (0, None, 0, 0, 0.875),
        (1, 0.9, 0, 0.5, 0.875),
        (2, 0.5, 0.5, 1, 0.875),
        (3, 0.1, 1, 1, 0.875),
    ]
    assert sorted(pool_fit.pr_curve(pools).collect()) == [
        (0, 0.1, 0.5, 1),
        (1, 0.5, 2 / 3, 1),
        (2, 0.9, 1, 0.5),
        (3, None, 1, 0),
    ]
    calibration = sorted(pool_fit.calibration(pools).collect())
    assert calibration == [(0, 1, 0.1, 0), (4, 2, 0.5, 0.5), (8, 1, 0.9, 1)]


def test_pool_curves_with_many_scores_are_exact_and_use_partitioned_windows(
    finely_sliced,
):
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 900, 1_200) / 900
    labels = (rng.uniform(size=1_200) < scores).astype(int)
    pools = make_pools_df(finely_sliced, zip(scores, labels, strict=True))
    roc = pool_fit.roc_curve(pools)
    pr = pool_fit.pr_curve(pools)

    thresholds = np.unique(scores)[::-1]
    label_counts = np.array(
        [np.bincount(labels[scores == score], minlength=2) for score in thresholds]
    )
    fp, tp = label_counts.cumsum(axis=0).T
    fpr, tpr = fp / fp[-1], tp / tp[-1]
    is_corner = [True, *(label_counts[1:-1] != label_counts[2:]).any(axis=1), True]
    expected_roc = [(None, 0, 0), *np.column_stack([thresholds, fpr, tpr])[is_corner]]
    expected_pr = [
        *np.column_stack([thresholds, tp / (tp + fp), tpr])[::-1],
        (None, 1, 0),
    ]
    auc = pytest.approx(
        compute_pairwise_auc(pd.Series(labels), pd.Series(scores)), abs=1e-12
    )
    assert sorted(roc.collect()) == [
        (n, *point, auc) for n, point in enumerate(expected_roc)
    ]
    assert sorted(pr.collect()) == [(n, *point) for n, point in enumerate(expected_pr)]
    for curve in (roc, pr):
        plan = curve._jdf.queryExecution().optimizedPlan().toString()
        assert "windowspecdefinition(threshold" not in plan


def test_pool_curves_handle_null_scores_and_empty_input(spark):
    pools = make_pools_df(spark, [(0.9, 1)]).withColumn(
        "smm_model", F.lit(None).cast("double")
    )
    assert pool_fit.roc_curve(pools).collect() == [(0, None, None, None, None)]
    assert pool_fit.pr_curve(pools).collect() == [(0, None, 1, 0)]
    assert pool_fit.roc_curve(pools.limit(0)).isEmpty()
    assert pool_fit.pr_curve(pools.limit(0)).isEmpty()


def test_single_class_pools_have_null_auc_and_correlation(spark):
    pools = make_pools_df(spark, [(0.9, 1), (0.5, 1), (0.3, 1), (0.1, 1)])
    points = sorted(pool_fit.roc_curve(pools).collect())
    assert points == [
        (0, None, None, 0, None),
        (1, 0.9, None, 0.25, None),
        (2, 0.1, None, 1, None),
    ]
    assert pool_fit.fit_summary(pools).first() == (4, None, 10, 90)


def test_heatmap_rejects_duplicate_pools(spark):
    pools = make_pools_df(spark, [(0.9, 1), (0.5, 0)])
    with pytest.raises(ValueError, match="twice"):
        pool_fit.heatmaps(pools.union(pools.limit(1)))


def test_heatmap_supports_high_cardinality_coupons(spark):
    pools = spark.range(12_000).selectExpr(
        "if(id = 7, '2022-01', '2022-02') as year_month",
        "id / 2 as coupon_bucket",
        "double(id) as cpr_model",
        "0D as cpr_actual",
    )
    rows = (
        pool_fit.heatmaps(pools)
        .where("measure = 'cpr_model'")
        .orderBy("year_month")
        .collect()
    )
    assert rows[0].coupons == rows[1].coupons == [i / 2 for i in range(12_000)]
    assert rows[0].cells == [7 if i == 7 else None for i in range(12_000)]
    assert rows[1].cells == [None if i == 7 else i for i in range(12_000)]
