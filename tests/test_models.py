"""Compare fitted models with exact in-memory solutions on the same rows."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from paydown.execution import materialize, create_local_dataframe
from paydown.models import logistic, states, validation
from paydown.models.encoding import Design
from paydown.models.forest import train_and_score_challenger
from paydown.models.incentive_curve import fit_incentive_curve
from paydown.models.periods import Month, Period
from paydown.models.scoring import load_model, top_coefficients
from paydown.queries import fitting, scores
from paydown.queries.sql import load_query
from paydown.sources.tables import TableReader
from tests.brute_force import (
    BalancedLogit,
    build_feature_matrix,
    is_train,
    compute_pairwise_auc,
    sigmoid,
    with_intercept,
)
from tests.building import month
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def rows(panel):
    return panel.toPandas().sort_values("row_id", ignore_index=True)


@pytest.fixture(scope="module")
def design(panel):
    return Design.of(panel)


def fit_reference_model(rows, train_mask, c=1.0):
    """Fit on the training rows and return the problem, its minimum objective and all row scores."""
    features = build_feature_matrix(rows, train_mask)
    problem = BalancedLogit(features[train_mask], rows.y_next[train_mask], c)
    optimum = problem.minimiser()
    return (
        problem,
        problem.objective(optimum),
        sigmoid(with_intercept(features) @ optimum),
    )


def get_coefficients(model):
    return np.array([term.coefficient for term in model.terms])


@pytest.mark.parametrize(
    ("sizes", "n_train_months"),
    [
        ([], 0),
        ([5], 1),
        ([4, 1], 1),
        ([4, 2], 2),
        ([8, 1, 1], 1),
        ([8, 1, 2], 2),
        ([1, 1, 98], 3),
    ],
)
def test_train_split_includes_month_of_quantile_row(sizes, n_train_months):
    period = Period(
        tuple(Month(month(2022, n + 1), size, 0) for n, size in enumerate(sizes))
    )
    train, test = period.split()
    assert (len(train.months), train.months + test.months) == (
        n_train_months,
        period.months,
    )


def test_logistic_fit_minimizes_objective(spark, medium_folder, rows):
    problem, min_objective, _ = fit_reference_model(rows, is_train(rows))
    terms = (
        fitting.fit_logistic_model(spark, medium_folder).toPandas().set_index("feature")
    )
    ordered = terms.loc[["intercept", *problem.features.columns]]
    assert len(ordered) == len(terms)
    assert problem.objective(ordered.coefficient.to_numpy()) == pytest.approx(
        min_objective, rel=1e-6
    )
    ranked = terms.dropna().sort_values("importance_rank")
    assert ranked.importance_rank.tolist() == list(range(1, len(terms)))
    assert ranked.coefficient.abs().is_monotonic_decreasing


def test_scores_and_auc_match_reference_model(spark, medium_folder, rows):
    train_mask = is_train(rows)
    _, _, reference_scores = fit_reference_model(rows, train_mask)
    scored = fitting.fitted_model_scores(spark, medium_folder).toPandas()
    scored = scored.sort_values("row_id", ignore_index=True)
    assert (scored.split_name == "train").equals(train_mask)
    assert np.abs(scored.smm_pred - reference_scores).mean() < 1e-4

    metrics = fitting.fitted_model_auc(spark, medium_folder).first()
    assert metrics[:3] == (
        train_mask.sum(),
        (~train_mask).sum(),
        rows.y_next[~train_mask].sum(),
    )
    expected = [
        compute_pairwise_auc(rows.y_next[mask], scored.smm_pred[mask])
        for mask in (train_mask, ~train_mask)
    ]
    assert [metrics.train_auc, metrics.test_auc] == pytest.approx(expected, abs=1e-6)


def test_high_cardinality_design_converges_in_few_passes(panel):
    def hash_bucket(n_levels):
        return F.pmod(F.xxhash64("loan_id"), F.lit(n_levels)).cast("string")

    high_cardinality_df = materialize(
        panel.withColumns({"state": hash_bucket(601), "purpose": hash_bucket(151)})
    )
    design = Design.of(high_cardinality_df)
    newton = logistic.newton
    with patch.object(
        newton, "_sum_over_batches", wraps=newton._sum_over_batches
    ) as sum_spy:
        (fit,) = logistic.fit_many(design, [logistic.TrainingSpec(design.train)])
    assert len(design.encoding.dummies) > 600 and sum_spy.call_count <= 12

    rows = high_cardinality_df.toPandas()
    train_mask = is_train(rows)
    problem = BalancedLogit(
        build_feature_matrix(rows, train_mask)[train_mask], rows.y_next[train_mask]
    )
    coefficients = get_coefficients(fit.model)
    objective = problem.objective(coefficients)
    assert objective == pytest.approx(
        problem.objective(problem.minimiser(coefficients)), rel=1e-6
    )
    assert fit.objective_per_row == pytest.approx(objective / design.train.n_rows)


def test_fit_raises_when_not_converged(panel, design, monkeypatch):
    monkeypatch.setattr(logistic.newton, "MAX_ITERATIONS", 1)
    with pytest.raises(ValueError, match="not converged"):
        logistic.fit_logistic(design, design.train)
    with pytest.raises(ValueError, match="not converged"):
        states.fit_state_models(panel)


def test_tree_aggregation_gives_same_coefficients(panel, design, monkeypatch):
    expected = get_coefficients(logistic.fit_logistic(design, design.train))
    monkeypatch.setattr(logistic.newton, "MAX_FETCHED_BYTES", 0)
    assert panel.rdd.getNumPartitions() > 1
    actual = get_coefficients(logistic.fit_logistic(design, design.train))
    assert actual == pytest.approx(expected, abs=1e-8)


def test_holdout_labels_do_not_leak_into_fit(panel, design):
    flipped_label = F.when(design.train.holds_row(), F.col("y_next")).otherwise(
        1 - F.col("y_next")
    )
    flipped_design = Design.of(panel.withColumn("y_next", flipped_label))
    original, refitted = (
        get_coefficients(logistic.fit_logistic(d, d.train))
        for d in (design, flipped_design)
    )
    assert original == pytest.approx(refitted, abs=1e-8)


def test_single_class_labels_raise_or_return_nulls(panel):
    all_negative_df = panel.withColumn("y_next", F.lit(0))
    design = Design.of(all_negative_df)
    with pytest.raises(ValueError, match="train rows must hold both labels"):
        logistic.fit_logistic(design, design.train)
    with pytest.raises(ValueError, match="fit rows must hold both labels"):
        validation.penalty_search(design)
    with pytest.raises(ValueError, match="train rows must hold both labels"):
        train_and_score_challenger(all_negative_df)
    assert fit_incentive_curve(all_negative_df).first()[1:] == (
        0,
        None,
        None,
        None,
        None,
        None,
    )
    folds = validation.walk_forward_auc(design).toPandas()
    assert len(folds) == 8 and folds[["objective_per_row", "test_auc"]].isna().all(
        axis=None
    )


def test_walk_forward_folds_train_on_prior_half_years(spark, medium_folder, rows):
    folds = sorted(fitting.walk_forward_auc(spark, medium_folder).collect())
    half_years = rows.act_period_dt.map(validation.half_year)
    assert [fold.fold_start for fold in folds] == sorted(set(half_years))[1:]
    for fold in folds:
        train_mask = half_years < fold.fold_start
        test_mask = half_years == fold.fold_start
        labels = rows.y_next
        assert fold[1:5] == (
            train_mask.sum(),
            labels[train_mask].sum(),
            test_mask.sum(),
            labels[test_mask].sum(),
        )
        if fold.n_train_positive:
            _, min_objective, reference_scores = fit_reference_model(rows, train_mask)
            assert fold.objective_per_row == pytest.approx(
                min_objective / train_mask.sum(), rel=1e-6
            )
            expected_auc = compute_pairwise_auc(
                labels[test_mask], reference_scores[test_mask]
            )
            assert fold.test_auc == pytest.approx(expected_auc, abs=0.005)


def test_penalty_search_selects_best_validation_auc(spark, medium_folder, rows):
    candidates = sorted(fitting.penalty_search(spark, medium_folder).collect())
    train_mask = is_train(rows)
    fit_mask = is_train(rows[train_mask]).reindex(rows.index, fill_value=False)
    validation_mask = train_mask & ~fit_mask
    for candidate in candidates:
        c = 10.0**candidate.log10_c
        _, min_objective, reference_scores = fit_reference_model(rows, fit_mask, c)
        assert (candidate.n_fit, candidate.n_validation) == (
            fit_mask.sum(),
            validation_mask.sum(),
        )
        assert candidate.objective_per_row == pytest.approx(
            min_objective / c / fit_mask.sum(), rel=1e-6
        )
        expected_auc = compute_pairwise_auc(
            rows.y_next[validation_mask], reference_scores[validation_mask]
        )
        assert candidate.validation_auc == pytest.approx(expected_auc, abs=0.002)
    best = max(candidates, key=lambda candidate: candidate.validation_auc)
    assert [candidate for candidate in candidates if candidate.is_best] == [best]


def test_each_state_model_minimizes_its_objective(spark, medium_folder, rows):
    train_mask = is_train(rows)
    features = build_feature_matrix(rows, train_mask)[list(states.STATE_MODEL_FEATURES)]
    state_models = fitting.fit_state_models(spark, medium_folder).collect()
    assert {model.state for model in state_models} == set(
        rows.state[train_mask].dropna()
    )
    assert any(model.n_positive == 0 for model in state_models)
    for model in state_models:
        state_mask = train_mask & (rows.state == model.state)
        assert (model.n_rows, model.n_positive) == (
            state_mask.sum(),
            rows.y_next[state_mask].sum(),
        )
        if model.n_positive == 0:
            assert model[3:] == (None,) * 5
            continue
        problem = BalancedLogit(features[state_mask], rows.y_next[state_mask])
        objective = problem.objective(np.array(model[3:7]))
        assert objective == pytest.approx(
            problem.objective(problem.minimiser()), rel=1e-6
        )
        assert model.objective_per_row == pytest.approx(
            objective / model.n_rows, rel=1e-9
        )


def test_offsets_match_bisection_on_train_rows(spark, medium_folder, rows):
    offsets = scores.calibrate_state_offsets(spark, medium_folder).toPandas()
    logits = run_sql(medium_folder, load_query("score_loan_months")).to_pandas()[
        ["row_id", "logit"]
    ]
    by_state = dict(
        list(rows[is_train(rows)].merge(logits, on="row_id").groupby("state"))
    )
    assert dict(zip(offsets.state, offsets.n_rows, strict=True)) == {
        state: len(state_rows) for state, state_rows in by_state.items()
    }
    for state, offset in offsets.dropna()[["state", "logit_offset"]].to_numpy():
        state_rows, low, high = by_state[state], -50.0, 50.0
        while high - low > 1e-9:
            middle = (low + high) / 2
            overpredicts = (
                sigmoid(state_rows.logit.to_numpy() + middle).sum()
                > state_rows.y_next.sum()
            )
            low, high = (low, middle) if overpredicts else (middle, high)
        assert offset == pytest.approx(low, abs=1e-7)
    assert offsets.logit_offset.isna().equals(offsets.smm_actual == 0)
    calibrated = offsets.dropna()
    assert calibrated.smm_after.tolist() == pytest.approx(
        calibrated.smm_actual.tolist(), rel=1e-8
    )
    assert (calibrated.logit_offset > 0).equals(
        calibrated.smm_actual > calibrated.smm_before
    )


def test_calibration_scales_to_many_states(spark):
    scored_df = spark.range(220_000).selectExpr(
        "string(id div 2) as state",
        "int(id % 2) as y_next",
        "0.25D as logit",
        "date'2022-01-01' as act_period_dt",
    )
    offsets_df = states.calibrate_state_offsets(scored_df)
    assert offsets_df.where("abs(logit_offset + 0.25) < 1e-7").count() == 110_000


def test_calibration_handles_extreme_logits(spark):
    logits = {"low": -900.0, "high": 60.0, "right": -np.log(3)}
    rows = [(state, y, logit) for state, logit in logits.items() for y in (0, 0, 0, 1)]
    rows += [("always", 1, 0.0), (None, 0, 0.0)]
    scored_df = create_local_dataframe(
        spark, rows, "state string, y_next int, logit double"
    )
    dated_df = scored_df.withColumn("act_period_dt", F.lit(month(2022, 1)))
    offsets_df = states.calibrate_state_offsets(dated_df).select(
        "state", "logit_offset"
    )
    expected = {state: -np.log(3) - logit for state, logit in logits.items()} | {
        "always": None
    }
    assert dict(offsets_df.collect()) == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize("curve", [(0.1, 0.7, 3.0, 0.8), (0.9, 0.2, 0.7, -2.0)])
def test_incentive_curve_fit_recovers_known_parameters(spark, curve):
    low, high, slope, midpoint = curve
    rate = low + (high - low) / (
        1 + F.exp(-slope * (F.col("refi_incentive") - midpoint))
    )
    # Generate 1,000 rows for each of 41 incentive values, prepaying at the rate given by the curve.
    df = spark.range(41_000).withColumn(
        "refi_incentive", F.floor(F.col("id") / 1000) / 4 - 5
    )
    df = df.withColumn("y_next", (F.col("id") % 1000 + 0.5 < 1000 * rate).cast("int"))
    fit = fit_incentive_curve(
        df.withColumn("act_period_dt", F.lit(month(2022, 1)))
    ).first()
    assert fit[2:6] == pytest.approx(curve, abs=0.01)


def test_incentive_curve_r_squared_is_correct_and_no_worse_than_grid_search(
    spark, medium_folder, rows
):
    fit = fitting.fit_incentive_curve(spark, medium_folder).first()
    incentive, labels = rows[is_train(rows)][["refi_incentive", "y_next"]].to_numpy().T

    def r_squared(predicted):
        return 1 - np.mean((labels - predicted) ** 2) / labels.var()

    s_curve = sigmoid(fit.slope * (incentive - fit.midpoint))
    predicted = fit.low_rate + (fit.high_rate - fit.low_rate) * s_curve
    assert fit.explained == pytest.approx(r_squared(predicted), rel=1e-8)
    for slope in (1, 2, 4, 8):
        for midpoint in (0, 0.5, 1, 1.5):
            s_curve = sigmoid(slope * (incentive - midpoint))
            assert fit.explained >= r_squared(
                np.polyval(np.polyfit(s_curve, labels, 1), s_curve)
            )


def test_challenger_captures_interaction_missed_by_logistic_model(panel, rows):
    # Splitting at the medians ensures neither feature predicts the label on its own.
    low_dti, low_balance = (
        F.col(name) < rows[name].median() for name in ("dti", "log_orig_upb")
    )
    interaction_df = materialize(
        panel.withColumn("y_next", (low_dti == low_balance).cast("int"))
    )
    design = Design.of(interaction_df)
    train, test = design.period.split()
    scored = train_and_score_challenger(interaction_df).toPandas()
    assert (
        validation.period_auc(
            interaction_df, logistic.fit_logistic(design, train), test
        )
        < 0.7
    )
    assert compute_pairwise_auc(scored.y_next, scored.score) > 0.85


def test_challenger_scores_every_test_row(spark, medium_folder, rows):
    scored = fitting.nonlinear_challenger_scores(spark, medium_folder).toPandas()
    test_mask = ~is_train(rows)
    _, _, reference_scores = fit_reference_model(rows, ~test_mask)
    assert sorted(scored.row_id) == rows.row_id[test_mask].tolist()
    assert scored.score.between(0, 1).all()
    logistic_auc = compute_pairwise_auc(
        rows.y_next[test_mask], reference_scores[test_mask]
    )
    assert compute_pairwise_auc(scored.y_next, scored.score) > logistic_auc - 0.03


def test_unknown_model_or_missing_coefficient_column_raises(spark, small_folder):
    terms_df = TableReader(spark, small_folder).model_terms()
    with pytest.raises(ValueError, match="no stored model named 'Monthly'"):
        load_model(terms_df, "Monthly")
    with pytest.raises(ValueError, match="coefficient"):
        top_coefficients(terms_df.drop("coefficient"))
