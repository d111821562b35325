"""Compare sums computed for many fits in shared passes with per-fit reference values."""

import numpy as np
import pyarrow as pa
import pytest

from paydown.models import newton
from paydown.models.encoding import Encoding
from tests.brute_force import sigmoid


@pytest.mark.parametrize("n_trials", [1, 3, 12])
def test_batch_evaluator_matches_per_trial_loss_gradient_and_hessian(
    n_trials, monkeypatch
):
    monkeypatch.setattr(newton, "_BLOCK_ROWS", 16)
    rng, n = np.random.default_rng(0), 900
    key = rng.integers(-5, 20, n)
    label = rng.random(n) < 0.2
    numeric_features = rng.random((n, 2))
    first, second = rng.choice([*"abc", None], (2, n))
    numeric_matrix = np.column_stack([key, label, np.ones(n), numeric_features])
    batch = pa.record_batch(
        {"numbers": numeric_matrix.tolist(), "first": first, "second": second}
    )
    trials = [
        {
            "first_key": i - 3,
            "last_key": i + 5,
            "mean": rng.normal(size=5),
            "std": rng.random(5) + 0.5,
            "positive_weight": 2.0 + i,
            "negative_weight": 0.5,
            "point": rng.normal(size=6),
        }
        for i in range(n_trials)
    ]
    encoding = Encoding(["x", "y"], {"first": ["a", "b"], "second": ["c"]})
    dense_sums, sparse_indices, sparse_values = newton._make_batch_evaluator(
        encoding, trials
    )(batch)
    cross_terms = np.bincount(sparse_indices, sparse_values, 9 * n_trials).reshape(
        n_trials, 3, 3
    )

    for trial, actual, trial_cross_terms in zip(
        trials, dense_sums.reshape(n_trials, -1), cross_terms, strict=True
    ):
        scaled = (numeric_features - trial["mean"][:2]) / trial["std"][:2]
        features = np.column_stack(
            [np.ones(n), scaled, first == "a", first == "b", second == "c"]
        )
        weight = np.where(label, trial["positive_weight"], trial["negative_weight"])
        weight *= (trial["first_key"] <= key) & (key <= trial["last_key"])
        logit = features @ trial["point"]
        loss = weight @ (np.logaddexp(0, logit) - label * logit)
        score = sigmoid(logit)
        hessian = (features.T * weight * score * (1 - score)) @ features
        expected = np.r_[
            loss, (weight * (score - label)) @ features, hessian[:, :3].ravel()
        ]
        assert actual == pytest.approx(expected, rel=1e-9)
        assert trial_cross_terms == pytest.approx(np.triu(hessian[3:, 3:], 1), rel=1e-9)


def test_task_processes_all_rows_in_few_bounded_batches(spark):
    def get_batch_stats(batch):
        return (
            np.array([1.0, len(batch), len(batch) > 100_000]),
            np.zeros(0, int),
            np.zeros(0),
        )

    totals, _, _ = newton._sum_over_batches(
        spark.range(0, 250_000, 1, 1), get_batch_stats, 1, 24
    )
    assert totals.tolist() == [3, 250_000, 0]
