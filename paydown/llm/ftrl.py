"""Sparse multinomial logistic regression using follow-the-regularised-leader (McMahan, 2013)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydown.llm.tasks import prepare_workers


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with per-coordinate learning rates and elastic-net regularisation.

    The `l1` penalty drives weights to exactly 0. In each epoch, `n_shards` tasks start from the
    same state and train online on their own shard of the examples. Their updates are averaged.
    """

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    n_epochs: int = 3
    n_shards: int = 8

    def fit(self, examples: DataFrame, n_features: int, n_classes: int) -> np.ndarray:
        """Train the model and return a weight matrix of shape (`n_features`, `n_classes`).

        `examples` is a bounded sample with a zero-based ``label``, the arrays ``features`` and
        ``values``, and a random sort key ``lot`` that determines the training order.
        """
        prepare_workers(examples.sparkSession)
        state = np.zeros((2, n_features, n_classes), np.float32)
        for epoch in range(self.n_epochs):
            shuffled = examples.withColumn("lot", F.xxhash64("lot", F.lit(epoch)))
            deltas = self._epoch(shuffled, state)
            state.ravel()[deltas["cell"].to_numpy()] += deltas["change"].to_numpy()
        return self.weights(*state)

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised sum of all past linearised losses."""
        denominator = (self.smoothing + np.sqrt(grad_sq_sum)) / self.rate + self.l2
        return (np.clip(z, -self.l1, self.l1) - z) / denominator

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the optimiser state in place with one example."""
        z, grad_sq_sum = state.take(features, axis=1)
        weights = self.weights(z, grad_sq_sum)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_grad_sq_sum = grad_sq_sum + gradient**2
        sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.rate
        state[:, features] = z + gradient - sigma * weights, new_grad_sq_sum

    def _epoch(self, examples: DataFrame, state: np.ndarray) -> pa.Table:
        broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

        def train_shard(shard: pa.Table) -> pa.Table:
            local_state = broadcast_state.value.copy()
            shard = shard.sort_by("lot").select(["features", "values", "label"])
            for features, values, label in zip(*shard.columns, strict=True):
                self.learn(
                    local_state,
                    features.values.to_numpy(),
                    values.values.to_numpy(),
                    label.as_py(),
                )
            delta = (local_state - broadcast_state.value).ravel()
            return pa.table(
                {"cell": np.flatnonzero(delta), "change": delta[delta != 0]}
            )

        deltas = (
            examples.withColumn("shard", F.pmod("lot", F.lit(self.n_shards)))
            .groupBy("shard")
            .applyInArrow(train_shard, "cell long, change float")
            .groupBy("cell")
            .agg((F.sum("change") / self.n_shards).alias("change"))
            .toArrow()
        )
        broadcast_state.unpersist()
        return deltas


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises cross-entropy on held-out examples.

    Labels are smoothed with one pseudo-example per class, since perfect predictions would
    otherwise drive the temperature to zero. Returns 1 if there are no examples.
    """
    if not len(labels):
        return 1.0
    n_examples, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_examples + 1) / (n_examples + n_classes)
    low, high = 0.01, 100.0
    # The loss is convex in the inverse temperature, so bisect on the sign of its derivative.
    while high / low > 1.0001:
        middle = (low * high) ** 0.5
        overconfident = ((softmax(logits / middle) - targets) * logits).sum() > 0
        low, high = (middle, high) if overconfident else (low, middle)
    return high
