"""Fit many logistic regressions at once by Newton's method, with one data scan per iteration.

Scanning the data dominates the cost at scale. The incentive features are nearly collinear, so a
quasi-Newton solver needs hundreds of passes, repeated for every fold or penalty. With the exact
Hessian, all models converge in a few passes. Its dummy block is stored sparsely, so it grows with
the number of category levels and observed level pairs rather than quadratically.

In each pass, every task sums the loss, gradient and Hessian over its partition, and the partial
sums are combined by tree aggregation. Input rows are never shuffled, so a model that covers a large
share of them causes no task skew. The functions that run in tasks are closures over plain values,
so that executors don't need this package installed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydown.models.encoding import Encoding

MAX_ITERATIONS = 500
TOLERANCE = 1e-7
MAX_UNDAMPED_STEP = 10.0
FLOAT_EPSILON = 1e-12
MAX_FETCHED_BYTES = 64 * 2**20

_TREE_FAN_IN = 64
# Sized so a batch has enough rows per month to fill a block, and a block fits in the CPU cache.
_BATCH_ROWS, _BLOCK_ROWS = 100_000, 4_096
# Precomputing a block's pairwise feature products costs about as much as this many Hessians.
_FEW_TRIALS = 5

Batches = Iterator[pa.RecordBatch]
# Dense statistics (loss, gradient, dense Hessian columns), followed by the flat indices and values
# of the sparse dummy-by-dummy Hessian entries.
Sums = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Problem:
    """Minimise weighted log loss plus ``penalty / 2`` times the sum of squared coefficients.

    Covers the rows with keys from `first_key` to `last_key` inclusive, with features standardised
    by `mean` and `std`. The intercept is the first coefficient and is not penalised.
    """

    first_key: int
    last_key: int
    mean: np.ndarray
    std: np.ndarray
    positive_weight: float
    negative_weight: float
    penalty: float
    first_guess: np.ndarray


class Solution:
    """Solver state: the best point so far, its objective value, and the next step to try.

    Centring would make the dummy block dense, so the point uses raw 0/1 dummies and the intercept
    absorbs their means.
    """

    def __init__(self, problem: Problem, n_numeric: int):
        self._n_dense = 1 + n_numeric
        self._scale = np.r_[np.ones(self._n_dense), problem.std[n_numeric:]]
        self._centre = np.r_[np.zeros(self._n_dense), problem.mean[n_numeric:]]
        self._ridge = np.r_[0.0, problem.penalty * self._scale[1:] ** 2]
        self.point = problem.first_guess / self._scale
        self.point[0] -= self.point @ self._centre
        self.step = np.zeros(len(self.point))
        self.objective = math.inf
        self.converged = False

    @property
    def coefficients(self) -> np.ndarray:
        """The current point as coefficients of the standardised features."""
        return np.r_[
            self.point[0] + self.point @ self._centre, (self.point * self._scale)[1:]
        ]

    def advance(
        self, figures: np.ndarray, indices: np.ndarray, values: np.ndarray
    ) -> None:
        """Update the state from the loss, gradient and Hessian evaluated at ``point + step``."""
        if not np.isfinite(figures).all():
            raise ValueError("The features hold values too large to fit a model on")
        point = self.point + self.step
        n_params = len(self.point)
        objective = figures[0] + self._ridge @ point**2 / 2
        if objective > self.objective * (1 + FLOAT_EPSILON):
            self.step = self.step / 2
            return
        gradient = figures[1 : n_params + 1] + self._ridge * point
        columns = figures[n_params + 1 :].reshape(n_params, self._n_dense)
        step = -_solve_newton_system(
            columns, indices, values, self._ridge + FLOAT_EPSILON, gradient
        )
        # Half the squared Newton decrement estimates how far the objective is above its minimum.
        self.converged = -(gradient @ step) / 2 <= TOLERANCE * objective
        self.point, self.objective = point, float(objective)
        # Newton steps blow up where the loss is almost flat, so large steps may at most double.
        max_step = max(MAX_UNDAMPED_STEP, 2 * np.abs(self.step).max())
        self.step = step / max(1.0, np.abs(step).max() / max_step)


def minimise(
    panel_df: DataFrame, encoding: Encoding, key: Column, problems: Sequence[Problem]
) -> list[Solution]:
    """Solve `problems` over a materialized panel, to within `TOLERANCE` of each minimum.

    `key` is an integer column that assigns rows to problems. Raises ``ValueError`` if any fit
    does not converge.
    """
    # A single array column converts to Arrow twice as fast as separate columns.
    numeric_array = F.array(key, "y_next", F.lit(1.0), *encoding.numeric)
    input_df = panel_df.select(
        key.alias("key"), numeric_array.alias("numbers"), *encoding.levels
    )
    n_partitions = input_df.rdd.getNumPartitions()
    n_entries = max(len(encoding.dummies), 1) ** 2
    bytes_per_trial = 8 * (len(encoding.names) + 1) * (len(encoding.numeric) + 2)
    solutions = [Solution(problem, len(encoding.numeric)) for problem in problems]
    unconverged = list(zip(problems, solutions, strict=True))
    for _ in range(MAX_ITERATIONS):
        if not unconverged:
            break
        trials = [asdict(p) | {"point": s.point + s.step} for p, s in unconverged]
        min_key = min(p.first_key for p, _ in unconverged)
        max_key = max(p.last_key for p, _ in unconverged)
        stats, indices, values = _sum_over_batches(
            input_df.filter(f"key between {min_key} and {max_key}").drop("key"),
            _make_batch_evaluator(encoding, trials),
            n_partitions,
            bytes_per_trial * len(trials),
        )
        trial_ids, indices = np.divmod(indices, n_entries)
        for i, trial_stats in enumerate(stats.reshape(len(trials), -1)):
            unconverged[i][1].advance(
                trial_stats, indices[trial_ids == i], values[trial_ids == i]
            )
        unconverged = [
            (problem, solution)
            for problem, solution in unconverged
            if not solution.converged
        ]
    if unconverged:
        raise ValueError(
            f"{len(unconverged)} fits had not converged after {MAX_ITERATIONS} steps"
        )
    return solutions


def _solve_newton_system(
    columns: np.ndarray,
    indices: np.ndarray,
    values: np.ndarray,
    ridge: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve the Newton system for a Hessian given as dense `columns` and sparse dummy entries.

    The dense features are eliminated exactly (Schur complement), and the remaining system for the
    dummies is solved by preconditioned conjugate gradients.
    """
    n_dense = columns.shape[1]
    cross_block = columns[n_dense:]
    diagonal = columns[n_dense:, 0] + ridge[n_dense:]
    dense = columns[:n_dense] + np.diag(ridge[:n_dense])
    x_dense = np.linalg.solve(dense, rhs[:n_dense])
    coupling = np.linalg.solve(dense, cross_block.T)
    coords = np.divmod(indices, max(len(cross_block), 1))
    row = np.concatenate(coords)
    column = np.concatenate(coords[::-1])
    values = np.tile(values, 2)

    x_dummy = np.zeros(len(cross_block))
    residual = rhs[n_dense:] - cross_block @ x_dense
    direction = residual / diagonal
    error = residual @ direction
    threshold = error * FLOAT_EPSILON**2
    for _ in range(10 * len(cross_block)):
        if error <= threshold:
            break
        matvec = diagonal * direction - cross_block @ (coupling @ direction)
        matvec += np.bincount(row, values * direction[column], len(cross_block))
        step_size = error / (direction @ matvec)
        x_dummy = x_dummy + step_size * direction
        residual = residual - step_size * matvec
        prev_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / prev_error * direction
    return np.r_[x_dense - coupling @ x_dummy, x_dummy]


def _make_batch_evaluator(
    encoding: Encoding, trials: list[dict]
) -> Callable[[pa.RecordBatch], Sums]:
    """Return a function that computes a batch's loss, gradient and Hessian for all trials.

    Rows are processed in *blocks* that belong to the same trials. Each block is standardised and
    its pairwise feature products are computed once, then weighted for all those trials by matrix
    multiplication. Rows with identical category levels form a *group*, with constant dummies.
    """
    levels = {
        column: pa.array(names, pa.string())
        for column, names in encoding.levels.items()
    }
    n_dense = 1 + len(encoding.numeric)
    n_dummies = len(encoding.dummies)
    stacked = {name: np.array([trial[name] for trial in trials]) for name in trials[0]}
    first_keys = stacked["first_key"]
    last_keys = stacked["last_key"]
    points = stacked["point"]
    class_weights = np.stack([stacked["negative_weight"], stacked["positive_weight"]])
    means = np.insert(stacked["mean"][:, : n_dense - 1], 0, 0.0, axis=1)
    stds = np.insert(stacked["std"][:, : n_dense - 1], 0, 1.0, axis=1)
    dummy_coefs = np.vstack([points[:, n_dense:].T, np.zeros(len(trials))])
    key_bounds = np.union1d(first_keys, last_keys + 1)
    upper = np.triu_indices(n_dense)
    n_trials = len(trials)

    def encode_groups(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return row group IDs and each group's dummy index per category (`n_dummies` if none)."""
        group_key = np.zeros(len(batch), np.int64)
        offset = 0
        dummies = np.zeros((len(levels), len(batch)), np.int64)
        for dummy_ids, (column, names) in zip(dummies, levels.items(), strict=True):
            level_index = (
                pc.index_in(batch[column], names).fill_null(len(names)).to_numpy()
            )
            dummy_ids[:] = np.where(
                level_index < len(names), offset + level_index, n_dummies
            )
            group_key = group_key * (len(names) + 1) + level_index
            offset = offset + len(names)
        _, first_indices, group_ids = np.unique(
            group_key, return_index=True, return_inverse=True
        )
        return group_ids, dummies[:, first_indices]

    def find_runs(sorted_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end index of each run of equal values."""
        starts = np.flatnonzero(np.diff(sorted_ids, prepend=-1))
        return starts, np.append(starts[1:], len(sorted_ids))

    def compute_log_loss(logit: np.ndarray, label: np.ndarray, weights: np.ndarray):
        """Return each trial's loss and its first and second derivatives w.r.t. each row's logit."""
        weight = weights.take(label, axis=0)
        sign = 1.0 - 2 * label[:, None]
        neg_margin = logit * sign
        exp_term = np.exp(-np.abs(logit))
        loss = np.einsum(
            "ij,ij->j", weight, np.maximum(neg_margin, 0.0) + np.log1p(exp_term)
        )
        max_prob = 1 / (1 + exp_term)
        weight *= max_prob
        return (
            loss,
            np.maximum(exp_term, neg_margin > 0) * weight * sign,
            exp_term * max_prob * weight,
        )

    def compute_hessians(rows: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """Return the Hessian of the dense features for each trial."""
        if curvature.shape[1] <= _FEW_TRIALS:
            return np.stack(
                [(rows.T * row_weights) @ rows for row_weights in curvature.T]
            )
        features = rows.T.copy()
        products = np.empty((len(upper[0]), len(rows)))
        for i, (start, end) in enumerate(zip(*find_runs(upper[0]), strict=True)):
            np.multiply(features[i], features[i:], out=products[start:end])
        hessians = np.empty((curvature.shape[1], n_dense, n_dense))
        hessians[:, upper[0], upper[1]] = hessians[:, upper[1], upper[0]] = (
            curvature.T @ products.T
        )
        return hessians

    def sum_derivatives(
        rows: np.ndarray,
        dummies: np.ndarray,
        residual: np.ndarray,
        curvature: np.ndarray,
    ):
        """Return each trial's gradient and dense Hessian columns, in the block's scaling."""
        gradient = np.zeros((residual.shape[1], n_dense + n_dummies + 1))
        columns = np.zeros((*gradient.shape, n_dense))
        gradient[:, :n_dense], columns[:, :n_dense] = (
            residual.T @ rows,
            compute_hessians(rows, curvature),
        )
        for dummy in dummies:
            order = np.argsort(dummy, kind="stable")
            dummy, features, grad, hess = (
                a.take(order, 0) for a in (dummy, rows, residual, curvature)
            )
            starts, ends = find_runs(dummy)
            gradient[:, n_dense + dummy[starts]] = np.add.reduceat(grad, starts).T
            for start, end in zip(starts, ends, strict=True):
                columns[:, n_dense + dummy[start]] = (
                    hess[start:end].T @ features[start:end]
                )
        return gradient[:, :-1], columns[:, :-1]

    def evaluate_block(
        trial_ids: np.ndarray,
        data: np.ndarray,
        dummies: np.ndarray,
        offsets: np.ndarray,
    ):
        """Return the dense statistics and per-row curvature for the trials in `trial_ids`."""
        mean = means[trial_ids[0]]
        std = stds[trial_ids[0]]
        label = data[:, 0].astype(int)
        rows = (data[:, 1:] - mean) * (1 / std)
        # Each trial's features are ``rows @ rescaling``; the intercept column applies the shift.
        scale = np.divide(
            std,
            stds[trial_ids],
            out=np.ones_like(stds[trial_ids]),
            where=std != stds[trial_ids],
        )
        rescaling = scale[:, None] * np.eye(n_dense)
        rescaling[:, 0] += (mean - means[trial_ids]) / stds[trial_ids]
        slopes = np.einsum("tij,tj->it", rescaling, points[trial_ids, :n_dense])
        loss, residual, curvature = compute_log_loss(
            rows @ slopes + offsets, label, class_weights[:, trial_ids]
        )
        gradient, columns = sum_derivatives(rows, dummies, residual, curvature)
        for sums in (
            gradient[:, None, :n_dense],
            columns,
            columns[:, :n_dense].swapaxes(1, 2),
        ):
            sums[:] = sums @ rescaling
        return (
            np.column_stack([loss, gradient, columns.reshape(len(trial_ids), -1)]),
            curvature,
        )

    def evaluate_batch(batch: pa.RecordBatch) -> Sums:
        group_ids, dummies = encode_groups(batch)
        data = batch["numbers"].flatten().to_numpy().reshape(len(batch), -1)
        key_bucket = np.searchsorted(key_bounds, data[:, 0], side="right")
        order = np.argsort(key_bucket * len(batch) + group_ids, kind="stable")
        stats = np.zeros((n_trials, 1 + (n_dense + n_dummies) * (1 + n_dense)))
        group_offsets = dummy_coefs[dummies].sum(axis=0)
        group_curvature = np.zeros_like(group_offsets)
        for start, end in zip(*find_runs(key_bucket[order]), strict=True):
            key = data[order[start], 0]
            trial_ids = np.flatnonzero((first_keys <= key) & (key <= last_keys))
            if not len(trial_ids):
                continue
            for block in np.array_split(
                order[start:end], math.ceil((end - start) / _BLOCK_ROWS)
            ):
                starts, ends = find_runs(group_ids[block])
                group_trial_index = np.ix_(group_ids[block[starts]], trial_ids)
                row_offsets = np.repeat(
                    group_offsets[group_trial_index], ends - starts, axis=0
                )
                block_data = data.take(block, 0)[:, 1:]
                block_dummies = dummies.take(group_ids[block], 1)
                block_stats, curvature = evaluate_block(
                    trial_ids, block_data, block_dummies, row_offsets
                )
                stats[trial_ids] += block_stats
                group_curvature[group_trial_index] += np.add.reduceat(curvature, starts)
        indices = [np.zeros(0, np.int64)]
        values = [np.zeros(0)]
        for left, right in combinations(dummies, 2):
            has_both = (left < n_dummies) & (right < n_dummies)
            row_indices = np.arange(n_trials) * n_dummies + left[has_both, None]
            indices.append((row_indices * n_dummies + right[has_both, None]).ravel())
            values.append(group_curvature[has_both].ravel())
        return stats.ravel(), np.concatenate(indices), np.concatenate(values)

    return evaluate_batch


def _sum_over_batches(
    rows: DataFrame,
    evaluate: Callable[[pa.RecordBatch], Sums],
    n_partitions: int,
    partial_bytes: int,
) -> Sums:
    """Sum `evaluate` over all batches, tree-aggregating until the result is safe to collect."""
    schema = "figures array<double>, cells array<bigint>, values array<double>"

    def sum_partials(partials: Iterable[Sums]) -> Sums | None:
        stats = None
        indices = np.zeros(0, np.int64)
        values = np.zeros(0)
        for partial_stats, partial_indices, partial_values in partials:
            stats = partial_stats if stats is None else stats + partial_stats
            indices, inverse = np.unique(
                np.r_[indices, partial_indices], return_inverse=True
            )
            values = np.bincount(inverse, np.r_[values, partial_values]).astype(float)
        return None if stats is None else (stats, indices, values)

    def merge_totals(totals: pa.RecordBatch | pa.Table) -> Sums:
        records = zip(*totals.columns, strict=True)
        return sum_partials(
            [field.values.to_numpy() for field in record] for record in records
        )

    def coalesce_batches(batches: Batches) -> Batches:
        buffer, n_rows = [], 0
        for batch in chain(filter(len, batches), [None]):
            if buffer and (batch is None or n_rows + len(batch) > _BATCH_ROWS):
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
                buffer, n_rows = [], 0
            if batch is not None:
                buffer.append(batch)
                n_rows += len(batch)

    def make_reducer(
        batch_fn: Callable[[pa.RecordBatch], Sums],
    ) -> Callable[[Batches], Batches]:
        def reduce_partition(batches: Batches) -> Batches:
            if total := sum_partials(map(batch_fn, filter(len, batches))):
                yield pa.record_batch(
                    [[array] for array in total], ["figures", "cells", "values"]
                )

        return reduce_partition

    totals_df = rows.mapInArrow(
        lambda batches: make_reducer(evaluate)(coalesce_batches(batches)), schema
    )
    while n_partitions > 1 and n_partitions * partial_bytes > MAX_FETCHED_BYTES:
        n_partitions = math.ceil(n_partitions / _TREE_FAN_IN)
        totals_df = totals_df.repartition(n_partitions).mapInArrow(
            make_reducer(merge_totals), schema
        )
    return merge_totals(totals_df.toArrow())
