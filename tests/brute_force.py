"""Brute-force reference implementations for calculations with no SQL equivalent."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from paydown.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def sigmoid(logit: np.ndarray) -> np.ndarray:
    """Apply the logistic function."""
    return np.exp(-np.logaddexp(0, -logit))


def compute_pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float | None:
    """Compute the AUC by comparing every positive row with every negative row."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1, None] - scores[labels == 0]
    return (np.sign(margins).mean() + 1) / 2 if margins.size else None


def is_train(df: pd.DataFrame) -> pd.Series:
    """Return a mask of the training rows: those on or before the 0.8 date quantile."""
    dates = pd.to_datetime(df.act_period_dt)
    return dates <= dates.quantile(0.8)


def build_feature_matrix(df: pd.DataFrame, train_mask: pd.Series) -> pd.DataFrame:
    """Return numeric and dummy-encoded features, standardised with training set statistics."""
    columns = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    matrix = pd.get_dummies(
        df[columns], columns=list(CATEGORICAL_FEATURES), drop_first=True
    ).astype(float)
    scale = matrix[train_mask].std(ddof=0).where(matrix[train_mask].nunique() > 1, 1.0)
    return (matrix - matrix[train_mask].mean()) / scale


@dataclass
class BalancedLogit:
    """In-memory logistic regression with L2 regularisation and balanced class weights."""

    features: np.ndarray
    labels: np.ndarray
    c: float = 1.0

    def __post_init__(self):
        self.labels = np.asarray(self.labels)
        self.design = with_intercept(self.features)
        self.weights = (
            self.c * len(self.labels) / (2 * np.bincount(self.labels)[self.labels])
        )

    def objective(self, coefficients: np.ndarray) -> float:
        """Evaluate the objective at the given coefficients (intercept first)."""
        margins = (2 * self.labels - 1) * (self.design @ coefficients)
        return (
            self.weights @ np.logaddexp(0, -margins) + np.sum(coefficients[1:] ** 2) / 2
        )

    def minimiser(self, initial_coefficients: np.ndarray | float = 0.0) -> np.ndarray:
        """Find the coefficients that minimise the objective, using damped Newton steps."""
        coefficients = np.zeros(self.design.shape[1]) + initial_coefficients
        penalty_mask = np.arange(len(coefficients)) > 0
        for _ in range(200):
            p = sigmoid(self.design @ coefficients)
            gradient = (
                self.design.T @ (self.weights * (p - self.labels))
                + coefficients * penalty_mask
            )
            if np.abs(gradient).max() < 1e-9 * self.weights.sum():
                return coefficients
            hessian = self.design.T * (self.weights * p * (1 - p)) @ self.design
            step = np.linalg.solve(hessian + np.diag(penalty_mask), gradient)
            coefficients -= step / max(1.0, np.abs(step).max())
        raise AssertionError("The exact solve did not converge")


def with_intercept(features: np.ndarray) -> np.ndarray:
    """Prepend a column of ones to the feature matrix."""
    return np.column_stack([np.ones(len(features)), features])
