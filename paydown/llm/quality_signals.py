"""A document quality classifier based on language-agnostic text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydown.llm.arrays import (
    enumerate_segments,
    to_list_array,
    to_matrix,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
)
from paydown.llm.tables import drawn
from paydown.llm.words import SpanHasher, Words

SIGNALS = (
    "log_words",
    "log_word_length",
    "short_words",
    "words_ending_sentences",
    "distinct_words",
    "distinct_triples",
    "distinct_lines",
    "log_words_per_line",
    "capitals",
    "digits",
    "symbols",
)
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
SYMBOLS, SENTENCE_ENDS = b"!#$%&*+/<=>@[\\]^_`{|}~", b".?!"

KNOT_QUANTILES = (0.1, 0.5, 0.9)
RIDGE = 1.0
MAX_NEWTON_STEPS = 100


def text_signals(texts: pa.Array) -> pa.Array:
    """Compute `SIGNALS` over each full text, returning one array of doubles per text."""
    words = Words(texts)
    word_lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(segment_sums(word_lengths, words.offsets), 1)
    hashes = words.hashes()
    n_trigrams = np.maximum(words.counts - 2, 0)
    doc_idx, pos = enumerate_segments(n_trigrams)
    trigrams = SpanHasher(hashes)(
        words.offsets[doc_idx] + pos, words.offsets[doc_idx] + pos + 3
    )
    lines = pc.split_pattern(texts, "\n")
    is_nonempty = pc.binary_length(lines.flatten()).to_numpy() > 0
    n_lines = segment_sums(
        is_nonempty, lengths_to_offsets(lines.value_lengths().to_numpy())
    )
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()[is_nonempty]
    doc_bytes = np.split(words.data, words.byte_offsets[1:-1])
    byte_counts = np.array(
        [np.bincount(content, minlength=256) for content in doc_bytes]
    )

    signals = [
        np.log1p(words.counts),
        np.log(n_bytes / n_words),
        segment_sums(word_lengths <= 3, words.offsets) / n_words,
        segment_sums(
            np.isin(words.data[words.ends - 1], list(SENTENCE_ENDS)), words.offsets
        )
        / n_words,
        _distinct_ratio(hashes, words.counts),
        _distinct_ratio(trigrams, n_trigrams),
        _distinct_ratio(line_codes, n_lines),
        np.log(n_words / np.maximum(n_lines, 1)),
        *(
            byte_counts[:, list(chars)].sum(axis=1) / n_bytes
            for chars in (CAPITALS, DIGITS, SYMBOLS)
        ),
    ]
    return to_list_array(
        np.stack(signals, axis=1).ravel(), np.arange(len(texts) + 1) * len(SIGNALS)
    )


@dataclass(frozen=True)
class DocumentClassifier:
    """Logistic regression on piecewise linear splines of the quality signals."""

    knots: np.ndarray
    weights: np.ndarray
    intercept: float
    prior_log_odds: float

    @classmethod
    def fit(cls, labelled_df: DataFrame, max_rows: int) -> "DocumentClassifier":
        """Fit on ``signals`` and a 0/1 ``label``, sampling up to `max_rows` rows by ``doc_id``.

        If either class is missing from the sample, the model always predicts the prior log-odds.
        """
        sample_df = labelled_df.filter(
            drawn(max_rows / max(labelled_df.count(), 1), "doc_id")
        )
        sample_df = (
            sample_df.orderBy(F.xxhash64("doc_id"))
            .limit(max_rows)
            .select("signals", "label")
        )
        signals, labels = sample_df.toArrow().columns
        labels = labels.to_numpy().astype(float)
        prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        if not 0 < labels.sum() < len(labels):
            return cls(
                np.zeros((1, len(SIGNALS))), np.zeros((1, len(SIGNALS))), prior, prior
            )

        signals = to_matrix(signals.combine_chunks())
        # Signals are non-negative, so the knot at 0 gives the plain linear term.
        knots = np.vstack(
            [np.zeros(len(SIGNALS)), np.quantile(signals, KNOT_QUANTILES, axis=0)]
        )
        features = np.maximum(signals[:, None] - knots, 0).reshape(len(labels), -1)
        mean = features.mean(axis=0)
        scale = np.tile(signals.std(axis=0) + 1e-3, len(knots))
        intercept, *weights = _fit_ridge_logistic((features - mean) / scale, labels)
        weights = np.array(weights) / scale
        return cls(
            knots, weights.reshape(knots.shape), intercept - mean @ weights, prior
        )

    def log_odds(self, signals_col: str) -> Column:
        """Return the log-odds of good quality as a single SQL expression over `signals_col`."""
        terms = (
            f"{weight}D * greatest({signals_col}[{index[1]}] - {self.knots[index]}D, 0D)"
            for index, weight in np.ndenumerate(self.weights)
        )
        return F.expr(" + ".join([f"{self.intercept}D", *terms]))


def _distinct_ratio(items: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of distinct items per text, or 1 for a text with no items."""
    keys = np.sort(
        np.repeat(np.arange(len(counts)) << 32, counts) | items.astype(np.uint32)
    )
    n_distinct = np.bincount(keys[run_offsets(keys)[:-1]] >> 32, minlength=len(counts))
    return np.where(counts > 0, n_distinct / np.maximum(counts, 1), 1)


def _fit_ridge_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the intercept and weights using Newton's method with backtracking line search."""
    design = np.column_stack([np.ones(len(labels)), features])
    penalty = np.append(0, np.full(features.shape[1], RIDGE))

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + penalty @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (probs - labels) + penalty * weights
        hessian = (design.T * (probs * (1 - probs) + 1e-12)) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-8:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
