"""Feature encoding and standardisation for numeric features and categorical dummies."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydown.execution import materialize, run_concurrently, create_local_dataframe
from paydown.functions.aggregates import count_positive, count_rows
from paydown.functions.constants import constant_array, lookup_index
from paydown.models.periods import Month, Period, class_weight, split_name
from paydown.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, get_existing_columns

# Each level stores a vector of this length, so lookup size is linear in the levels, not quadratic.
_DUMMIES_PER_CHUNK = 64

_MOMENTS = {"mean": F.avg, "variance": F.var_pop, "low": F.min, "high": F.max}


@dataclass(frozen=True)
class Encoding:
    """Feature layout: numeric columns, followed by one dummy per listed category level."""

    numeric: Sequence[str]
    levels: Mapping[str, Sequence[str]]

    @property
    def dummies(self) -> list[tuple[str, str]]:
        """The column and level of each dummy, in feature order."""
        return [
            (column, level)
            for column, levels in self.levels.items()
            for level in levels
        ]

    @property
    def names(self) -> list[str]:
        """All feature names in order. A dummy is named like ``state_CA``."""
        return [*self.numeric, *(f"{column}_{level}" for column, level in self.dummies)]


@dataclass(frozen=True)
class Scaling:
    """Each feature's mean and population standard deviation. Constant features get a std of 1."""

    mean: np.ndarray
    std: np.ndarray
    dummy_counts: np.ndarray
    """Number of rows with each dummy set, indexed by label (0 or 1) and then by dummy."""


@dataclass(frozen=True)
class Design:
    """A materialized panel with its encoding and monthly statistics.

    The statistics are computed once and pooled on demand, so any number of training periods can
    be scaled without rescanning the panel. Category level counts stay in a DataFrame, so only a
    few values per feature and model are collected to the driver.
    """

    panel: DataFrame
    period: Period
    encoding: Encoding
    moments: Mapping[dt.date, np.ndarray]
    level_counts: DataFrame | None

    @classmethod
    def of(
        cls,
        panel: DataFrame,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categories: Sequence[str] = CATEGORICAL_FEATURES,
        drop_first: bool = True,
    ) -> Design:
        """Compute a panel's encoding and monthly statistics.

        Levels are taken from all months. `drop_first` omits each column's first level.
        """
        categories = get_existing_columns(panel, categories)
        monthly_stats = materialize(_compute_monthly_stats(panel, numeric, categories))
        (period, moments), (observed_levels, counts) = run_concurrently(
            panel.sparkSession,
            [
                lambda: _collect_monthly_moments(monthly_stats, numeric),
                lambda: _levels(monthly_stats, categories),
            ],
        )
        levels = {
            name: [level for column, level in observed_levels if column == name][
                int(drop_first) :
            ]
            for name in categories
        }
        return cls(panel, period, Encoding(numeric, levels), moments, counts)

    @property
    def train(self) -> Period:
        """The training period of the default time split."""
        return self.period.split()[0]

    def scaling(self, train: Period) -> Scaling:
        """Compute the feature means and standard deviations over a period."""
        return self.scalings([train])[0]

    def scalings(self, train_periods: Sequence[Period]) -> list[Scaling]:
        """Compute `scaling` for multiple periods in a single job."""
        return list(
            map(self._scaling, train_periods, self._dummy_counts(train_periods))
        )

    def _scaling(self, train: Period, dummy_counts: np.ndarray) -> Scaling:
        if not train.months:
            n_features = len(self.encoding.names)
            return Scaling(np.zeros(n_features), np.ones(n_features), dummy_counts)
        starts, row_counts, _ = zip(*train.months, strict=True)
        mean, variance = _pool_moments(
            [self.moments[start] for start in starts], row_counts
        )
        frequency = dummy_counts.sum(axis=0) / train.n_rows
        std = np.sqrt(np.concatenate([variance, frequency * (1 - frequency)]))
        return Scaling(
            np.concatenate([mean, frequency]), np.where(std > 0, std, 1.0), dummy_counts
        )

    def _dummy_counts(self, periods: Sequence[Period]) -> np.ndarray:
        dummy_indices = {dummy: idx for idx, dummy in enumerate(self.encoding.dummies)}
        counts = np.zeros((len(periods), 2, len(dummy_indices)))
        if counts.size:
            period_flags = F.posexplode(
                F.array(*(period.holds_row() for period in periods))
            )
            period_counts = self.level_counts.select(
                "*", period_flags.alias("period", "holds")
            ).filter("holds")
            totals = period_counts.groupBy("period", "column", "level").sum(
                "n_rows", "n_positive"
            )
            for period, column, level, n_rows, n_positive in totals.collect():
                if (column, level) in dummy_indices:
                    counts[period, :, dummy_indices[column, level]] = (
                        n_rows - n_positive,
                        n_positive,
                    )
        return counts


def scaling_table(design: Design, train: Period) -> DataFrame:
    """Return one row per feature, in order, with its training mean and standard deviation."""
    names = design.encoding.names
    scaling = design.scaling(train)
    means = scaling.mean if train.months else [None] * len(names)
    return create_local_dataframe(
        design.panel.sparkSession,
        zip(names, range(1, len(names) + 1), means, scaling.std, strict=True),
        "feature string, feature_no int, feature_mean double, feature_std double",
    )


def training_matrix(design: Design, train: Period) -> DataFrame:
    """Return each panel row's standardised ``features``, with its split name and class weight."""
    return design.panel.select(
        "row_id",
        split_name(train).alias("split_name"),
        "y_next",
        class_weight(train).alias("class_weight"),
        standardized_features(design.encoding, design.scaling(train)).alias("features"),
    )


def standardized_features(encoding: Encoding, scaling: Scaling) -> Column:
    """Build an array column of standardised features, in feature order.

    Dummies are looked up as precomputed vectors, because assembling them per row generates a
    method too large for the JVM to compile.
    """
    parts = [F.expr(f"array({', '.join(standardized_numbers(encoding, scaling))})")]
    scaled_zero, scaled_one = ((value - scaling.mean) / scaling.std for value in (0, 1))
    offset = len(encoding.numeric)
    for column, levels in encoding.levels.items():
        level_idx = lookup_index(levels, F.col(column))
        for start in range(0, len(levels), _DUMMIES_PER_CHUNK):
            width = min(_DUMMIES_PER_CHUNK, len(levels) - start)
            chunk = slice(offset + start, offset + start + width)
            vectors = np.where(
                np.eye(width, dtype=bool), scaled_one[chunk], scaled_zero[chunk]
            )
            vector = F.get(
                constant_array(vectors.tolist(), "array<double>"), level_idx - start
            )
            parts.append(
                F.coalesce(
                    vector, constant_array(scaled_zero[chunk].tolist(), "double")
                )
            )
        offset += len(levels)
    return F.concat(*parts)


def standardized_numbers(encoding: Encoding, scaling: Scaling) -> list[str]:
    """Return SQL expressions that standardise the numeric features."""
    return [
        f"(({name} - double('{mean}')) / double('{std}'))"
        for name, mean, std in zip(
            encoding.numeric, scaling.mean, scaling.std, strict=False
        )
    ]


def _compute_monthly_stats(
    panel: DataFrame, numeric: Sequence[str], categories: Sequence[str]
) -> DataFrame:
    """Compute monthly moments per numeric column and counts per category level in one pass."""
    # Long format needs only a few aggregates, which stay in codegen; eighty in wide format do not.
    values = F.array(*numeric, *(F.lit(None) for _ in categories)).cast("array<double>")
    labelled = (
        F.when(F.isnotnull("y_next"), F.col(name)).alias(name) for name in categories
    )
    # Numeric columns get an empty level, as a null key would bypass the aggregate's fast hash map.
    position, level = F.col("pos"), F.lit("")
    for idx, name in enumerate(categories, len(numeric)):
        level = F.when(position == idx, F.col(name)).otherwise(level)
    return (
        panel.select("act_period_dt", "y_next", *labelled, F.posexplode(values))
        .groupBy("act_period_dt", position, level.alias("level"))
        .agg(
            count_rows().alias("n_rows"),
            count_positive().alias("n_positive"),
            *(moment("col").alias(name) for name, moment in _MOMENTS.items()),
        )
        .withColumn(
            "column", constant_array([*numeric, *categories], "string")[position]
        )
    )


def _collect_monthly_moments(
    monthly_stats: DataFrame, numeric: Sequence[str]
) -> tuple[Period, dict[dt.date, np.ndarray]]:
    """Collect the panel's months and each month's feature means, variances, minima and maxima.

    The amount of data collected to the driver is bounded by the number of months.
    """
    numeric_stats = monthly_stats.filter(F.col("pos") < len(numeric))
    rows = numeric_stats.select(
        "act_period_dt", "pos", "n_rows", "n_positive", *_MOMENTS
    ).collect()
    months = set()
    moments = defaultdict(lambda: np.zeros((4, len(numeric))))
    for month, position, n_rows, n_positive, *feature_moments in rows:
        months.add(Month(month, n_rows, n_positive))
        moments[month][:, position] = feature_moments
    return Period(tuple(sorted(months))), dict(moments)


def _levels(
    monthly_stats: DataFrame, categories: Sequence[str]
) -> tuple[list, DataFrame | None]:
    """Return the sorted (column, level) pairs and a DataFrame of their monthly label counts."""
    if not categories:
        return [], None
    levels = monthly_stats.filter(F.col("column").isin(*categories))
    counts = levels.select(
        "act_period_dt", "column", "level", "n_rows", "n_positive"
    ).dropna()
    return sorted(counts.select("column", "level").distinct().collect()), counts


def _pool_moments(
    moments: Sequence[np.ndarray], row_counts: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Combine monthly means and variances, weighted by row count. Exact for constant features."""
    means, variances, minima, maxima = np.stack(moments, axis=1)
    mean = np.average(means, axis=0, weights=row_counts)
    variance = np.average(variances + (means - mean) ** 2, axis=0, weights=row_counts)
    is_constant = minima.min(axis=0) == maxima.max(axis=0)
    return np.where(is_constant, minima[0], mean), np.where(is_constant, 0.0, variance)
