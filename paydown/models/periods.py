"""Ranges of panel months and the chronological train/test split."""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydown.execution import create_local_dataframe
from paydown.functions.aggregates import count_positive, count_rows

TRAIN_QUANTILE = 0.8

_SPLIT_SUMMARY_SCHEMA = (
    "split_name string, first_month date, last_month date, n_rows bigint, n_positive bigint, "
    "prepay_rate double, weight_positive double, weight_negative double"
)


class Month(NamedTuple):
    """Row and positive-label counts for one month of the panel."""

    start: dt.date
    n_rows: int
    n_positive: int


class ClassWeights(NamedTuple):
    """The sample weight for each class; None for a class with no rows."""

    positive: float | None
    negative: float | None

    @classmethod
    def balancing(cls, n_rows: int, n_positive: int) -> ClassWeights:
        """Return balanced weights, which give each class half of the total weight."""
        return cls(
            *(
                n_rows / (2 * n) if n else None
                for n in (n_positive, n_rows - n_positive)
            )
        )


@dataclass(frozen=True)
class Period:
    """Successive months of the panel, with their label counts."""

    months: tuple[Month, ...]

    @classmethod
    def of(cls, panel_df: DataFrame) -> Period:
        """Build a period from all months of a panel. Collects only one row per month."""
        counts_df = panel_df.groupBy("act_period_dt").agg(
            count_rows(), count_positive()
        )
        return cls(tuple(sorted(Month(*row) for row in counts_df.collect())))

    @property
    def n_rows(self) -> int:
        """The number of rows in this period."""
        return sum(month.n_rows for month in self.months)

    @property
    def n_positive(self) -> int:
        """The number of rows labelled as prepaying."""
        return sum(month.n_positive for month in self.months)

    @property
    def has_both_labels(self) -> bool:
        """Whether the period contains both positive and negative labels."""
        return 0 < self.n_positive < self.n_rows

    @property
    def log_odds(self) -> float | None:
        """The log odds of prepayment; None unless both labels are present."""
        n_negative = self.n_rows - self.n_positive
        return math.log(self.n_positive / n_negative) if self.has_both_labels else None

    @property
    def class_weights(self) -> ClassWeights:
        """The balanced class weights for this period."""
        return ClassWeights.balancing(self.n_rows, self.n_positive)

    def require_both_labels(self, description: str = "train rows") -> None:
        """Raise ``ValueError`` unless both labels are present, as model fitting requires."""
        if not self.has_both_labels:
            raise ValueError(
                f"The {description} must hold both labels, but {self.n_positive:,} of their "
                f"{self.n_rows:,} rows prepay"
            )

    def split(self, quantile: float = TRAIN_QUANTILE) -> tuple[Period, Period]:
        """Split into train and test after the month containing the given quantile of row dates."""
        position = math.floor(Fraction(str(quantile)) * (self.n_rows - 1))
        n_train_months = (
            bisect_right(list(accumulate(m.n_rows for m in self.months)), position) + 1
        )
        return Period(self.months[:n_train_months]), Period(
            self.months[n_train_months:]
        )

    def before(self, cutoff: dt.date) -> Period:
        """Return the months that start before `cutoff`."""
        return Period(tuple(month for month in self.months if month.start < cutoff))

    def grouped(
        self, truncate_date: Callable[[dt.date], dt.date]
    ) -> dict[dt.date, Period]:
        """Group the months by truncated date, such as half-year, in chronological order."""
        groups = groupby(self.months, key=lambda month: truncate_date(month.start))
        return {start: Period(tuple(months)) for start, months in groups}

    def holds_row(self) -> Column:
        """Return a predicate that matches panel rows in this period."""
        if not self.months:
            return F.lit(False)
        return F.col("act_period_dt").between(
            self.months[0].start, self.months[-1].start
        )


def split_name(train: Period) -> Column:
    """Label each panel row as ``train`` or ``test``."""
    return F.when(train.holds_row(), "train").otherwise("test")


def class_weight(train: Period) -> Column:
    """Return the balanced class weight for training rows, and null for other rows."""
    weights = train.class_weights
    label_weight = F.when(F.col("y_next") == 1, weights.positive).otherwise(
        weights.negative
    )
    return F.when(train.holds_row(), label_weight.cast("double"))


def split_summary(panel_df: DataFrame, quantile: float = TRAIN_QUANTILE) -> DataFrame:
    """Summarise each non-empty split, including the class weights of the training split."""
    train, test = Period.of(panel_df).split(quantile)
    splits = (
        ("train", train, train.class_weights),
        ("test", test, ClassWeights(None, None)),
    )
    rows = (
        (name, period.months[0].start, period.months[-1].start)
        + (
            period.n_rows,
            period.n_positive,
            period.n_positive / period.n_rows,
            *weights,
        )
        for name, period, weights in splits
        if period.months
    )
    return create_local_dataframe(panel_df.sparkSession, rows, _SPLIT_SUMMARY_SCHEMA)
