"""Skew-resistant window functions over loan histories.

The global sort order is loan id, month (nulls last), then row id. Rows are range-partitioned on
that order into *slices* of roughly equal size, one per task. A single shuffle and sort then
serves every window, whether it covers one loan or spans several.

Slice boundaries normally fall between loans. Only a skewed loan about as large as a slice, such as
a placeholder id or a record duplicated millions of times, is split. Its segments are windowed
separately and then corrected from a per-segment summary, so results never depend on the boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paydown.execution import broadcast_per_slice, compute_slice_count
from paydown.operators.ordering import (
    SLICE_COLUMN,
    pick_range_boundaries,
    sample_keys,
    with_slice_number,
)
from paydown.schemas import require_columns

_NULL_DATE_SENTINEL = 2**31 - 1
_SORT_KEY_TYPE = "struct<loan_id: string, day: int, row_id: bigint>"

ColumnMap = Mapping[str, Column]


class _SortKey(NamedTuple):
    """A global sort key. A key with no ``day`` sorts before all rows of its loan."""

    loan_id: str
    day: int | None = None
    row_id: int | None = None


@dataclass(frozen=True)
class LoanHistories:
    """Typed loan-month records with non-null loan ids, partitioned into slices."""

    rows: DataFrame
    split_loans: tuple[str, ...] = ()
    split_slices: tuple[int, ...] = ()
    slices_to_gather: int | None = None
    """The slice count for the pending repartition, or None once the rows are repartitioned."""
    unshuffled: Callable[[], DataFrame] | None = None
    """Optional callable returning the slice, loan and month of the same rows without the shuffle."""

    @classmethod
    def of(cls, typed_df: DataFrame) -> LoanHistories:
        """Assign arbitrary rows to slices by range, counting rows and sampling keys for boundaries."""
        require_columns(typed_df, ["row_id", "loan_id"], "The loan table")
        valid_df = typed_df.dropna(subset="loan_id")
        boundaries = _choose_slice_boundaries(valid_df, n_rows=typed_df.count())
        split_loan_by_boundary = {
            i: key.loan_id for i, key in enumerate(boundaries) if key.day is not None
        }
        if split_loan_by_boundary:
            boundary_keys = [key._asdict() for key in boundaries]
            sliced_df = with_slice_number(
                valid_df, build_sort_key(), boundary_keys, _SORT_KEY_TYPE
            )
        else:
            # Comparing only loan ids is several times cheaper, and sufficient when no loan is split.
            boundary_loan_ids = [key.loan_id for key in boundaries]
            sliced_df = with_slice_number(
                valid_df, F.col("loan_id"), boundary_loan_ids, "string"
            )
        split_slices = {i + offset for i in split_loan_by_boundary for offset in (0, 1)}
        return cls(
            sliced_df,
            tuple({*split_loan_by_boundary.values()}),
            tuple(split_slices),
            len(boundaries) + 1,
        )

    @classmethod
    def of_unique_months(
        cls, typed_df: DataFrame, n_rows: int | None = None
    ) -> LoanHistories:
        """Assign slices by loan id hash, for per-loan windows over unique loan-month rows.

        One row per month bounds each loan's size, so no range boundaries or row ids are needed.
        Pass an approximate `n_rows` to avoid a count.
        """
        n_slices = compute_slice_count(
            typed_df.sparkSession, typed_df.count() if n_rows is None else n_rows
        )
        slice_id = F.pmod(F.hash("loan_id"), F.lit(n_slices))
        sliced_df = typed_df.dropna(subset="loan_id").withColumns(
            {SLICE_COLUMN: slice_id, "row_id": F.lit(0)}
        )
        return cls(sliced_df, slices_to_gather=n_slices)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> LoanHistories:
        """Apply a transformation that adds columns or filters rows, preserving the partitioning."""
        return replace(self, rows=func(self.rows), unshuffled=None)

    def keys(self) -> DataFrame:
        """Return the slice, loan id and month of every row, avoiding the shuffle if possible."""
        df = self.unshuffled() if self.unshuffled else self.rows
        return df.select(SLICE_COLUMN, "loan_id", "act_period_dt")

    def gathered(self) -> LoanHistories:
        """Repartition to one partition per slice, unless already done for an earlier window."""
        if self.slices_to_gather is None:
            return self
        repartitioned_df = self.rows.repartitionById(
            self.slices_to_gather, SLICE_COLUMN
        )
        return replace(self, rows=repartitioned_df, slices_to_gather=None)

    def scan_loans(
        self,
        running_sums: ColumnMap | None = None,
        first_values: ColumnMap | None = None,
        previous_values: ColumnMap | None = None,
        next_values: ColumnMap | None = None,
    ) -> LoanHistories:
        """Add per-loan window columns. Each argument maps output column names to expressions.

        `running_sums` include the current row. `first_values` come from the loan's first row.
        `previous_values` (lag) and `next_values` (lead) are null where there is no adjacent row.
        Inputs must be non-null, except that `first_values` may be null in a loan's trailing rows.
        """
        sum_cols = running_sums or {}
        first_cols = first_values or {}
        lag_cols = previous_values or {}
        lead_cols = next_values or {}
        segment_window = Window.partitionBy(SLICE_COLUMN, "loan_id").orderBy(
            *_get_loan_sort_columns()
        )
        running_window = segment_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        repartitioned = self.gathered()
        df = repartitioned.rows.withColumns(
            {
                name: F.sum(value).over(running_window)
                for name, value in sum_cols.items()
            }
            | {
                name: F.first(value).over(running_window)
                for name, value in first_cols.items()
            }
            | {
                name: F.lag(value).over(segment_window)
                for name, value in lag_cols.items()
            }
            | {
                name: F.lead(value).over(segment_window)
                for name, value in lead_cols.items()
            }
        )
        if not self.split_loans:
            return replace(repartitioned, rows=df)

        carryover = F.col("carried")
        corrected_cols = (
            {name: F.col(name) + F.zeroifnull(carryover[name]) for name in sum_cols}
            | {name: F.coalesce(carryover[name], name) for name in first_cols}
            | {
                name: F.coalesce(name, carryover[name])
                for name in [*lag_cols, *lead_cols]
            }
        )
        carryover_df = self._carried_into_pieces(
            sum_cols, first_cols, lag_cols, lead_cols
        )
        df = df.join(carryover_df, [SLICE_COLUMN, "loan_id"], "left").withColumns(
            corrected_cols
        )
        return replace(repartitioned, rows=df.drop("carried"))

    def _carried_into_pieces(
        self,
        sum_cols: ColumnMap,
        first_cols: ColumnMap,
        lag_cols: ColumnMap,
        lead_cols: ColumnMap,
    ) -> DataFrame:
        """Compute the values each segment of a split loan carries over from its other segments."""
        sort_key = build_sort_key()
        # Unlike the loan filter, the slice filter can be pushed below the shuffle and earlier windows.
        slices_df = self.rows.filter(F.col(SLICE_COLUMN).isin(*self.split_slices))
        segments_df = slices_df.filter(F.col("loan_id").isin(*self.split_loans))
        summary_df = segments_df.groupBy(SLICE_COLUMN, "loan_id").agg(
            *(F.sum(value).alias(name) for name, value in sum_cols.items()),
            *(
                F.min_by(value, sort_key).alias(name)
                for name, value in first_cols.items()
            ),
            *(
                F.max_by(value, sort_key).alias(name)
                for name, value in lag_cols.items()
            ),
            *(
                F.min_by(value, sort_key).alias(name)
                for name, value in lead_cols.items()
            ),
        )
        loan_window = Window.partitionBy("loan_id").orderBy(SLICE_COLUMN)
        preceding_window = loan_window.rowsBetween(Window.unboundedPreceding, -1)
        carryover = F.struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols),
            *(F.first(name).over(loan_window).alias(name) for name in first_cols),
            *(F.lag(name).over(loan_window).alias(name) for name in lag_cols),
            *(F.lead(name).over(loan_window).alias(name) for name in lead_cols),
        )
        return broadcast_per_slice(
            summary_df.select(SLICE_COLUMN, "loan_id", carryover.alias("carried"))
        )


def build_slice_window() -> WindowSpec:
    """Return a window spanning all loans in a slice, in global sort order."""
    return Window.partitionBy(SLICE_COLUMN).orderBy(
        "loan_id", *_get_loan_sort_columns()
    )


def build_sort_key() -> Column:
    """Return the global sort key as a single comparable struct."""
    day = F.coalesce(F.unix_date("act_period_dt"), F.lit(_NULL_DATE_SENTINEL))
    return F.struct("loan_id", day.alias("day"), "row_id")


def _get_loan_sort_columns() -> list[Column]:
    return [F.asc_nulls_last("act_period_dt"), F.col("row_id")]


def _choose_slice_boundaries(df: DataFrame, n_rows: int) -> list[_SortKey]:
    """Return the lower bound of each slice after the first."""
    n_slices = compute_slice_count(df.sparkSession, n_rows)
    if n_slices == 1:
        return []
    sampled_keys = sample_keys(df, build_sort_key(), ["row_id"], n_rows, n_slices)
    sorted_keys = sorted(_SortKey(*key) for key in sampled_keys)
    samples_per_loan = Counter(key.loan_id for key in sorted_keys)
    skew_threshold = len(sorted_keys) / n_slices / 2
    boundaries = (
        key if samples_per_loan[key.loan_id] > skew_threshold else _SortKey(key.loan_id)
        for key in pick_range_boundaries(sorted_keys, n_slices)
    )
    return list(dict.fromkeys(boundaries))
