"""Join market mortgage rates to loan-months and fill in months with a missing rate."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paydown.execution import broadcast_per_slice, collect_at_most
from paydown.functions.constants import constant_array
from paydown.functions.months import month_key, month_number
from paydown.functions.parsing import parse_year_month
from paydown.operators.histories import LoanHistories, build_slice_window
from paydown.operators.ordering import SLICE_COLUMN

# Number of months representable in yyyy-MM format.
MAX_MONTHS = 12 * 10_000


@dataclass(frozen=True)
class RateCalendar:
    """Valid market rates keyed by month number. Lookups index into a constant array."""

    rates: Mapping[int, float]

    @classmethod
    def of(cls, market_rates: DataFrame) -> RateCalendar:
        """Build a calendar from one row per month, dropping invalid months and null or NaN rates."""
        month = month_number(parse_year_month(F.col("year_month")))
        valid_df = market_rates.select(month.alias("month"), "market_rate").dropna()
        return cls(dict(collect_at_most(valid_df, MAX_MONTHS, "monthly market rates")))

    @property
    def incomplete_years(self) -> list[int]:
        """Years that have rates for some, but not all, months."""
        months_per_year = Counter(month // 12 for month in self.rates)
        return sorted(
            year for year, n_months in months_per_year.items() if n_months < 12
        )

    def rate_in(self, date: Column) -> Column:
        """Return the rate for the date's month, or null if it is missing."""
        rates = constant_array(map(self.rates.get, self._span), "double")
        return F.get(rates, month_number(date) - self._span.start)

    def months_since_rate(self, date: Column) -> Column:
        """Return the age in months of the latest rate as of `date`; null before the first rate."""
        rate_months = sorted(self.rates)
        month = month_number(date)
        latest = constant_array(
            (rate_months[bisect_right(rate_months, m) - 1] for m in self._span), "int"
        )
        return month - F.get(
            latest, F.least(month, F.lit(self._span.stop - 1)) - self._span.start
        )

    @property
    def _span(self) -> range:
        return range(min(self.rates, default=0), max(self.rates, default=-1) + 1)


def attach_latest_rate(df: DataFrame, calendar: RateCalendar) -> DataFrame:
    """Add the latest ``market_rate`` as of each row's month, plus the rate's month and staleness.

    There is no look-ahead or dependency between rows, so this also works on streaming DataFrames.
    """
    rate_date = F.add_months("act_period_dt", -F.col("months_stale"))
    df = df.withColumn(
        "months_stale", calendar.months_since_rate(F.col("act_period_dt"))
    )
    return df.withColumns(
        {"rate_month": month_key(rate_date), "market_rate": calendar.rate_in(rate_date)}
    )


def fill_as_of(histories: LoanHistories, calendar: RateCalendar) -> LoanHistories:
    """Forward-fill missing rates from the latest earlier month that has one."""
    return histories.transform(lambda df: attach_latest_rate(df, calendar))


def fill_in_table_order(
    histories: LoanHistories, calendar: RateCalendar, counts: Column | bool = True
) -> LoanHistories:
    """Add ``market_rate``, filling gaps from neighbouring rows; ``rate_source`` gives the method.

    - ``direct``: the row's month has a rate.
    - ``forward``: filled from the nearest earlier direct row in the same calendar year.
    - ``backward``: filled from the nearest later direct or forward row in any year.
    - ``none``: no row is available to fill from.

    Both fills cross loan boundaries, so a month after the last known year gets the first rate of
    the *next loan*. `fill_as_of` is the cheaper and economically sounder alternative.

    Each slice is filled using windows that share its sort order. Rates needed from other slices
    come from an aggregate of `LoanHistories.keys`. Rows where `counts` is false do not propagate
    their rate to other rows and must be excluded from those keys.
    """
    month = F.col("act_period_dt")
    direct_rate = F.col("direct")
    year_filters = {
        year: F.expr(
            f"act_period_dt between date'{year:04}-01-01' and date'{year:04}-12-31'"
        )
        for year in calendar.incomplete_years
    }
    boundary_df = _compute_slice_boundary_rates(
        histories.keys(), calendar, year_filters
    )
    histories = histories.gathered()
    df = histories.rows.withColumn(
        "direct", F.when(F.lit(counts), calendar.rate_in(month))
    )
    # With split loans, later steps re-read these rows, so avoid recomputing the boundary rates.
    boundary_df = (
        broadcast_per_slice(boundary_df)
        if histories.split_loans
        else F.broadcast(boundary_df)
    )

    slice_window = build_slice_window()
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # One column per year avoids sorting by year and back. Complete years have no gaps to fill.
    forward_fills = []
    for year, in_year in year_filters.items():
        latest_rate = F.last(F.when(in_year, direct_rate), ignorenulls=True).over(
            running_window
        )
        forward_fills.append(
            F.when(in_year & counts, F.coalesce(latest_rate, f"before_{year}"))
        )
    backward_fill = F.expr("lead(known) ignore nulls").over(slice_window)
    rate_source = (
        F.when(F.isnotnull("direct"), "direct")
        .when(F.isnotnull("known"), "forward")
        .when(F.isnotnull("market_rate"), "backward")
        .otherwise("none")
    )
    filled_df = (
        df.join(boundary_df, SLICE_COLUMN, "left")
        .withColumn("known", F.coalesce(direct_rate, *forward_fills))
        .withColumn("market_rate", F.coalesce("known", backward_fill, "after"))
        .withColumn("rate_source", rate_source)
        .drop("direct", "known", "after", *(f"before_{year}" for year in year_filters))
    )
    return replace(histories, rows=filled_df)


def _compute_slice_boundary_rates(
    keys_df: DataFrame, calendar: RateCalendar, year_filters: Mapping[int, Column]
) -> DataFrame:
    """Return each slice's last prior direct rates (``before_<year>``) and next rate (``after``).

    ``MAX_SLICES`` bounds the table size, so unpartitioned windows and broadcasting are safe.
    """
    # Rows in a month share a rate, so only the month's first and last loan in each slice matter.
    months_df = keys_df.groupBy(SLICE_COLUMN, "act_period_dt").agg(
        F.struct(F.min("loan_id").alias("loan_id"), "act_period_dt").alias("first"),
        F.struct(F.max("loan_id").alias("loan_id"), "act_period_dt").alias("last"),
        calendar.rate_in(F.col("act_period_dt")).alias("direct"),
    )
    first_key = F.col("first")
    last_key = F.col("last")
    has_rate = F.isnotnull("direct")
    aggs = [
        F.min(F.when(has_rate, first_key)).alias("first_direct"),
        F.min_by("direct", F.when(has_rate, first_key)).alias("first_rate"),
    ]
    for year, in_year in year_filters.items():
        aggs.append(
            F.max_by("direct", F.when(in_year & has_rate, last_key)).alias(
                f"last_rate_{year}"
            )
        )
        aggs.append(
            F.min(F.when(in_year & ~has_rate, first_key)).alias(f"first_gap_{year}")
        )
    slices_df = months_df.groupBy(SLICE_COLUMN).agg(*aggs)

    earlier_slices = Window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_rates = {
        f"before_{year}": F.last(f"last_rate_{year}", True).over(earlier_slices)
        for year in year_filters
    }
    # A slice's first rate is on its first direct row, or on an earlier gap filled by a prior slice.
    candidate_cols = [
        ("first_direct", "first_rate"),
        *((f"first_gap_{y}", f"before_{y}") for y in year_filters),
    ]
    candidates = (
        F.expr(
            f"if({key} is not null and {rate} is not null, ({key} as at, {rate} as rate), null)"
        )
        for key, rate in candidate_cols
    )
    later_slices = Window.orderBy(F.desc(SLICE_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_rate = F.last(F.array_min(F.array(*candidates))["rate"], True).over(
        later_slices
    )
    return slices_df.withColumns(prior_rates).select(
        SLICE_COLUMN, *prior_rates, next_rate.alias("after")
    )
