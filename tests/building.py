"""Builders for small test DataFrames and input files. All data is synthetic."""

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paydown.execution import create_local_dataframe
from paydown.schemas import (
    LOAN_TAPE_SCHEMA,
    MARKET_RATES_SCHEMA,
    RAW_FIELDS,
    RAW_POSITIONS,
)

DEFAULT_LOAN_FIELDS = {
    "channel": "R",
    "orig_rate": "6.250",
    "orig_upb": "200000",
    "current_upb": "150000",
    "orig_term": "360",
    "oltv": "80",
    "dti": "35",
    "cscore_b": "740",
    "purpose": "P",
    "state": "CA",
    "product": "FRM",
}


def month(year: int, month_number: int) -> dt.date:
    """Return the first day of the given month."""
    return dt.date(year, month_number, 1)


def make_loan_month(
    loan_id: str | None, period: str | None, payoff: bool = False, **overrides
) -> dict:
    """Build a raw loan-month record from default values and optional field overrides."""
    payoff_fields = {"zero_bal_code": "01", "zb_dte": period} if payoff else {}
    keys = {"loan_id": loan_id, "act_period": period}
    return (
        dict.fromkeys(RAW_FIELDS)
        | DEFAULT_LOAN_FIELDS
        | keys
        | payoff_fields
        | overrides
    )


def make_tape(
    spark: SparkSession, rows: Iterable[dict], first_id: int = 0
) -> DataFrame:
    """Build a staged loan tape with row ids assigned in input order."""
    rows_with_ids = (
        (row_id, *(row[name] for name in RAW_FIELDS), row.get("file_quarter", "2022Q1"))
        for row_id, row in enumerate(rows, first_id)
    )
    return create_local_dataframe(spark, rows_with_ids, LOAN_TAPE_SCHEMA)


def rates(spark: SparkSession, rates_by_month: dict[str, float | None]) -> DataFrame:
    """Build a DataFrame of market rates."""
    return create_local_dataframe(spark, rates_by_month.items(), MARKET_RATES_SCHEMA)


def format_raw_line(row: dict) -> str:
    """Format a loan-month as a pipe-delimited line of a raw file."""
    fields = [""] * 60
    for name, position in RAW_POSITIONS.items():
        fields[position] = row[name] or ""
    return "|".join(fields)


def write_text_files(lines_path: str | Path, sort_column: str, folder: Path) -> str:
    """Write one text file per `file_name` in a Parquet table of lines."""
    folder.mkdir()
    lines = pq.read_table(lines_path).to_pandas().sort_values(sort_column)
    for file_name, file_lines in lines.groupby("file_name"):
        (folder / file_name).write_text(
            "\n".join(file_lines.line_text) + "\n", encoding="utf-8"
        )
    return str(folder)


def evaluate_column_function(
    spark: SparkSession,
    column_function: Callable[..., Column],
    inputs: Sequence,
    types: str = "string",
) -> list:
    """Evaluate a column function on each input, in order. Use tuples for multiple arguments."""
    data_types = types.split(", ")
    schema = ", ".join(
        f"c{index} {data_type}" for index, data_type in enumerate(data_types)
    )
    rows = [
        (index, *(args if len(data_types) > 1 else [args]))
        for index, args in enumerate(inputs)
    ]
    # Force a shuffle so the expression goes through codegen, as it does on real tables.
    df = create_local_dataframe(spark, rows, f"n int, {schema}").repartition(1)
    results = df.select("n", column_function(*map(F.col, df.columns[1:]))).collect()
    return [value for _, value in sorted(results)]


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect a column's values, sorted by `order_by` or by the column itself if omitted."""
    return [row[column] for row in df.orderBy(*(order_by or [column])).collect()]
