"""Parse the lines of raw loan files into staged records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydown.functions.aggregates import count_rows
from paydown.functions.lines import (
    field_value,
    is_blank,
    is_malformed,
    is_record,
    split_fields,
)
from paydown.schemas import DEFAULT_QUARTERS, RAW_POSITIONS

FULL_LINE_FIELD_COUNT = max(RAW_POSITIONS.values()) + 1


def get_quarter_file_name(quarter: str) -> str:
    """Return the source file name for a quarter."""
    return f"{quarter}.csv"


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the staged string columns, skipping blank and malformed lines."""
    line, fields = F.col("line_text"), F.col("fields")
    split_df = lines_df.filter(is_record(line)).withColumn(
        "fields", split_fields(line, FULL_LINE_FIELD_COUNT)
    )
    raw_df = split_df.withColumns(
        {name: F.get(fields, pos) for name, pos in RAW_POSITIONS.items()}
    )
    values = {name: field_value(F.col(name)) for name in RAW_POSITIONS}
    return raw_df.withColumns(values).drop("line_text", "fields")


def tag_quarter(
    lines_df: DataFrame, quarters: Sequence[str] = DEFAULT_QUARTERS
) -> DataFrame:
    """Filter to the given quarters' files and replace ``file_name`` with ``file_quarter``."""
    name = F.col("file_name")
    filtered_df = lines_df.filter(
        name.isin([get_quarter_file_name(quarter) for quarter in quarters])
    )
    return filtered_df.withColumn(
        "file_quarter", F.left(name, F.length(name) - 4)
    ).drop("file_name")


def audit_lines(
    lines_df: DataFrame, quarters: Sequence[str] = DEFAULT_QUARTERS
) -> DataFrame:
    """Count blank, malformed, short and duplicate lines per file, and flag the expected files."""
    line = F.col("line_text")
    n_copies = F.col("copies")
    kind = (
        F.when(is_blank(line), "blank")
        .when(is_malformed(line), "broken")
        .when(
            F.size(split_fields(line, FULL_LINE_FIELD_COUNT)) < FULL_LINE_FIELD_COUNT,
            "short",
        )
        .otherwise("full")
    )
    # Group by each line's hash instead of its text to reduce shuffle size.
    group_cols = (
        F.unhex(F.sha2(line, 256)),
        kind.alias("kind"),
        F.length(line).alias("length"),
    )
    distinct_df = lines_df.groupBy("file_name", *group_cols).agg(
        count_rows().alias("copies")
    )
    is_listed = F.col("file_name").isin(
        [get_quarter_file_name(quarter) for quarter in quarters]
    )
    return distinct_df.groupBy("file_name", is_listed.alias("is_listed")).agg(
        F.sum(n_copies).alias("n_lines"),
        *(
            F.sum(F.when(F.col("kind") == name, n_copies).otherwise(0)).alias(
                f"n_{name}"
            )
            for name in ("blank", "broken", "short", "full")
        ),
        F.sum(n_copies - 1).alias("n_repeated"),
        F.max("length").alias("max_length"),
    )
