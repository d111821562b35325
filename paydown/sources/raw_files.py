"""Read raw text input files.

Each input is stored under its own name, either as a single file or as a folder of part files
ordered by name. A Spark partition folder named ``file_name=NAME`` is treated as NAME.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paydown.execution import broadcast_stored, materialize
from paydown.operators.prices import (
    DATE_HEADER,
    DEFAULT_DIALECT,
    Dialect,
    parse_export_layout,
    parse_exports,
)
from paydown.operators.records import get_quarter_file_name
from paydown.sources.filesystem import Location
from paydown.sources.row_ids import assign_text_row_ids, get_source_file_name

_PARTITION_PREFIX = "file_name="


class PriceExports(NamedTuple):
    """Typed prices parsed from exports, and the names of the files with no date column."""

    prices: DataFrame
    undated_files: DataFrame


def find_quarter_file(
    spark: SparkSession, folder: str, quarter: str
) -> Location | None:
    """Return the location of a quarter's raw loan file, or None if it is missing."""
    root = Location(spark, folder)
    name = get_quarter_file_name(quarter)
    return next(
        (
            path
            for path in (root / name, root / f"{_PARTITION_PREFIX}{name}")
            if path.exists()
        ),
        None,
    )


def read_quarter_lines(spark: SparkSession, file: Location, quarter: str) -> DataFrame:
    """Read a raw loan file into ``row_id`` and ``line_text`` columns."""
    lines = spark.read.schema("line_text string").text(str(file))
    return assign_text_row_ids(lines, file.listing(), quarter)


def read_price_exports(
    spark: SparkSession, path: str, dialect: Dialect = DEFAULT_DIALECT
) -> PriceExports:
    """Read one wide CSV export or a folder of them, parsing each with its own header.

    Spark's CSV reader applies one header to all files, so headers are extracted in a first pass and
    joined to the lines. The number of jobs does not depend on the number of files.
    """
    if any(
        entry.name.startswith(_PARTITION_PREFIX)
        for entry in Location(spark, path).listing()
    ):
        lines = spark.read.schema("line_text string, file_name string").text(path)
    else:
        lines = spark.read.schema("line_text string").text(path)
        lines = lines.withColumn("file_name", get_source_file_name())
    layout = parse_export_layout(F.col("header"), dialect).alias("layout")
    layouts = materialize(_extract_headers(lines).select("file_name", layout))
    undated_files = layouts.filter("layout.date is null").select("file_name")
    return PriceExports(
        parse_exports(lines, broadcast_stored(layouts), dialect), undated_files
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header``, or null if it lacks the date column name."""
    line = F.col("line_text")
    first_block_lines = lines.filter("_metadata.file_block_start = 0").select(
        "file_name",
        F.col("_metadata.file_name").alias("part"),
        F.monotonically_increasing_id().alias("place"),
        F.when(line.contains(DATE_HEADER), line).alias("header"),
    )
    # All data lines of a part file aggregate into one group, which keeps the shuffle small.
    candidates = first_block_lines.groupBy("file_name", "part", "header").agg(
        F.min("place").alias("place")
    )
    first_header = F.min_by("header", F.struct("part", "place")).alias("header")
    return candidates.groupBy("file_name").agg(first_header)
