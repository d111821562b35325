"""Stage raw loan files and price exports as Parquet."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paydown.execution import run_concurrently, scratch_scope, clone_session
from paydown.functions.aggregates import count_rows
from paydown.functions.lines import is_record
from paydown.operators.prices import DEFAULT_DIALECT, Dialect
from paydown.operators.records import parse_records
from paydown.schemas import DEFAULT_QUARTERS, PRICES_SCHEMA
from paydown.sources.filesystem import Location
from paydown.sources.raw_files import (
    find_quarter_file,
    read_price_exports,
    read_quarter_lines,
)
from paydown.sources.receipts import read_valid_receipt, write_receipt
from paydown.sources.staged import get_quarter_folder

log = logging.getLogger(__name__)


class QuarterIngestResult(NamedTuple):
    """The result of ingesting one quarter. `reused` means a previous run already completed it."""

    quarter: str
    status: Literal["absent", "empty", "written"]
    n_lines: int = 0
    n_rows: int = 0
    reused: bool = False

    @property
    def n_skipped(self) -> int:
        """The number of blank and malformed lines."""
        return self.n_lines - self.n_rows


def ingest_quarters(
    spark: SparkSession,
    raw_folder: str,
    staged_folder: str,
    quarters: Sequence[str] = DEFAULT_QUARTERS,
) -> list[QuarterIngestResult]:
    """Stage each given quarter's file, keeping 15 fields as strings and preserving source order.

    Each quarter is a separate shuffle-free job that overwrites only its own output. Completed
    jobs write a receipt, so a restart reprocesses only incomplete or redelivered quarters.
    Missing files are reported. A file with no records produces no output, unless rows from a
    previous delivery need to be overwritten.
    """
    # Count lines with an Observation to avoid a second scan. In Spark 4.1 this leaves the session
    # unable to serialise MLlib classifiers, so use a clone of the caller's session.
    session = clone_session(spark)
    jobs = (
        partial(_ingest_quarter, session, raw_folder, staged_folder, quarter)
        for quarter in sorted(set(quarters))
    )
    results = run_concurrently(spark, jobs)
    for result in results:
        level = logging.INFO if result.status == "written" else logging.WARNING
        log.log(level, "%s: %s, %d rows", result.quarter, result.status, result.n_rows)
    return results


@scratch_scope()
def ingest_prices(
    spark: SparkSession, raw_path: str, folder: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Unpivot wide price exports to one typed price per quote and coupon, and return the table.

    Overwrites ``prices`` in `folder` unless it was built from the same exports with the same
    dialect. Exports without a Date header are listed in ``undated_files``.
    """
    source = Location(spark, raw_path)
    target = Location(spark, folder) / "prices"
    undated_path = f"{folder}/undated_files"
    receipt = read_valid_receipt(source, target) or {}
    if receipt.get("dialect") != repr(dialect):
        prices_df, undated_df = read_price_exports(spark, raw_path, dialect)
        undated_df.write.parquet(undated_path, mode="overwrite")
        prices_df.write.parquet(str(target), mode="overwrite")
        receipt = {"dialect": repr(dialect), "n_undated": undated_df.count()}
        write_receipt(source, target, receipt)
    if receipt["n_undated"]:
        log.warning(
            "%d exports have no Date heading; see %s",
            receipt["n_undated"],
            undated_path,
        )
    return spark.read.schema(PRICES_SCHEMA).parquet(str(target))


def _ingest_quarter(
    spark: SparkSession, raw_folder: str, staged_folder: str, quarter: str
) -> QuarterIngestResult:
    source = find_quarter_file(spark, raw_folder, quarter)
    if source is None:
        return QuarterIngestResult(quarter, "absent")
    target = get_quarter_folder(spark, staged_folder, quarter)
    if (receipt := read_valid_receipt(source, target)) is not None:
        return QuarterIngestResult(quarter, "written", **receipt, reused=True)

    lines_df = read_quarter_lines(spark, source, quarter)
    # Unlike isEmpty, take(1) reads only the first block of a typical source file.
    if not lines_df.filter(is_record(F.col("line_text"))).take(1):
        if target.exists():
            parse_records(lines_df).limit(0).write.parquet(str(target), "overwrite")
        return QuarterIngestResult(quarter, "empty", lines_df.count())
    input_obs = Observation()
    output_obs = Observation()
    records_df = parse_records(
        lines_df.observe(input_obs, count_rows().alias("n_lines"))
    )
    records_df.observe(output_obs, count_rows().alias("n_rows")).write.parquet(
        str(target), "overwrite"
    )
    counts = input_obs.get | output_obs.get
    write_receipt(source, target, counts)
    return QuarterIngestResult(quarter, "written", **counts)
