"""Load the staged loan tape: loan-months with string fields, stored as Parquet by quarter.

Each quarter's dataset is named either ``file_quarter=2022Q1``, as written by ingest, or
``2022Q1.parquet``. A single table with a ``file_quarter`` column is also supported.
"""

import logging
import re
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paydown.execution import run_concurrently
from paydown.schemas import require_columns
from paydown.sources.filesystem import Location
from paydown.sources.row_ids import assign_parquet_row_ids

log = logging.getLogger(__name__)

_QUARTER_DATASET_PATTERN = re.compile(
    r"file_quarter=([0-9]{4}Q[1-4])|([0-9]{4}Q[1-4])\.parquet"
)


class StagedTape(NamedTuple):
    """The loaded rows, the requested quarters that are missing, and the row count per quarter."""

    rows: DataFrame
    absent: list[str]
    rows_per_quarter: dict[str, int]


def get_quarter_folder(spark: SparkSession, folder: str, quarter: str) -> Location:
    """Return the partition folder that ingest writes a quarter to."""
    return Location(spark, folder) / f"file_quarter={quarter}"


def load_staged(
    spark: SparkSession, folder: str, quarters: Sequence[str] | None = None
) -> StagedTape:
    """Load the given quarters (default: all) as one table. Missing ones are skipped and reported.

    Columns are matched by name, case-insensitively, and are null for quarters that lack them.
    Rows stored without a ``row_id`` are assigned one based on their position in the files.
    """
    root = Location(spark, folder)
    entries = root.listing()
    matches = filter(
        None, (_QUARTER_DATASET_PATTERN.fullmatch(entry.name) for entry in entries)
    )
    data_sets = {match[1] or match[2]: root / match[0] for match in matches}
    # Streaming output must be read from the root: only its metadata log lists the committed files.
    if entries and (not data_sets or (root / "_spark_metadata").exists()):
        df, found_quarters = _load_table(spark, folder, quarters)
    else:
        found_quarters = sorted(
            data_sets if quarters is None else data_sets.keys() & set(quarters)
        )
        quarter_dfs = run_concurrently(
            spark,
            (partial(_load_quarter, spark, data_sets[q], q) for q in found_quarters),
        )
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        df = reduce(union, quarter_dfs) if quarter_dfs else None
    if df is None:
        error_prefix = (
            "No staged quarter"
            if quarters is None
            else f"None of {', '.join(quarters)}"
        )
        raise FileNotFoundError(f"{error_prefix} was found in {folder}")
    missing_quarters = sorted(set(quarters or ()) - set(found_quarters))
    if missing_quarters:
        log.warning(
            "Skipping quarters that are not staged: %s", ", ".join(missing_quarters)
        )
    row_counts = dict(sorted(df.groupBy("file_quarter").count().collect(), key=str))
    log.info("Rows loaded: %s", row_counts)
    return StagedTape(df, missing_quarters, row_counts)


def _load_quarter(spark: SparkSession, data_set: Location, quarter: str) -> DataFrame:
    if (data_set / "_temporary").exists() or not data_set.listing():
        raise ValueError(f"{data_set} was left unfinished; run ingest again")
    df = spark.read.parquet(str(data_set))
    if "row_id" not in map(str.lower, df.columns):
        df = assign_parquet_row_ids(df, data_set.listing(), quarter)
    return df.toDF(*map(str.lower, df.columns)).withColumn(
        "file_quarter", F.lit(quarter)
    )


def _load_table(
    spark: SparkSession, path: str, quarters: Sequence[str] | None
) -> tuple[DataFrame | None, list[str]]:
    # The staging stream preserves each record's line ID, which defines its delivery order.
    df = spark.read.parquet(path).withColumnRenamed("line_id", "row_id")
    require_columns(df, ["file_quarter"], "The staged table")
    if quarters is None:
        return df, []
    filtered = df.filter(F.col("file_quarter").isin(list(quarters)))
    found_quarters = [
        quarter for (quarter,) in filtered.select("file_quarter").distinct().collect()
    ]
    return filtered if found_quarters else None, found_quarters
