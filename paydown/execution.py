"""Execution helpers for partition sizing, broadcasting and materializing intermediate results.

Results that scale with the input are written to the shared ``spark.checkpoint.dir`` directory.
Only tables with a known or validated size limit are broadcast or collected to the driver.
"""

import logging
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paydown.sources.filesystem import Location, TemporaryFolder

log = logging.getLogger(__name__)

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TEXT_BYTES = 64 * 2**20
MAX_CONCURRENT_JOBS = 8

ROWS_PER_SLICE_SETTING = "spark.paydown.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 1_000_000
MIN_ROWS_PER_SLICE = 2_000
MAX_SLICES = 2**17

SMALL_SCAN_BYTES = 8 * 2**20
SMALL_ROW_GROUP_ROWS = 100_000

Result = TypeVar("Result")

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "folders", default=None
)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing `scratch_scope` ends, or else until the application does.
    """
    root = Location(spark, _get_checkpoint_dir(spark))
    folder = TemporaryFolder(spark, f"{root}/paydown-{purpose}-{uuid.uuid4().hex}")
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in a block or decorated function when it exits.

    Used by jobs that persist all their output, so long-running applications do not leak temp files.
    """
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit each input partition to `SMALL_SCAN_BYTES`, or a single row group.

    Spark sizes partitions by compressed bytes, so a task normally reads millions of loan-months.
    That is too many for a step that holds a few hundred bytes in memory per row.
    """
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(conf_key, None)
    if _parse_byte_size(spark.conf.get(conf_key)) <= SMALL_SCAN_BYTES:
        yield
        return
    spark.conf.set(conf_key, SMALL_SCAN_BYTES)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, original_value)


def materialize(table: DataFrame, small_row_groups: bool = False) -> DataFrame:
    """Materialize a DataFrame as Parquet on shared storage so that it survives executor loss.

    Set `small_row_groups` to let `small_scans` split each file across several tasks.
    """
    spark = table.sparkSession
    folder = scratch_folder(spark, "table")
    options = (
        {"parquet.block.row.count.limit": SMALL_ROW_GROUP_ROWS}
        if small_row_groups
        else {}
    )
    table.write.options(**options).mode("append").parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow DataFrame of unknown size, then apply `broadcast_stored` for a join."""
    return broadcast_stored(materialize(table), max_rows)


def broadcast_stored(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Measure a narrow, materialized DataFrame and add a broadcast hint if it is small enough.

    Within `max_rows` and `MAX_BROADCAST_TEXT_BYTES`, the hint avoids shuffling the other side of a
    join. Larger tables fall back to a shuffle join, where adaptive query execution handles skew.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    text_bytes = F.zeroifnull(F.sum(F.octet_length(F.concat_ws("", *string_cols))))
    n_rows, n_bytes = df.agg(F.count("*"), text_bytes).first()
    is_small = n_rows <= max_rows and n_bytes <= MAX_BROADCAST_TEXT_BYTES
    return F.broadcast(df) if is_small else df


def broadcast_per_slice(summary: DataFrame) -> DataFrame:
    """Collect and broadcast a summary with one or two rows per slice, bounded by ``MAX_SLICES``."""
    return F.broadcast(
        summary.sparkSession.createDataFrame(summary.toArrow(), summary.schema)
    )


def compute_slice_count(
    spark: SparkSession, n_rows: int, min_rows: int = MIN_ROWS_PER_SLICE
) -> int:
    """Return the slice count for a sorted table, based on target slice size and parallelism."""
    target_rows = int(
        spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE))
    )
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows // min_rows)
    if n_rows > target_rows * MAX_SLICES:
        log.warning(
            "Slices will hold %d rows, not %d",
            math.ceil(n_rows / MAX_SLICES),
            target_rows,
        )
    return min(max(math.ceil(n_rows / target_rows), parallelism, 1), MAX_SLICES)


def collect_at_most(table: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small table, such as parameters or labels; raise ValueError above `max_rows`."""
    rows = table.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Found more than {max_rows:,} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow so downstream jobs need no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each job gets its own copy of the caller's job group, tags and scratch scope.
        wrapped_jobs = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
        return [future.result() for future in futures]


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with the same SparkContext and configuration."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-wide configs cannot be set at runtime and already apply to every session.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    return session


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``4096``, ``128m`` or ``1GB``, into a byte count."""
    text = size.strip().lower().removesuffix("b")
    return int(text.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(text[-1]) + 1)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = Path(tempfile.gettempdir(), f"paydown-{uuid.uuid4().hex}")
    sc.setCheckpointDir(str(TemporaryFolder(spark, temp_dir.as_uri())))
    return sc.getCheckpointDir()
