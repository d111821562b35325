"""Helpers for running NumPy code inside Spark tasks on bounded chunks of rows."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import Context
from functools import wraps
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paydown.execution import scratch_folder
from paydown.llm.arrays import run_offsets
from paydown.sources.filesystem import Location

CHUNK_BYTES = 2**21
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# The values of each output column, in schema order.
Columns = Sequence[np.ndarray | pa.Array | list]

_shipped_contexts: WeakSet = WeakSet()
_shipping_lock = threading.Lock()


def map_arrow_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches, producing any number of output batches."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @wraps(func, assigned=["__name__"])
    def process_partition(batches):
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        # Workers are reused, so release Arrow's freed memory to make it available to later jobs.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to chunks of rows whose ``text`` values total about `CHUNK_BYTES`."""

    @wraps(func, assigned=["__name__"])
    def process_partition(batches):
        return map(func, iter_text_chunks(batches))

    return map_arrow_partitions(df, process_partition, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF that maps a text column and any extra columns to a struct."""
    prepare_workers(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(*columns: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(
                func(*(column[start:end] for column in columns)), arrow_schema
            )
            for start, end in _chunk_bounds(columns[0])
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark as nondeterministic so Spark does not re-evaluate the UDF for each use of its result.
    return F.arrow_udf(run, schema).asNondeterministic()


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    rows_per_call: int,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to batches of complete groups, passing the rows and the group offsets.

    The keys must be non-null integers, and the caller is responsible for bounding group size.
    """

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(batch[key].to_numpy() for key in keys))

    @wraps(func, assigned=["__name__"])
    def process_partition(batches):
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            group_starts = get_group_offsets(buffer)[:-1]
            split_points = group_starts[run_offsets(group_starts // rows_per_call)[:-1]]
            for start, end in pairwise(split_points):
                yield from func(buffer[start:end], get_group_offsets(buffer[start:end]))
            buffer = buffer[split_points[-1] :]
        if buffer is not None:
            yield from func(buffer, get_group_offsets(buffer))

    return map_arrow_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_partition,
        schema,
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by ``text`` size in bytes. A single text is never split."""
    for batch in batches:
        yield from (batch[start:end] for start, end in _chunk_bounds(batch["text"]))


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured.

    Spark's default allows 64 MB batches, and both the JVM and the Python worker hold several
    off-heap copies of each. The setting is not restored, because plans are evaluated lazily.
    """
    _ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    package = Path(__file__).parents[1]
    context = spark.sparkContext
    with _shipping_lock:
        # If the package is not a directory, it came from an archive that Spark already shipped.
        if context in _shipped_contexts or not package.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        # Write the archive outside any scratch scope, since executors that start later need it too.
        folder = Context().run(scratch_folder, spark, "code")
        target = Location(spark, folder) / f"{package.name}-tasks.zip"
        target.write_bytes(zip_buffer.getvalue())
        context.addPyFile(str(target))
        _shipped_contexts.add(context)


def _chunk_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return pairwise(run_offsets(np.cumsum(sizes) // CHUNK_BYTES))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, dtype)
        for values, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
