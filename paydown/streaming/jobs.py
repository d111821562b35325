"""Shared streaming utilities: the file source, restartable sinks and deduplication.

Each job stores its checkpoint and table in one output folder. Restarting with the same folder
resumes from the checkpoint. No job sets a watermark, because late records must never be dropped.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paydown.execution import materialize, scratch_scope
from paydown.sources.filesystem import Location
from paydown.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

DEFAULT_FILES_PER_BATCH = 1_000

# Number of previous table versions to retain so that in-progress reads can finish.
KEPT_VERSIONS = 100


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its current output."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Process all available input in as many micro-batches as needed, then stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query and poll for new input every `interval` until stopped."""
        return self.writer.trigger(processingTime=interval).start()


def read_parquet_stream(
    spark: SparkSession,
    inbox: str,
    schema: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from `inbox` and its subfolders, using an explicit schema."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    # By default, Spark ignores files last modified more than a week before the newest one.
    return (
        spark.readStream.schema(schema)
        .options(**options, maxFileAge="36500d")
        .parquet(inbox)
    )


def get_checkpoint_path(folder: str) -> str:
    """Return the path of a job's checkpoint."""
    return f"{folder}/checkpoint"


def get_table_path(folder: str) -> str:
    """Return the path of a job's output table."""
    return f"{folder}/table"


def commit_batches(
    stream: DataFrame,
    folder: str,
    table: KeyedTable,
    compute_changes: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamJob:
    """Commit each micro-batch's changes with its batch ID as the version, so replays are idempotent.

    `compute_changes` receives a materialized batch, which it can safely read multiple times.
    """

    @scratch_scope()
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_version = table.version()
        _bind_table_to_checkpoint(
            stream.sparkSession, folder, is_new=latest_version < 0
        )
        # Evaluate replayed batches too: stateful operators only commit state at the end of a batch.
        materialized = materialize(batch_df)
        if batch_id > latest_version:
            table.commit(compute_changes(materialized), batch_id, materialized.count())
            if unmanaged_folders := table.expire(
                oldest_needed=batch_id - KEPT_VERSIONS
            ):
                log.info(
                    "%d layers that earlier runs left in %s may go",
                    len(unmanaged_folders),
                    folder,
                )

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return StreamJob(
        writer.option("checkpointLocation", get_checkpoint_path(folder)), table.read
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate a stream of messages, no matter how often or how late duplicates arrive.

    Streaming ``dropDuplicates`` would send all duplicates of a message to one task, whereas an
    aggregation combines them before the shuffle. A message is new if all its occurrences are in a
    single batch. Batches are identified by their timestamp, which is preserved on replay.
    """
    return (
        messages.withColumn("batch_time", F.current_timestamp())
        .groupBy(messages.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _bind_table_to_checkpoint(spark: SparkSession, folder: str, is_new: bool) -> None:
    """Bind a table to its checkpoint, since a different one would restart batch IDs at 0."""
    metadata_file = Location(spark, get_checkpoint_path(folder)) / "metadata"
    stream_id = json.loads(metadata_file.read_text())["id"]
    stream_id_file = Location(spark, get_table_path(folder)) / "_stream_id"
    if is_new or not stream_id_file.exists():
        stream_id_file.write_text(stream_id)
    elif stream_id_file.read_text() != stream_id:
        raise ValueError(
            f"The table in {folder} belongs to another checkpoint; use a new folder"
        )
