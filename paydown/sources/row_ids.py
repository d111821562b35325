"""Assign a ``row_id`` that increases in delivery order, without a shuffle or a second pass.

The ID breaks ties between duplicate loan-months. Its high bits encode the quarter, so quarters can
be staged independently. The low bits encode the row's position in that quarter's files. IDs are
not consecutive.
"""

import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydown.execution import create_local_dataframe
from paydown.functions.parsing import FIRST_YEAR, LAST_YEAR
from paydown.sources.filesystem import FileInfo

MAX_FILES_PER_QUARTER = 2**19

_IDS_PER_QUARTER = 2**51
_LINES_PER_TASK = 2**29
_ROWS_PER_PARQUET_FILE = _IDS_PER_QUARTER // MAX_FILES_PER_QUARTER


def parse_quarter_index(quarter: str) -> int:
    """Convert a quarter such as 2022Q1 to a zero-based index counted from `FIRST_YEAR`."""
    match = re.fullmatch(r"([0-9]{4})Q([1-4])", quarter)
    if not match or not FIRST_YEAR <= int(match[1]) <= LAST_YEAR:
        raise ValueError(f"A quarter is written like 2022Q1, not {quarter!r}")
    return (int(match[1]) - FIRST_YEAR) * 4 + int(match[2]) - 1


def assign_text_row_ids(
    df: DataFrame, files: Sequence[FileInfo], quarter: str
) -> DataFrame:
    """Assign row IDs to a scan of text `files`, ordered by file, block and line within the block.

    The ID range is divided into slots, each covering far fewer bytes than a task reads. A block's
    lines are numbered starting from the slot that contains its first byte.
    """
    slot_bytes = (
        sum(file.size for file in files) // (_IDS_PER_QUARTER // _LINES_PER_TASK // 2)
        + 1
    )
    slot_counts = (file.size // slot_bytes + 1 for file in files)
    id_offsets = [slot * _LINES_PER_TASK for slot in accumulate(slot_counts, initial=0)]
    position = F.expr(
        f"_metadata.file_block_start div {slot_bytes} * {_LINES_PER_TASK}"
        f" + monotonically_increasing_id() % {_LINES_PER_TASK}"
    )
    return _assign_row_ids(df, files, id_offsets, position, quarter)


def assign_parquet_row_ids(
    df: DataFrame, files: Sequence[FileInfo], quarter: str
) -> DataFrame:
    """Assign row IDs to a scan of Parquet `files`, ordered by file and row index."""
    id_offsets = [
        file_index * _ROWS_PER_PARQUET_FILE for file_index in range(len(files))
    ]
    return _assign_row_ids(df, files, id_offsets, F.col("_metadata.row_index"), quarter)


def get_source_file_name() -> Column:
    """Return the URL-decoded name of each row's source file."""
    # Spark percent-encodes file names but leaves plus signs unescaped.
    return F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")


def _assign_row_ids(
    df: DataFrame,
    files: Sequence[FileInfo],
    id_offsets: Sequence[int],
    position: Column,
    quarter: str,
) -> DataFrame:
    if len(files) > MAX_FILES_PER_QUARTER:
        raise ValueError(f"{quarter} has more than {MAX_FILES_PER_QUARTER:,} files")
    row_id = (position + parse_quarter_index(quarter) * _IDS_PER_QUARTER).alias(
        "row_id"
    )
    if len(files) <= 1:
        return df.select(row_id, "*")
    file_offsets = zip((file.name for file in files), id_offsets, strict=False)
    offsets_df = create_local_dataframe(
        df.sparkSession, file_offsets, "part string, start bigint"
    )
    return (
        df.select(row_id, "*", get_source_file_name().alias("part"))
        .join(F.broadcast(offsets_df), "part")
        .withColumn("row_id", F.expr("row_id + start"))
        .drop("part", "start")
    )
