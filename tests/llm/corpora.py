"""Small test corpora and related helpers. All text is synthetic."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paydown.execution import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "a b c\x1cd",
    "😀 é\x00 漢字",
    "x" * 70_000,
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of documents with sequential ids starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of documents from (doc_id, text) tuples."""
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names may collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names, F.lit("mine")))


def generate_words(rng: Random, n_words: int, n_kinds: int = 5_000) -> list[str]:
    """Generate random words from a vocabulary of size `n_kinds`."""
    return [f"w{rng.randrange(n_kinds)}" for _ in range(n_words)]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    """Read a Parquet table from a data folder as a list of dicts."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def find_connected_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its component, using label propagation."""
    labels = {node: node for node in nodes}
    while edges and any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
