"""Find near-duplicate embeddings: assign vectors to spherical caps, join on cap, verify pairs.

Each vector enters the join as an id and a 32-byte sign sketch. Within a cap, the vectors with a
candidate match form a *cell*, and only their full embeddings are fetched. Identical cells from
different caps are merged, and a pair is verified only in its first shared cell, so each link is
counted once. Links are never materialized: a tile returns per-vector link counts and a spanning
forest.

Vectors within half the threshold angle of the same pivot form a *core*. A core is a clique, so its
links are counted without pairwise comparison, and a dense cluster of any size takes linear time.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydown.execution import broadcast_if_small, materialize
from paydown.llm.arrays import (
    to_binary_array,
    enumerate_segments,
    get_byte_buffers,
    to_matrix,
    mix64,
    iter_index_pairs,
    segment_sums,
)
from paydown.llm.components import (
    connected_components,
    find_component_roots,
    with_component,
)
from paydown.llm.product_codes import cap_filters, max_sketch_distance
from paydown.llm.tables import stored_result
from paydown.llm.tasks import Columns, map_groups, map_arrow_partitions
from paydown.llm.tiles import TILE_KEY, replicate_to_tiles

VECTORS_PER_CAP = 16
MIN_CAPS = 64
VECTORS_PER_CALL = 2_000
POSTINGS_PER_CALL = 50_000


@stored_result
def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    block_rows: int = 512,
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if the double-precision cosine similarity of their ``embedding`` is at
    least `min_cosine`. A pair exactly at the threshold is found with probability about `recall`,
    closer pairs with higher probability, and exact duplicates always. The component id is the
    smallest id in the connected component, and that vector is kept. No task compares more than two
    blocks of about `block_rows` rows at once.

    Null, empty and zero vectors, and those containing a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Rows with a null id are dropped. Rows with
    the same id are deduplicated to the valid vector with the smallest digest. Other columns are
    ignored, and empty input gives empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("The cosine must lie in (0, 1] and the recall in (0, 1)")
    hashed_df = _with_digests(vectors)
    id_digests = materialize(
        hashed_df.groupBy("vec_id").agg(F.min("digest").alias("digest"))
    )
    exact_groups = id_digests.dropna().groupBy("digest")
    exact_groups = exact_groups.agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n_copies")
    )
    distinct_df = hashed_df.withColumnRenamed("vec_id", "id").join(
        exact_groups, ["id", "digest"]
    )
    distinct_df = materialize(distinct_df.dropDuplicates(["id", "digest"]))
    exact_groups = distinct_df.drop("embedding")
    distinct_df = distinct_df.drop("digest")

    postings = materialize(_build_postings(distinct_df, min_cosine, recall))
    groups = _with_link_components(
        exact_groups, distinct_df, postings, min_cosine, block_rows
    )
    component = F.coalesce("component", "vec_id")
    return id_digests.join(groups, "digest", "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def _with_link_components(
    exact_groups: DataFrame,
    distinct_df: DataFrame,
    postings: DataFrame,
    min_cosine: float,
    block_rows: int,
) -> DataFrame:
    """Add ``n_links`` and ``component`` to each group of exact duplicates."""
    caps = postings.groupBy("cap").agg(
        F.count("*").alias("size"), F.min("id").alias("pivot")
    )
    hot_caps = broadcast_if_small(caps.filter(F.col("size") > block_rows))
    cores = _assign_cores(postings.join(hot_caps, "cap"), distinct_df, min_cosine)
    core_or_self = {"core": F.coalesce("core", "id")}
    cells = _assign_cells(postings, hot_caps, min_cosine).join(cores, "id", "left")
    cells = materialize(cells.withColumns(core_or_self))

    cell_members = cells.select("id", "core", F.explode("cells").alias("cell"))
    tiles = replicate_to_tiles(cell_members, ["cell"], "core", block_rows)
    tiles = tiles.join(distinct_df.join(cells.select("id", "cells"), "id"), "id")
    verified = materialize(_verify_candidates(tiles, min_cosine))
    forest = (
        verified.select("id", "root").union(cells.select("id", "core")).toDF("a", "b")
    )
    components = connected_components(forest.filter("a != b").distinct())

    link_counts = verified.select("id", "n_links").union(
        _count_core_links(cells.dropna(subset="n_copies"))
    )
    link_totals = link_counts.groupBy("id").agg(F.sum("n_links").alias("n_others"))
    groups = with_component(
        exact_groups.join(link_totals, "id", "left"), "id", components
    )
    return groups.withColumn(
        "n_links", F.col("n_copies") - 1 + F.zeroifnull("n_others")
    )


def _count_core_links(members: DataFrame) -> DataFrame:
    """Count the other vectors in each member's core, excluding the member's exact duplicates."""
    sizes = broadcast_if_small(
        members.groupBy("core").agg(F.sum("n_copies").alias("size"))
    )
    return members.join(sizes, "core").selectExpr("id", "size - n_copies AS n_links")


def _with_digests(vectors: DataFrame) -> DataFrame:
    """Add a 128-bit content hash as ``digest``, or null for invalid vectors."""
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists(values, lambda value: value != 0)
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), values)), 16, "0") for seed in (1, 2)
    )
    digest = F.when(is_valid, F.concat(*hashes)).alias("digest")
    return vectors.select(F.col("vec_id").cast("long"), "embedding", digest).dropna(
        subset="vec_id"
    )


def _build_postings(
    distinct_df: DataFrame, min_cosine: float, recall: float
) -> DataFrame:
    """Return one posting per vector and cap containing it. The cap count scales with the input."""
    n_caps = max(distinct_df.count() // VECTORS_PER_CAP, MIN_CAPS)

    def assign_caps(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for n_dims in np.unique(lengths).tolist():
                filters = cap_filters(n_dims, n_caps, min_cosine, recall)
                same_dim_rows = batch.filter(lengths == n_dims)
                for start in range(0, len(same_dim_rows), VECTORS_PER_CALL):
                    chunk = same_dim_rows.slice(start, VECTORS_PER_CALL)
                    values, norms = _rescale_vectors(chunk["embedding"])
                    row_idx, cap = filters.caps(values / norms[:, None])
                    sketches = filters.sketches(values)[row_idx]
                    offsets = np.arange(len(row_idx) + 1) * sketches.shape[1]
                    yield cap, chunk["id"].take(row_idx), to_binary_array(
                        sketches.ravel(), offsets
                    )

    return map_arrow_partitions(
        distinct_df, assign_caps, "cap long, id long, sketch binary"
    )


def _assign_cells(
    postings: DataFrame, hot_caps: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the ``cells`` of each candidate vector. An oversized cap is one unfiltered cell."""
    max_distance = max_sketch_distance(min_cosine)

    def prefilter(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        ids, (cap_idx, _) = batch["id"].to_numpy(), enumerate_segments(np.diff(offsets))
        sketches = np.frombuffer(
            get_byte_buffers(batch["sketch"])[0], np.uint64
        ).reshape(len(ids), -1)
        is_candidate = np.zeros(len(ids), bool)
        for a, b in iter_index_pairs(offsets[cap_idx + 1]):
            is_close = (
                np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1) <= max_distance
            )
            is_candidate[a[is_close]] = is_candidate[b[is_close]] = True
        cell_ids = segment_sums(mix64(ids) * is_candidate, offsets).view(np.int64)
        yield cell_ids[cap_idx[is_candidate]], ids[is_candidate]

    small_cap_postings = postings.join(hot_caps, "cap", "anti")
    candidates = map_groups(
        small_cap_postings, ["cap"], prefilter, "cell long, id long", POSTINGS_PER_CALL
    )
    members = candidates.union(
        postings.join(hot_caps, "cap", "semi").select("cap", "id")
    )
    return members.groupBy("id").agg(F.collect_set("cell").alias("cells"))


def _assign_cores(
    hot_postings: DataFrame, distinct_df: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each vector's ``n_copies`` and ``core``, the lowest close pivot id of its hot caps."""

    def dot(left_col: str, right_col: str) -> Column:
        products = F.zip_with(left_col, right_col, lambda a, b: a * b)
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    vectors = distinct_df.withColumn("ours", F.col("embedding").cast("array<double>"))
    pivots = vectors.selectExpr("id AS pivot", "ours AS theirs")
    pairs = hot_postings.groupBy("id").agg(
        F.explode(F.collect_set("pivot")).alias("pivot")
    )
    pairs = pairs.join(vectors, "id").join(pivots, "pivot")
    # The tolerance and norm bounds defer rounding-sensitive pairs to tile verification.
    norms = F.sqrt(dot("ours", "ours")), F.sqrt(dot("theirs", "theirs"))
    is_close = (
        dot("ours", "theirs")
        > (math.sqrt((1 + min_cosine) / 2) + 1e-9) * norms[0] * norms[1]
    )
    in_core = is_close & (F.least(*norms) > 1e-100) & (F.greatest(*norms) < 1e100)
    return (
        pairs.filter(in_core)
        .groupBy("id", "n_copies")
        .agg(F.min("pivot").alias("core"))
    )


def _verify_candidates(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Return each linked vector's link count and smallest reachable id within each tile."""

    def verify(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        results = [
            _find_tile_links(batch[start:end], min_cosine)
            for start, end in pairwise(offsets)
        ]
        yield [np.concatenate(column) for column in zip(*results, strict=True)]

    schema = "id long, n_links long, root long"
    return map_groups(
        tiles, ["cell", *TILE_KEY], verify, schema, VECTORS_PER_CALL, order=["id"]
    )


def _find_tile_links(tile: pa.RecordBatch, min_cosine: float) -> tuple[np.ndarray, ...]:
    ids, n_copies, block, core = (
        tile[n].to_numpy() for n in ("id", "n_copies", "block", "core")
    )
    cell, low_block, high_block = (
        tile[name][0].as_py() for name in ("cell", *TILE_KEY)
    )
    row_idx, _ = enumerate_segments(tile["cells"].value_lengths().to_numpy())
    cells = tile["cells"].flatten().to_numpy()
    earlier_cells, col_idx = np.unique(cells[cells < cell], return_inverse=True)
    membership = np.zeros((len(ids), len(earlier_cells)), np.float32)
    membership[row_idx[cells < cell], col_idx] = 1
    if membership.all(axis=0).any():
        return ids[:0], ids[:0], ids[:0]

    a = np.flatnonzero(block == low_block)
    b = np.flatnonzero(block == high_block)
    values, norms = _rescale_vectors(tile["embedding"])
    is_linked = values[a] @ values[b].T / np.outer(norms[a], norms[b]) >= min_cosine
    is_linked &= (membership[a] @ membership[b].T == 0) & (core[a, None] != core[b])
    left, right = np.nonzero(
        np.triu(is_linked, 1) if low_block == high_block else is_linked
    )
    a = a[left]
    b = b[right]
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, a, n_copies[b])
    np.add.at(n_links, b, n_copies[a])
    roots = ids[find_component_roots(len(ids), a, b)]
    return ids[n_links > 0], n_links[n_links > 0], roots[n_links > 0]


def _rescale_vectors(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Scale vectors by powers of two to prevent overflow, and return them with their norms."""
    values = to_matrix(embeddings).astype(np.float64)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values, np.linalg.norm(values, axis=1)
