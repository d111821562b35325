"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

Each distinct shingle set is indexed under every (coordinate, value) pair of its signature. Two
sets that collide in at least ``t`` of ``n`` posting lists must share one of their ``n - t + 1``
shortest lists, called the *prefix*. Only those lists are merged. Longer lists are skipped, and
their collisions are counted by comparing the signatures of candidate pairs (the divide-and-skip
merge of Li, Lu and Lu, 2008). Pairs that reach the match threshold are verified on their full sets.

Members of a list are first compared only with its most central member, which connects a cluster of
near duplicates of any size in linear time. The full merge then skips already connected pairs.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydown.execution import materialize
from paydown.llm.arrays import (
    enumerate_segments,
    get_byte_buffers,
    to_matrix,
    iter_index_pairs,
)
from paydown.llm.components import connected_components, with_component
from paydown.llm.minhash import MinHash, parity_bits, set_digest
from paydown.llm.tables import select_texts_with_ids, stored_result
from paydown.llm.tasks import Columns, map_groups, map_texts
from paydown.llm.tiles import TILE_KEY, replicate_to_tiles

# Sorts are faster with the value first, because it alone distinguishes posting lists.
POSTING_LIST_KEY = ["value", "coordinate"]
PARTNERS_PER_WAVE = 32
POSTINGS_PER_CALL = 10_000


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the smallest ``doc_id`` of each group that `near_duplicate_groups` finds.

    Rows and columns are otherwise unchanged. Rows with a null id or no words are always kept.
    """
    duplicates = (
        near_duplicate_groups(docs, minhash).filter(~F.col("kept")).select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


@stored_result
def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_rows: int = 512
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``kept``.

    Each connected component of near duplicates is labelled with its smallest id, and that document
    is kept. Null texts and texts without words have no shingles and never match. Rows with a null
    id are ignored. Rows that share an id count as one document, using the shingle set with the
    smallest digest. Texts are never truncated, other columns are ignored, and empty input gives
    empty output. No task compares more than two blocks of about `block_rows` sets at once.
    """
    sketches = materialize(_compute_sketches(select_texts_with_ids(docs), minhash))
    members = sketches.groupBy("doc_id").agg(
        F.min(F.struct("digest", "size")).alias("set")
    )
    members = materialize(members.select("doc_id", "set.*"))
    by_digest = members.filter("size > 0").groupBy("digest")
    canonical_ids = materialize(by_digest.agg(F.min("doc_id").alias("id")))
    canonical_sketches = sketches.withColumnRenamed("doc_id", "id").join(
        canonical_ids, ["id", "digest"], "semi"
    )
    probes = _with_prefixes(
        canonical_sketches.dropDuplicates(["id", "digest"]), minhash
    )
    sets = materialize(
        _compute_shingle_sets(select_texts_with_ids(docs), probes, minhash)
    )

    members = members.join(canonical_ids, "digest", "left").withColumn(
        "id", F.coalesce("id", "doc_id")
    )
    return with_component(
        members, "id", _find_components(probes, sets, minhash, block_rows)
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component AS component_id",
        "doc_id = component AS kept",
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_chunk(chunk: pa.RecordBatch) -> Columns:
        sets = list(minhash.shingle_sets(chunk["text"]))
        signatures = list(map(minhash.signature, sets))
        low_bytes = [signature.astype(np.uint8).tobytes() for signature in signatures]
        summaries = (
            list(map(summary_fn, sets)) for summary_fn in (set_digest, len, parity_bits)
        )
        return chunk["doc_id"], *summaries, signatures, low_bytes

    schema = (
        "doc_id long, digest binary, size long, parity array<long>, "
        "signature array<long>, low_bytes binary"
    )
    return map_texts(texts, sketch_chunk, schema)


@stored_result
def _with_prefixes(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the sketches that can reach the match threshold, with their prefix coordinates.

    Singleton posting lists sort first in every prefix, but are omitted as they produce no pairs.
    ``centrality``, the total length of a set's lists, is highest for a cluster's original document.
    """
    sketches = materialize(sketches)
    postings = sketches.select(
        "id", F.posexplode("signature").alias("coordinate", "value")
    )
    list_lengths = materialize(
        postings.groupBy(*POSTING_LIST_KEY).count().filter("count > 1")
    )
    shared_postings = postings.join(list_lengths, POSTING_LIST_KEY)
    lists_by_id = shared_postings.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("count", "coordinate"))).alias("lists"),
        F.sum("count").alias("centrality"),
    )
    prefix_length = F.size("lists") - minhash.min_collisions + 1
    prefix = F.slice("lists.coordinate", 1, prefix_length).alias("prefix")
    return sketches.join(
        lists_by_id.filter(prefix_length > 0).select("id", "centrality", prefix), "id"
    )


def _compute_shingle_sets(
    texts: DataFrame, probes: DataFrame, minhash: MinHash
) -> DataFrame:
    def shingle_chunk(chunk: pa.RecordBatch) -> Columns:
        sets = [
            shingles.view(np.int64) for shingles in minhash.shingle_sets(chunk["text"])
        ]
        return chunk["id"], chunk["digest"], list(map(set_digest, sets)), sets

    probe_texts = texts.withColumnRenamed("doc_id", "id").join(
        probes.select("id", "digest"), "id"
    )
    sets = map_texts(
        probe_texts,
        shingle_chunk,
        "id long, wanted binary, digest binary, shingles array<long>",
    )
    return (
        sets.filter("digest = wanted").select("id", "shingles").dropDuplicates(["id"])
    )


def _find_components(
    probes: DataFrame, sets: DataFrame, minhash: MinHash, block_rows: int
) -> DataFrame:
    """Build connected components iteratively until no cross-component candidates remain.

    Each iteration limits the candidates per posting, so dense clusters are connected without
    enumerating all their pairs. Posting lists that exceed the limit are retried with a higher one.
    """
    postings = probes.withColumn("coordinate", F.explode("prefix"))
    postings = postings.withColumn("value", F.expr("signature[coordinate]"))
    star_pairs = _star_candidate_pairs(
        postings.select(*POSTING_LIST_KEY, "id", "centrality"), probes, minhash
    )
    components = connected_components(_verify_pairs(star_pairs, sets, minhash))
    pending = postings = postings.select(*POSTING_LIST_KEY, "id")
    summaries = probes.select("id", "size", "parity", "low_bytes")
    for iteration in count(1):
        tiles = replicate_to_tiles(
            with_component(pending, "id", components),
            POSTING_LIST_KEY,
            "component",
            block_rows,
        )
        candidates = _find_candidate_pairs(
            tiles.join(summaries, "id"), minhash, PARTNERS_PER_WAVE**iteration
        )
        candidates = materialize(candidates)
        n_pairs, n_truncated = candidates.selectExpr(
            "count(b)", "count_if(b IS NULL)"
        ).first()
        if n_pairs:
            edges = _verify_pairs(
                candidates.select("a", "b").dropna().distinct(), sets, minhash
            )
            components = connected_components(edges.union(components))
        if not n_truncated:
            return components
        pending = postings.join(
            candidates.filter("b IS NULL").select(POSTING_LIST_KEY).distinct(),
            POSTING_LIST_KEY,
        )


def _star_candidate_pairs(
    postings: DataFrame, probes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Pair sets with the most central member of each list, if they reach the match threshold."""
    centers = postings.groupBy(*POSTING_LIST_KEY).agg(
        F.max(F.struct("centrality", "id"))["id"].alias("b")
    )
    pairs = (
        postings.join(materialize(centers), POSTING_LIST_KEY)
        .selectExpr("id AS a", "b")
        .filter("a != b")
    )
    collisions = F.zip_with(
        "a_signature", "b_signature", lambda left, right: left == right
    )
    meets_threshold = (
        F.size(F.array_remove(collisions, False)) >= minhash.min_collisions
    )
    return (
        _join_pair_attributes(pairs.distinct(), probes, "signature")
        .filter(meets_threshold)
        .select("a", "b")
    )


def _find_candidate_pairs(
    tiles: DataFrame, minhash: MinHash, max_candidates: int
) -> DataFrame:
    """Return the pairs (``a``, ``b``) in each posting list that reach the match threshold.

    A null ``b`` marks a posting whose results were truncated at `max_candidates`. Collisions are
    counted on the low byte of each coordinate, which can overcount but never undercount.
    """

    def merge_lists(rows: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        ids, size, component, block, low, high = (
            rows[name].to_numpy()
            for name in ("id", "size", "component", "block", *TILE_KEY)
        )
        signature = get_byte_buffers(rows["low_bytes"])[0].reshape(len(ids), -1)
        parity = to_matrix(rows["parity"]).view(np.uint64)

        # Length filter: tiles are sorted by set size, so skip sets that are too large to match.
        base = enumerate_segments(np.diff(offsets))[0] << 40
        ends = np.searchsorted(
            base + size, base + size * 100 // minhash.min_percent, "right"
        )
        n_candidates = np.zeros(len(ids), np.int64)
        pairs = [np.zeros((2, 0), np.int64)]
        for a, b in iter_index_pairs(ends):
            is_eligible = (component[a] != component[b]) & (
                block[a] + block[b] == low[a] + high[a]
            )
            a, b = np.compress(
                is_eligible & (n_candidates[a] <= max_candidates), [a, b], axis=1
            )
            hamming_distance = np.bitwise_count(parity[a] ^ parity[b]).sum(axis=1)
            a, b = np.compress(
                hamming_distance <= minhash.max_difference(size[a] + size[b]),
                [a, b],
                axis=1,
            )
            is_match = (signature[a] == signature[b]).sum(
                axis=1
            ) >= minhash.min_collisions
            n_candidates[a[is_match]] += 1
            pairs.append(
                np.compress(
                    is_match & (n_candidates[a] <= max_candidates), [a, b], axis=1
                )
            )

        (a, b), truncated = np.hstack(pairs), np.flatnonzero(
            n_candidates > max_candidates
        )
        for row_indices, candidate_ids in (
            (a, ids[b]),
            (truncated, pa.nulls(len(truncated))),
        ):
            yield *rows.select([*POSTING_LIST_KEY, "id"]).take(
                row_indices
            ).columns, candidate_ids

    schema = "value long, coordinate int, a long, b long"
    sort_cols = ["size", "id"]
    return map_groups(
        tiles,
        [*POSTING_LIST_KEY, *TILE_KEY],
        merge_lists,
        schema,
        POSTINGS_PER_CALL,
        sort_cols,
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    intersection_size = F.size(F.array_intersect("a_shingles", "b_shingles")).cast(
        "long"
    )
    size_sum = F.size("a_shingles").cast("long") + F.size("b_shingles")
    is_similar = (
        100 + minhash.min_percent
    ) * intersection_size >= minhash.min_percent * size_sum
    return (
        _join_pair_attributes(pairs, sets, "shingles")
        .filter(is_similar)
        .select("a", "b")
    )


def _join_pair_attributes(
    pairs: DataFrame, attributes: DataFrame, column: str
) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(
            attributes.selectExpr(f"id AS {side}", f"{column} AS {side}_{column}"), side
        )
    return pairs
