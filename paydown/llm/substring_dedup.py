"""Substring deduplication: remove long word sequences found in an earlier document via FM-indexes.

Querying every shard's index with every document would be quadratic in the corpus size, so data is
sharded by content. Each window has an *anchor* (a minimizer: the minimum hash of its word
n-grams), and consecutive windows with the same anchor form a *passage*. Identical windows have
identical anchors, so sharding by anchor co-locates all matches, and a passage whose anchor occurs
in only one document does not need to be shuffled.

Each shard builds an FM-index of its passages and queries it with the passages of later documents.
Matching statistics of at least the window length give the intervals to remove.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydown.execution import materialize
from paydown.llm.arrays import (
    to_binary_array,
    enumerate_segments,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
)
from paydown.llm.fm_index import FMIndex
from paydown.llm.tables import (
    select_texts_with_ids,
    stored_result,
    unique_column_name,
    sanitized_text,
)
from paydown.llm.tasks import Columns, map_groups, map_texts, make_text_udf
from paydown.llm.words import SpanHasher, Words

# A text is keyed by the earliest document that contains it and by its content hash.
TEXT_KEY = ["first_doc", "text_hash"]
PASSAGE_KEY = ["anchor", "digest"]


def remove_repeats(
    docs: DataFrame, window: int = 50, shard_passages: int = 2_000
) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs under a smaller ``doc_id``.

    Windows are matched against the original input, and retained words keep their whitespace. All
    rows and other columns are preserved; ``n_words`` and ``n_removed`` are added or overwritten.
    A null text stays null and has zero words, and rows with a null id are not deduplicated.
    Duplicates within a document are kept, so rows sharing an id are never deduplicated against
    each other. Texts are never truncated, and empty input gives empty output.
    """
    temp_name = unique_column_name(docs, "repeats")
    temp_col = F.col(temp_name)
    spans = (
        repeated_spans(docs, window, shard_passages)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        .select(F.struct("*").alias(temp_name))
    )
    join_condition = [
        F.col("doc_id") == temp_col.doc_id,
        F.xxhash64(sanitized_text()) == temp_col.text_hash,
    ]
    remove_spans_udf = make_text_udf(
        docs.sparkSession, _remove_spans, "text string, n_words long, n_removed long"
    )
    return (
        docs.join(spans, join_condition, "left")
        .withColumn(temp_name, remove_spans_udf(sanitized_text(), temp_col.spans))
        .withColumn("text", F.when(F.col("text").isNotNull(), temp_col.text))
        .withColumns({"n_words": temp_col.n_words, "n_removed": temp_col.n_removed})
        .drop(temp_name)
    )


@stored_result
def repeated_spans(
    docs: DataFrame, window: int = 50, shard_passages: int = 2_000
) -> DataFrame:
    """Find spans of at least `window` words that also occur in the earlier document ``source_id``.

    Columns: ``doc_id``, ``text_hash``, ``start``, ``end`` (zero-based word indices, end exclusive)
    and ``source_id``. A long duplicate is reported as a series of overlapping spans. Each index
    holds at most about twice `shard_passages` passages.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = select_texts_with_ids(docs).selectExpr(
        "doc_id AS first_doc",
        "doc_id AS last_doc",
        "xxhash64(text) AS text_hash",
        "text",
    )
    spans = _find_repeated_spans(texts, window, (window + 1) // 2, shard_passages)
    return spans.withColumnRenamed("first_doc", "doc_id")


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_words: int, shard_passages: int
) -> DataFrame:
    """Find duplicate spans in texts that each occur in documents ``first_doc`` to ``last_doc``.

    A span is a duplicate only in the containing documents that come after its ``source_id``.
    """
    positions = _find_shared_anchor_positions(texts, window, anchor_words)
    passages = materialize(_distinct_passages(texts, positions))
    if anchor_words == window:
        intervals = _search_shards(passages, window, shard_passages)
    else:
        # Boilerplate causes skew: one anchor can have more distinct passages than fit in an index.
        # Reshard those with whole windows as anchors, so only exact duplicates share an anchor.
        anchor_counts = passages.groupBy("anchor").count()
        hot_anchors = materialize(
            anchor_counts.filter(F.col("count") > shard_passages).select("anchor")
        )
        intervals = _search_shards(
            passages.join(hot_anchors, "anchor", "anti"), window, shard_passages
        )
        if not hot_anchors.isEmpty():
            hot_passages = materialize(passages.join(hot_anchors, "anchor"))
            hot_passages = hot_passages.withColumn("text_hash", F.col("digest"))
            hot_spans = materialize(
                _find_repeated_spans(hot_passages, window, window, shard_passages)
            )
            intervals = intervals.union(
                hot_spans.join(hot_passages, TEXT_KEY).select(intervals.columns)
            )
    return (
        positions.join(materialize(intervals), PASSAGE_KEY)
        .filter("last_doc > source_id")
        .selectExpr(
            *TEXT_KEY, "place + start AS start", "place + end AS end", "source_id"
        )
    )


@stored_result
def _find_shared_anchor_positions(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Locate passages whose anchor occurs in multiple documents, without shuffling any text."""

    def find_passages(chunk: pa.RecordBatch) -> Columns:
        text_idx, *passage_columns = _extract_passages(
            Words(chunk["text"]), window, anchor_words
        )
        return (
            *chunk.select([*TEXT_KEY, "last_doc"]).take(text_idx).columns,
            *passage_columns,
        )

    schema = (
        "first_doc long, text_hash long, last_doc long, "
        "place int, n_words int, anchor long, digest long"
    )
    texts = texts.select(*TEXT_KEY, "last_doc", "text")
    positions = materialize(map_texts(texts, find_passages, schema))
    anchors = positions.groupBy("anchor").agg(
        F.min("first_doc").alias("anchor_doc"), F.max("last_doc").alias("latest")
    )
    return positions.join(
        materialize(anchors.filter("anchor_doc < latest").drop("latest")), "anchor"
    )


def _extract_passages(
    words: Words, window: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Return each passage's text index, first word position, length, anchor and digest."""
    hashes = words.hashes()
    ngrams_per_window = window - anchor_words + 1
    ngram_starts = np.arange(len(hashes) - anchor_words + 1)
    min_hashes = SpanHasher(hashes)(ngram_starts, ngram_starts + anchor_words)
    width = 1
    while (step := min(width, ngrams_per_window - width)) > 0:
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    text_idx, positions = enumerate_segments(np.maximum(words.counts - window + 1, 0))
    anchors = min_hashes[words.offsets[text_idx] + positions]
    run_bounds = run_offsets(text_idx, anchors)
    # Periodic text can keep the same anchor indefinitely, so split long runs into several passages.
    run_idx, part_idx = enumerate_segments(-(-np.diff(run_bounds) // ngrams_per_window))
    first_window = run_bounds[run_idx] + part_idx * ngrams_per_window
    n_words = np.diff(first_window, append=len(anchors)) + window - 1
    starts = words.offsets[text_idx[first_window]] + positions[first_window]
    digests = SpanHasher(hashes, seed=1)(starts, starts + n_words)
    return (
        text_idx[first_window],
        positions[first_window],
        n_words,
        anchors[first_window].view("i8"),
        digests.view("i8"),
    )


def _distinct_passages(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Extract each distinct passage's text once, regardless of how many documents contain it."""
    distinct = positions.groupBy(*PASSAGE_KEY, "n_words", "anchor_doc").agg(
        F.min(F.struct(*TEXT_KEY, "place")).alias("first"),
        F.max("last_doc").alias("last_doc"),
    )
    passage = F.struct(*PASSAGE_KEY, "anchor_doc", "last_doc", "first.place", "n_words")
    passages_by_text = distinct.groupBy(
        *(F.col("first")[key].alias(key) for key in TEXT_KEY)
    ).agg(F.collect_list(passage).alias("passages"))
    source_texts = texts.select(*TEXT_KEY, "text").join(
        materialize(passages_by_text), TEXT_KEY
    )
    schema = "first_doc long, anchor long, digest long, anchor_doc long, last_doc long, text string"
    return map_texts(source_texts.dropDuplicates(TEXT_KEY), _extract_excerpts, schema)


def _extract_excerpts(chunk: pa.RecordBatch) -> Columns:
    words = Words(chunk["text"])
    text_idx, _ = enumerate_segments(chunk["passages"].value_lengths().to_numpy())
    *metadata, positions, n_words = chunk["passages"].flatten().flatten()
    first_word = words.offsets[text_idx] + positions.to_numpy()
    starts = words.starts[first_word]
    ends = words.ends[first_word + n_words.to_numpy() - 1]
    data = words.data.tobytes()
    excerpts = [
        data[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    return chunk["first_doc"].take(text_idx), *metadata, excerpts


def _search_shards(passages: DataFrame, window: int, shard_passages: int) -> DataFrame:
    """Build an FM-index per shard and return its passages' matches of at least `window` words."""

    def search_shard(shard: pa.RecordBatch, _: np.ndarray) -> Iterator[Columns]:
        words = pc.ascii_split_whitespace(shard["text"])
        symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
        lengths = words.value_lengths().to_numpy()
        offsets = lengths_to_offsets(lengths)
        first_doc = shard["first_doc"].to_numpy()
        last_doc = shard["last_doc"].to_numpy()
        index = FMIndex(symbols, offsets, owners=first_doc)

        # Query each passage once for its first document, if an earlier document has the anchor,
        # and once for all its later documents, since they would all get the same result.
        first_doc_queries = np.flatnonzero(first_doc > shard["anchor_doc"].to_numpy())
        later_doc_queries = np.flatnonzero(last_doc > first_doc)
        queries = np.concatenate([first_doc_queries, later_doc_queries])
        query_doc_ids = np.concatenate(
            [first_doc[first_doc_queries], last_doc[later_doc_queries]]
        )
        query_idx, positions = enumerate_segments(lengths[queries])
        passage_idx = queries[query_idx]
        match_lengths, source_ids = index.matching_statistics(
            symbols[offsets[passage_idx] + positions],
            lengths_to_offsets(lengths[queries]),
            query_doc_ids,
        )
        is_maximal = (match_lengths >= window) & (
            match_lengths >= np.roll(match_lengths, 1)
        )
        keys = shard.select(PASSAGE_KEY).take(passage_idx[is_maximal]).columns
        yield *keys, positions[is_maximal], (positions + match_lengths)[
            is_maximal
        ], source_ids[is_maximal]

    schema = "anchor long, digest long, start int, end int, source_id long"
    return map_groups(passages, ["anchor"], search_shard, schema, shard_passages)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    """Remove the words covered by `spans`, along with their trailing whitespace."""
    words = Words(texts)
    text_idx, _ = enumerate_segments(spans.value_lengths().fill_null(0).to_numpy())
    start_counts, end_counts = (
        np.bincount(
            words.offsets[text_idx] + bound.to_numpy(), minlength=len(words.starts) + 1
        )
        for bound in spans.flatten().flatten()
    )
    is_covered = np.cumsum(start_counts - end_counts)[:-1] > 0

    # Split the bytes into segments: each text's leading whitespace, then one segment per word.
    boundaries = np.insert(words.starts, words.offsets, words.byte_offsets)
    keep_mask = np.insert(~is_covered, words.offsets[:-1], True)
    sizes = np.diff(boundaries)
    output_sizes = segment_sums(
        sizes * keep_mask, words.offsets + np.arange(len(words.offsets))
    )
    output_texts = to_binary_array(
        words.data[np.repeat(keep_mask, sizes)], lengths_to_offsets(output_sizes)
    )
    return output_texts, words.counts, segment_sums(is_covered, words.offsets)
