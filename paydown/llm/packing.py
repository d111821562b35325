"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into as many maximum-length sequences as fit, plus one sequence for each set
bit of the remaining length. No sequence is padded or crosses a document boundary. Sequences of
equal length form a bucket, from which batches are drawn.
"""

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paydown.execution import broadcast_if_small, materialize
from paydown.llm.arrays import to_binary_array, enumerate_segments, lengths_to_offsets
from paydown.llm.tables import sanitized_text
from paydown.llm.tasks import Columns, map_arrow_partitions, iter_text_chunks
from paydown.llm.token_memo import TOKEN_ID, TokenCache

FRAGMENTS_PER_CALL = 500


def pack(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    max_length: int = 2048,
    batch_tokens: int = 2**19,
) -> DataFrame:
    """Tokenize each ``text`` without truncation, append `end_id`, and return one row per sequence.

    Columns: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``token_ids`` (little-endian unsigned 32-bit integers), a unique ``sequence_id`` and
    ``batch_no``. Within each length bucket, batches are numbered from 0, and all but the last hold
    `batch_tokens` tokens. Numbering follows the input row order; token ids are never shuffled.

    A null or empty text produces only `end_id`. Every row is packed, including those with a null
    or duplicate ``doc_id``. Other columns are ignored, and empty input gives empty output.
    """
    if max_length < 1 or max_length.bit_count() != 1 or batch_tokens % max_length:
        raise ValueError(
            "The maximum length must be a power of two that divides a batch"
        )
    n_buckets = max_length.bit_length()
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    definition = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bucket_counts = np.zeros(n_buckets, np.int64)
        for chunk in iter_text_chunks(batches):
            ids, offsets = _load_encoder(definition.value).encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            doc_idx, bucket = _split_into_power_of_two_chunks(doc_tokens, n_buckets)
            sequence_offsets = lengths_to_offsets(1 << bucket)
            running_counts = bucket_counts + np.cumsum(
                bucket[:, None] == np.arange(n_buckets), axis=0
            )
            position = running_counts[np.arange(len(doc_idx)), bucket] - 1
            bucket_counts = running_counts[-1]
            start = sequence_offsets[:-1] - lengths_to_offsets(doc_tokens)[doc_idx]
            sequence_cols = (
                start,
                1 << bucket,
                doc_tokens[doc_idx],
                to_binary_array(ids, sequence_offsets),
            )
            yield chunk["doc_id"].take(doc_idx), *sequence_cols, bucket, position

    schema = (
        "doc_id long, start long, length long, doc_tokens long, token_ids binary, "
        "bucket long, place long"
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    sequences = map_arrow_partitions(texts, tokenize_and_split, schema)
    sequences = materialize(sequences.withColumn("task", F.spark_partition_id()))
    preceding_count = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("task")
    ) - F.col("count")
    partition_offsets = (
        sequences.groupBy("bucket", "task")
        .count()
        .withColumn("before", preceding_count)
    )
    return sequences.join(
        broadcast_if_small(partition_offsets), ["bucket", "task"]
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "token_ids",
        f"(before + place) * {n_buckets} + bucket AS sequence_id",
        f"(before + place) DIV ({batch_tokens} DIV length) AS batch_no",
    )


def _split_into_power_of_two_chunks(
    doc_tokens: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's document index and log2 length, longest first within a document."""
    counts = doc_tokens[:, None] >> np.arange(n_buckets)[::-1]
    counts[:, 1:] &= 1
    doc_idx, column_idx = np.divmod(enumerate_segments(counts.ravel())[0], n_buckets)
    return doc_idx, n_buckets - 1 - column_idx


class _Encoder:
    """Encode chunks of texts to token ids with the tokenizers library.

    A tokenizer that has an end-of-word suffix and drops whitespace encodes words independently,
    so each distinct word is encoded once and cached. Other tokenizers are given whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = TokenCache(self._encode_fragments)
        end_of_word_suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        whitespace_encoding = self._tokenizer.encode(
            " \t\n\v\f\r", add_special_tokens=False
        )
        self._by_word = bool(end_of_word_suffix) and not whitespace_encoding.ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return self._memo.concatenated(texts)
        words = pc.ascii_split_whitespace(texts)
        ids, offsets = self._memo.concatenated(words.flatten())
        return ids, offsets[lengths_to_offsets(words.value_lengths().to_numpy())]

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        texts = fragments.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        packed = []
        for start in range(0, len(texts), FRAGMENTS_PER_CALL):
            batch = texts[start : start + FRAGMENTS_PER_CALL].tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids = np.fromiter(chain.from_iterable(id_lists), TOKEN_ID)
            packed.append(
                to_binary_array(ids, lengths_to_offsets(list(map(len, id_lists))))
            )
        return pa.concat_arrays(packed)


@lru_cache(maxsize=2)
def _load_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)
