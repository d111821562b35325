"""Byte-level BPE encoding and decoding that splits text at guaranteed token boundaries.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so the text can
be split between them without changing its token ids. Combined with the pre-tokenizer's splits,
this yields short fragments even for text without spaces. Each distinct fragment is encoded
independently, and the ids are concatenated.
"""

import json
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from paydown.llm.arrays import (
    to_binary_array,
    enumerate_segments,
    get_byte_buffers,
    lengths_to_offsets,
    run_offsets,
)
from paydown.llm.tables import sanitized_text
from paydown.llm.tasks import Columns, make_text_udf
from paydown.llm.token_memo import TOKEN_ID, TokenCache

# Bytes that map to themselves in vocabulary files; the rest map to code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

UNSEEN, LETTER, NUMBER, SYMBOL, SPACE = range(5)


def encode(docs: DataFrame, vocabulary_file: str | Path) -> DataFrame:
    """Add ``token_ids`` (packed little-endian unsigned 32-bit integers) and ``n_tokens``.

    The ids match the tokenizers library. Special tokens are not added, but any that appear in the
    text are mapped to their ids. Each row's full ``text`` is encoded independently, so duplicate
    rows are preserved and empty input gives empty output. Null and empty texts have no ids. Other
    columns pass through, except that existing ``token_ids`` and ``n_tokens`` are overwritten. The
    vocabulary file only needs to exist on the driver.
    """
    definition = _broadcast_definition(docs, vocabulary_file)

    def encode_texts(texts: pa.Array) -> Columns:
        return [_load_vocabulary(definition.value).encode(texts)]

    encoded = make_text_udf(docs.sparkSession, encode_texts, "ids binary")(
        sanitized_text()
    )
    return docs.withColumn("token_ids", encoded["ids"]).withColumn(
        "n_tokens", _token_count()
    )


def decode(df: DataFrame, vocabulary_file: str | Path) -> DataFrame:
    """Decode ``token_ids`` into ``text``, including special tokens. Other columns pass through.

    Null decodes to an empty string. As in the tokenizers library, unknown ids are skipped and
    invalid UTF-8 is replaced with U+FFFD.
    """
    definition = _broadcast_definition(df, vocabulary_file)

    def decode_ids(packed_ids: pa.Array) -> Columns:
        return [_load_vocabulary(definition.value).decode(packed_ids)]

    decoded = make_text_udf(df.sparkSession, decode_ids, "text string")("token_ids")
    return df.withColumn("text", decoded["text"])


def round_trip(docs: DataFrame, vocabulary_file: str | Path) -> DataFrame:
    """Run `encode` and `decode` in one UDF, so each task uses one Python worker instead of two."""
    definition = _broadcast_definition(docs, vocabulary_file)
    result_col = F.col("token_ids")

    def encode_and_decode(texts: pa.Array) -> Columns:
        vocabulary = _load_vocabulary(definition.value)
        packed_ids = vocabulary.encode(texts)
        return packed_ids, vocabulary.decode(packed_ids)

    round_trip_udf = make_text_udf(
        docs.sparkSession, encode_and_decode, "ids binary, text string"
    )
    return (
        docs.withColumn("token_ids", round_trip_udf(sanitized_text()))
        .withColumns({"token_ids": result_col["ids"], "text": result_col["text"]})
        .withColumn("n_tokens", _token_count())
    )


class Vocabulary:
    """Lookup tables of a byte-level BPE tokenizer, for encoding and decoding batches of texts."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        byte_map = {byte: byte for byte in PRINTABLE_BYTES} | dict(
            enumerate(unprintable, 0x100)
        )
        tokens = {
            idx: token.translate(byte_map).encode("latin-1")
            for token, idx in vocab.items()
        }
        self._byte_ids = np.array(
            [vocab[chr(code)] for code in sorted(byte_map, key=byte_map.get)]
        )
        self.joinable = np.zeros((256, 256), bool)
        for pair in {pair for token in tokens.values() for pair in pairwise(token)}:
            self.joinable[pair] = True

        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        tokens |= {idx: token for token, idx in self._added.items()}
        token_bytes = [tokens.get(idx, b"") for idx in range(max(tokens) + 2)]
        self._spellings = pa.array(token_bytes, pa.large_binary())

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        pairs = np.array(
            [*(vocab[left] << 32 | vocab[right] for left, right in merges), 2**63 - 1]
        )
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        self._kinds = np.full(0x110000, UNSEEN, np.uint8)
        self._memo = TokenCache(self._encode_fragments)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        data, offsets = get_byte_buffers(texts)
        split_offsets = self.cuts(data, offsets)
        ids, id_offsets = self._memo.concatenated(to_binary_array(data, split_offsets))
        return to_binary_array(ids, id_offsets[np.searchsorted(split_offsets, offsets)])

    def decode(self, packed_ids: pa.Array) -> list[str]:
        """Decode each sequence of packed token ids into text."""
        data, offsets = get_byte_buffers(packed_ids)
        ids = np.minimum(data.view(TOKEN_ID), len(self._spellings) - 1)
        data, byte_offsets = get_byte_buffers(self._spellings.take(ids))
        texts = to_binary_array(data, byte_offsets[offsets // TOKEN_ID.itemsize])
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte positions that no token can span in the texts at `offsets` in `data`."""
        raw = data.tobytes()
        added_spans = [
            match.span()
            for start, end in pairwise(offsets.tolist())
            for match in self._added_pattern.finditer(raw, start, end)
        ]
        bounds = np.append(offsets, np.array(added_spans, np.int64))
        char_pos = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        code_points = np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")

        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = ~self.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split[
            char_pos[self._word_starts(code_points, np.searchsorted(char_pos, bounds))]
        ] = True
        for start, end in added_spans:
            is_split[start + 1 : end] = False
        return np.flatnonzero(is_split)

    def _word_starts(self, code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where the pre-tokenizer splits, including the end.

        It splits where the character class changes and before the last character of a whitespace
        run. A plain space stays attached to the text that follows it.
        """
        classes = self._kinds_of(code_points)
        is_boundary = np.zeros(len(code_points) + 3, bool)
        is_boundary[bounds] = True
        is_start = is_boundary[:-2].copy()
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        is_start[:-2] |= (
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_boundary[1:-3]
        )

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True
        return is_start

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify characters by the library's Unicode tables, which may differ from Python's."""
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in np.unique(
            code_points[self._kinds.take(code_points) == UNSEEN]
        ).tolist():
            samples = {LETTER: "a", NUMBER: "1", SYMBOL: "!"}.items()
            matches = (
                kind for kind, sample in samples if len(split(sample + chr(code))) == 1
            )
            self._kinds[code] = next(matches, SPACE)
        return self._kinds.take(code_points)

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        """Apply BPE merges to all fragments at once, lowest rank first within each fragment."""
        data, offsets = get_byte_buffers(fragments)
        ids, (fragment_idx, _) = self._byte_ids[data], enumerate_segments(
            np.diff(offsets)
        )
        no_merge, finished = len(self._merged), []
        while len(ids):
            pairs = ids << 32 | np.roll(ids, -1)
            runs = run_offsets(fragment_idx)
            pair_idx = np.searchsorted(self._pairs, pairs)
            rank = np.where(
                self._pairs[pair_idx] == pairs, self._ranks[pair_idx], no_merge
            )
            rank[runs[1:] - 1] = no_merge
            min_rank = np.repeat(np.minimum.reduceat(rank, runs[:-1]), np.diff(runs))
            is_active = min_rank != no_merge
            finished.append(np.stack([fragment_idx[~is_active], ids[~is_active]]))

            pos = np.flatnonzero(is_active & (rank == min_rank))
            # When identical pairs overlap, as in "aaa", merge every other one from the left.
            pos = pos[
                enumerate_segments(np.diff(run_offsets(pos - np.arange(len(pos)))))[1]
                % 2
                == 0
            ]
            ids[pos], is_active[pos + 1] = self._merged[rank[pos]], False
            ids = ids[is_active]
            fragment_idx = fragment_idx[is_active]

        fragment_idx, ids = np.hstack(finished)
        ids = ids[np.argsort(fragment_idx, kind="stable")].astype(TOKEN_ID)
        added_ids = np.array(list(self._added.values()), TOKEN_ID)
        packed_added = to_binary_array(added_ids, np.arange(len(added_ids) + 1))
        added_index = pc.index_in(
            fragments, pa.array(list(self._added), pa.large_binary())
        )
        return pc.coalesce(
            packed_added.take(added_index),
            to_binary_array(ids, lengths_to_offsets(np.bincount(fragment_idx))),
        )


@lru_cache(maxsize=2)
def _load_vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def _token_count() -> Column:
    return (F.length("token_ids") / TOKEN_ID.itemsize).cast("long")


def _broadcast_definition(df: DataFrame, vocabulary_file: str | Path) -> Broadcast:
    definition = Path(vocabulary_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (pre_tokenizer.get("type"), model["type"]) != ("ByteLevel", "BPE")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(f"{vocabulary_file} is no plain byte-level BPE tokenizer")
    return df.sparkSession.sparkContext.broadcast(definition)
