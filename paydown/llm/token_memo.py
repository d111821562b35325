"""Cache the token ids of text fragments that can be encoded independently."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paydown.llm.arrays import hash_byte_ranges, get_byte_buffers

# Token ids are serialized as one binary value per text, the format that training loaders read.
TOKEN_ID = np.dtype("<u4")

MEMO_FRAGMENTS = 2**21
SLOTS_PER_FRAGMENT = 3
BYTES_PER_VALUE = 16


class TokenCache:
    """Fixed-size cache of token ids by fragment, kept for the lifetime of a Python worker.

    A lookup finds a candidate entry by hash and verifies it by comparing bytes. Frequent fragments
    tend to be inserted first, so a full cache evicts its newer half.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._fragments = _ByteStringPool()
        self._ids = _ByteStringPool()
        self._n_entries = 1
        self._entries = np.zeros(MEMO_FRAGMENTS * SLOTS_PER_FRAGMENT, np.int32)

    def concatenated(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all fragments, and each fragment's offset."""
        dict_encoded = fragments.cast(pa.large_binary()).dictionary_encode()
        data, offsets = get_byte_buffers(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize

    def _ids_of(self, unique_fragments: pa.Array) -> pa.Array:
        data, offsets = get_byte_buffers(unique_fragments)
        slots = hash_byte_ranges(data, offsets[:-1], offsets[1:]) % len(self._entries)
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._fragments.take(entries), unique_fragments)
        ids = self._ids.take(entries)
        if not is_miss.true_count:
            return ids
        new_ids = self._encode(misses := unique_fragments.filter(is_miss))
        self._remember(slots[np.asarray(is_miss)], misses, new_ids)
        return pc.replace_with_mask(ids, is_miss, new_ids)

    def _remember(self, slots: np.ndarray, fragments: pa.Array, ids: pa.Array) -> None:
        first = self._n_entries
        if self._fragments.put(first, fragments) and self._ids.put(first, ids):
            self._n_entries += len(slots)
            self._entries[slots] = np.arange(first, self._n_entries)
        else:
            self._n_entries = max(first // 2, 1)
            self._entries[self._entries >= self._n_entries] = 0


class _ByteStringPool:
    """Indexed byte strings stored in a single buffer. Index 0 is the empty string."""

    def __init__(self):
        self._data = np.zeros(MEMO_FRAGMENTS * BYTES_PER_VALUE, np.uint8)
        self._offsets = np.zeros(MEMO_FRAGMENTS + 1, np.int64)
        self._n_values = 1

    def put(self, first: int, values: pa.Array) -> bool:
        """Replace all entries from index `first` onward. Return False if `values` do not fit."""
        data, offsets = get_byte_buffers(values)
        start = self._offsets[first]
        end = first + len(values)
        if end >= len(self._offsets) or start + len(data) > len(self._data):
            return False
        self._data[start : start + len(data)] = data
        self._offsets[first : end + 1], self._n_values = start + offsets, end
        return True

    def take(self, numbers: np.ndarray) -> pa.Array:
        """Return a copy of the values at the given indices."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), self._n_values, buffers).take(
            numbers
        )


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)
