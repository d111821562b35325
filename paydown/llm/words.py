"""Whitespace tokenization and word span hashing for a chunk of texts.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.
"""

import numpy as np
import pyarrow as pa

from paydown.llm.arrays import hash_byte_ranges, get_byte_buffers, mix64


class Words:
    """Word boundaries: word ``i`` is ``data[starts[i]:ends[i]]``; `offsets` groups them by text."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = get_byte_buffers(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_byte_ranges(self.data, self.starts, self.ends)


class SpanHasher:
    """Constant-time polynomial hash of any word span. Different seeds give independent hashes."""

    def __init__(self, word_hashes: np.ndarray, seed: int = 0):
        # Bases congruent to 5 modulo 8 have the maximum period modulo 2**64.
        base = int(mix64(np.array([seed]))[0]) & ~7 | 5
        n_words = len(word_hashes)
        powers = np.cumprod(np.full(n_words, base, np.uint64))
        self._sums = np.cumulative_sum(word_hashes * powers, include_initial=True)
        self._undo = np.cumprod(np.full(n_words + 1, pow(base, -1, 2**64), np.uint64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._undo[starts])
