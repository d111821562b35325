"""Shingle sets, MinHash signatures, and filters for pruning candidate pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from paydown.llm.arrays import enumerate_segments, mix64, lengths_to_offsets
from paydown.llm.words import SpanHasher, Words

PARITY_BITS = 1024
SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration and hashing for near-duplicate detection.

    Texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `min_percent` percent. The false negative rate is at most `miss_rate`
    for pairs exactly at that threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_hashes: int = 96
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be 1 to 100 percent"
            )
        if self.min_collisions < 1:
            raise ValueError("Too few hashes for so low a similarity and miss rate")

    @cached_property
    def min_collisions(self) -> int:
        """The match threshold: how many signature coordinates must be equal, given `miss_rate`."""
        n, p = self.n_hashes, self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text with fewer than `shingle_words` words produces a single shingle of all its words.
        """
        words = Words(pc.ascii_lower(texts))
        width = np.minimum(words.counts, self.shingle_words)
        counts = np.where(width > 0, words.counts - width + 1, 0)
        text_idx, position = enumerate_segments(counts)
        starts = words.offsets[text_idx] + position
        shingles = SpanHasher(words.hashes())(starts, starts + width[text_idx])
        for start, end in pairwise(lengths_to_offsets(counts).tolist()):
            ordered = np.sort(shingles[start:end])
            yield np.concatenate(
                [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
            )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum shingle hash under each of `n_hashes` permutations."""
        min_hashes = np.full(self.n_hashes, np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), SHINGLES_PER_STEP):
            permuted = self._factors * shingles[start : start + SHINGLES_PER_STEP]
            min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
        return min_hashes.view(np.int64)

    def max_difference(self, size_sum: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference for near duplicates of this combined size."""
        return size_sum * (100 - self.min_percent) // (100 + self.min_percent)

    @cached_property
    def _factors(self) -> np.ndarray:
        return (mix64(np.arange(self.n_hashes)) | 1)[:, None]


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest that identifies a shingle set."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Return a parity bitmap in which each shingle flips one bit.

    The Hamming distance between bitmaps is at most the size of the sets' symmetric difference.
    """
    flips = np.bincount((shingles % PARITY_BITS).view(np.int64), minlength=PARITY_BITS)
    return np.packbits(flips & 1).view(np.int64)
