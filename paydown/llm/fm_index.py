"""FM-index over one shard of passages, with vectorized search for batches of query passages.

Based on Ferragina and Manzini (2000), with the matching statistics of Ohlebusch, Gog and
Kügel (2010) and the level-wise wavelet tree of Claude and Navarro (2012).
"""

import numpy as np

from paydown.llm.arrays import lengths_to_offsets, run_offsets


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, supporting rank queries."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels = []
        for shift in reversed(range(int(n_symbols - 1).bit_length())):
            bits = (symbols >> shift & 1).astype(bool)
            padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
            blocks = np.packbits(padded, bitorder="little").view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(blocks))
            self._levels.append(
                (shift, blocks, ones_before, len(bits) - ones_before[-1])
            )
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        self._leaf_starts = self._descend(
            np.arange(n_symbols), np.zeros(n_symbols, np.int64)
        )

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position in `ends`."""
        return self._descend(symbols, ends) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, pos: np.ndarray) -> np.ndarray:
        for shift, blocks, ones_before, n_zeros in self._levels:
            block = pos >> 6
            low_mask = (1 << (pos & 63).view(np.uint64)) - 1
            ones = ones_before.take(block) + np.bitwise_count(
                blocks.take(block) & low_mask
            )
            pos = np.where(symbols >> shift & 1, n_zeros + ones, pos - ones)
        return pos


class FMIndex:
    """An index over passages of positive integer symbols, each tagged with its document id.

    Neither the text nor its suffix array is stored. The index holds the Burrows-Wheeler transform
    in a wavelet tree, the longest common prefix (LCP) array for shortening matches that cannot be
    extended, and a range-minimum table over `owners` for finding the earliest matching document.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray):
        # Give each passage a unique terminator so that matches cannot cross passage boundaries.
        text = np.insert(symbols, offsets[1:], -np.arange(len(owners)))
        suffixes, self._shared = _build_suffix_array(text)
        bwt = np.maximum(text[suffixes - 1], 0).astype(np.int32)
        self._smaller = lengths_to_offsets(np.bincount(bwt))
        self._tree = WaveletTree(bwt, len(self._smaller) - 1)
        self._size = len(text)
        self._wider_from = _previous_smaller(self._shared)
        self._wider_to = self._size - _previous_smaller(self._shared[::-1])[::-1]
        self._owners, owner_idx = np.unique(owners, return_inverse=True)
        self._minima = _build_min_sparse_table(
            np.repeat(owner_idx, np.diff(offsets) + 1)[suffixes]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, query_doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and source document of the longest match starting at each position.

        Only documents with a smaller id than the passage's entry in `query_doc_ids` are considered,
        and the earliest one containing the match is reported. All symbols must be in the index's
        alphabet.
        """
        lengths, sources = np.zeros((2, len(symbols)), np.int64)
        pos = offsets[1:] - 1
        match_len = np.zeros(len(query_doc_ids), np.int64)
        ranges = np.tile([[0], [self._size]], len(query_doc_ids))
        active = np.arange(len(query_doc_ids))
        while len(active := active[pos[active] >= offsets[active]]):
            symbol = symbols[pos[active]]
            narrowed = self._smaller[symbol] + self._tree.rank(
                symbol, ranges.take(active, axis=1)
            )
            can_extend = narrowed[0] < narrowed[1]
            earliest = query_doc_ids[active]
            earliest[can_extend] = self._earliest_owner(*narrowed[:, can_extend])
            can_extend &= earliest < query_doc_ids[active]

            hits = active[can_extend]
            misses = active[~can_extend]
            ranges[:, hits] = narrowed[:, can_extend]
            match_len[hits] += 1
            lengths[pos[hits]], sources[pos[hits]] = (
                match_len[hits],
                earliest[can_extend],
            )
            pos[hits] -= 1
            pos[misses[match_len[misses] == 0]] -= 1
            misses = misses[match_len[misses] > 0]
            ranges[:, misses], match_len[misses] = self._enclosing(*ranges[:, misses])
        return lengths, sources

    def _earliest_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp(high - low)[1] - 1
        range_minima = (
            self._minima[level, low],
            self._minima[level, high - (1 << level)],
        )
        return self._owners[np.minimum(*range_minima)]

    def _enclosing(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LCP interval and length of a match's longest prefix that occurs more often."""
        bound = np.where(self._shared[low] >= self._shared[high], low, high)
        return (
            np.stack([self._wider_from[bound], self._wider_to[bound]]),
            self._shared[bound],
        )


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and return it with its LCP array."""
    size = len(text)
    suffixes = np.arange(size)
    tied = np.arange(size)
    keys = text
    rank, ranks = np.zeros(size, np.int64), []
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied][order]
        runs = run_offsets(keys[order])
        rank = rank.copy()
        rank[suffixes[tied]] = np.repeat(tied[runs[:-1]], np.diff(runs))
        tied = tied[np.repeat(np.diff(runs) > 1, np.diff(runs))]
        keys = rank[suffixes[tied]] * size + rank[suffixes[tied] + 2 ** len(ranks)]
        ranks.append(rank)

    lcp = np.zeros(size + 1, np.int64)
    idx = np.flatnonzero(np.diff(text[suffixes]) == 0) + 1
    previous = suffixes[idx - 1]
    current = suffixes[idx]
    prefix_len = np.zeros(len(idx), np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        prefix_len += (
            rank[previous + prefix_len] == rank[current + prefix_len]
        ) * 2**level
    lcp[idx] = prefix_len
    return suffixes, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each previous smaller value, or 0 for zeros. ``values[0]`` must be 0."""
    previous = np.zeros(len(values), np.int64)
    pending = np.flatnonzero(values)
    previous[pending] = pending - 1
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous


def _build_min_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table whose row ``k`` holds the minimum of each full ``2**k``-value window."""
    minima = np.zeros(
        (len(values).bit_length(), len(values)), np.min_scalar_type(values.max())
    )
    minima[0] = values
    for level in range(1, len(minima)):
        half = 2 ** (level - 1)
        minima[level, :-half] = np.minimum(
            minima[level - 1, :-half], minima[level - 1, half:]
        )
    return minima
