"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A code splits the coordinates into blocks, each with a small codebook of random unit codewords. One
codeword from each codebook forms a filter direction, so a few hundred codewords represent millions
of caps. A vector's dot product with a direction is the sum of its dot products with the codewords,
so the caps that contain it can be enumerated without scanning the rest.
"""

import math
from functools import lru_cache

import numpy as np

from paydown.llm.arrays import mix64

MAX_CODEBOOK_SIZE = 256
MIN_BLOCK_WIDTH = 16
CAPS_PER_CODE = 2
TRIAL_PAIRS = 2_000
SKETCH_BITS = 256


class CapFilters:
    """Independent product codes of `n_caps` caps each, calibrated to a target `recall`.

    Recall is the probability that two similar vectors share a cap. The cap height and number of
    codes are estimated by simulating random pairs at exactly `min_cosine`. The codes are randomly
    oriented, so the estimate holds for any data.
    """

    def __init__(self, n_dims: int, n_caps: int, min_cosine: float, recall: float):
        self._random = np.random.default_rng(n_dims)
        self._n_dims = n_dims
        n_blocks = max(math.ceil(math.log(n_caps, MAX_CODEBOOK_SIZE)), 2)
        width = max(math.ceil(n_dims / n_blocks), MIN_BLOCK_WIDTH)
        self._book_shape = n_blocks, math.ceil(n_caps ** (1 / n_blocks)), width
        self._rotation = np.linalg.qr(
            self._random.normal(size=(n_blocks * width, n_dims))
        )[0].T
        self._planes = self._random.normal(size=(n_dims, SKETCH_BITS))
        self.codes = [self._new_code()]

        left, orthogonal = _l2_normalize(
            self._random.normal(size=(2, TRIAL_PAIRS, n_blocks * width))
        )
        orthogonal = _l2_normalize(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = min_cosine * left + math.sqrt(1 - min_cosine**2) * orthogonal
        left, right = (self._products(side, self.codes[0]) for side in (left, right))
        self.height = _find_cap_height(left, CAPS_PER_CODE)
        left_caps, right_caps = (
            set(zip(*list_decode(side, self.height), strict=True))
            for side in (left, right)
        )
        n_colliding_pairs = len({pair for pair, _ in left_caps & right_caps})
        n_codes = math.log(1 - recall) / math.log(
            1 - max(n_colliding_pairs, 1) / (TRIAL_PAIRS + 1)
        )
        self.codes += [self._new_code() for _ in range(math.ceil(n_codes) - 1)]

    def caps(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and 64-bit cap id for every cap that contains each unit vector."""
        rotated = vectors @ self._rotation
        rows = []
        cap_ids = []
        for code_idx, code in enumerate(self.codes):
            row, direction = list_decode(self._products(rotated, code), self.height)
            rows.append(row)
            cap_ids.append(mix64(mix64(direction) + (self._n_dims << 32 | code_idx)))
        return np.concatenate(rows), np.concatenate(cap_ids).view(np.int64)

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return SimHash sketches from `SKETCH_BITS` random hyperplanes, packed into bytes."""
        return np.packbits(vectors @ self._planes > 0, axis=1)

    def _new_code(self) -> tuple[np.ndarray, np.ndarray]:
        n_blocks, _, width = self._book_shape
        blocks = self._random.permutation(n_blocks * width).reshape(n_blocks, width)
        return blocks, _l2_normalize(
            self._random.normal(size=self._book_shape)
        ) / math.sqrt(n_blocks)

    @staticmethod
    def _products(
        rotated: np.ndarray, code: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        return np.stack(
            [
                rotated[:, block] @ codebook.T
                for block, codebook in zip(*code, strict=True)
            ]
        )


@lru_cache(maxsize=8)
def cap_filters(
    n_dims: int, n_caps: int, min_cosine: float, recall: float
) -> CapFilters:
    """Return cached filters for these settings. Seeding makes them identical across tasks."""
    return CapFilters(n_dims, n_caps, min_cosine, recall)


def list_decode(
    dot_products: np.ndarray, height: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (vector, direction) pairs whose summed `dot_products` reach `height`.

    `dot_products` is indexed by block, vector and codeword. A partial candidate is pruned once the
    best codewords of the remaining blocks cannot bring it to `height`. A vector outside all caps
    falls back to its nearest direction, so that it collides with close neighbours in every code.
    """
    _, n_vectors, n_codewords = dot_products.shape
    block_max = dot_products.max(axis=2)
    slack = np.maximum(block_max.sum(axis=0) - height, 0)
    row = np.arange(n_vectors)
    direction = np.zeros(n_vectors, np.int64)
    for losses in block_max[:, :, None] - dot_products:
        candidate, codeword = np.nonzero(losses[row] <= slack[:, None])
        row = row[candidate]
        direction = direction[candidate] * n_codewords + codeword
        slack = slack[candidate] - losses[row, codeword]
    return row, direction


def max_sketch_distance(min_cosine: float) -> int:
    """Return the Hamming distance limit: 4.5 standard deviations above the mean at `min_cosine`."""
    flip_prob = math.acos(min_cosine) / math.pi
    return math.ceil(
        SKETCH_BITS * flip_prob
        + 4.5 * math.sqrt(SKETCH_BITS * flip_prob * (1 - flip_prob))
    )


def _find_cap_height(dot_products: np.ndarray, mean_caps: float) -> float:
    height = dot_products.max(axis=2).sum(axis=0).max()
    while len(list_decode(dot_products, height)[0]) < mean_caps * dot_products.shape[1]:
        height *= 0.97
    return height


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
