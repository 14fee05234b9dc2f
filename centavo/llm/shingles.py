"""Word shingling, min-max hash signatures for LSH, and exact Jaccard comparison within a candidate block."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from centavo.llm.arrays import Ragged, index_ranges, mix64, is_run_start, rolling_hashes
from centavo.llm.texts import word_hashes

_COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match at ``percent`` Jaccard similarity or more on shingles of ``words`` words.

    Each LSH band holds the minimum and maximum hash under each of ``band_permutations`` permutations. The band count
    is chosen so that a pair at the threshold is missed with probability ``miss_rate``, and more similar pairs far
    less often.
    """

    percent: int = 80
    words: int = 5
    band_permutations: int = 3
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.words < 1:
            raise ValueError(
                "A similarity needs a percentage of 1 to 100 and shingles of at least one word"
            )

    @property
    def bands(self) -> int:
        collision_prob = (self.percent / 100) ** (2 * self.band_permutations)
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text under ``width`` words is one shingle."""
    words = word_hashes(texts)
    # Zero padding stops windows from crossing text boundaries and completes the window of a short text.
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    padded = np.zeros(len(words.values) + (width - 1) * len(words), np.uint64)
    padded[index_ranges(starts, words.sizes)] = words.values
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    return Ragged.of_sizes(
        rolling_hashes(padded, width)[index_ranges(starts, counts)], counts
    ).distinct()


def min_max_signatures(sets: Ragged, n_permutations: int) -> np.ndarray:
    """Return each set's minimum and maximum hash under each permutation, with shape (permutation, 2, set).

    Each value matches between two sets with probability equal to their Jaccard similarity, so a signature needs half
    the hashing of standard MinHash and has slightly lower variance (Ji et al., 2013). Empty sets get zeros.
    """
    nonempty = sets.sizes > 0
    starts = sets.offsets[:-1][nonempty]
    hashes = (sets.values >> 32).astype(np.uint32)
    coefficients = (
        mix64(np.arange(1, n_permutations + 1, dtype=np.uint64))
        .view(np.uint32)
        .reshape(-1, 2)
    )
    signatures = np.zeros((n_permutations, 2, len(sets)), np.uint32)
    permuted = np.empty_like(hashes)
    for (mins, maxes), (multiplier, increment) in zip(signatures, coefficients):
        np.multiply(hashes, multiplier | 1, out=permuted)
        permuted += increment
        mins[nonempty], maxes[nonempty] = np.minimum.reduceat(
            permuted, starts
        ), np.maximum.reduceat(permuted, starts)
    return signatures


def band_keys(sets: Ragged, config: SimilarityConfig) -> Ragged:
    """Return one 64-bit LSH bucket key per signature band for each set. Empty sets get no keys."""
    signatures = min_max_signatures(sets, config.bands * config.band_permutations)
    keys = mix64(np.arange(config.bands, dtype=np.uint64))[:, None]
    for values in signatures.reshape(config.bands, -1, len(sets)).swapaxes(0, 1):
        keys = mix64(keys ^ values)
    nonempty = sets.sizes > 0
    return Ragged.of_sizes(
        keys.T[nonempty].ravel().view(np.int64), nonempty * config.bands
    )


def pairwise_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return the exact intersection size of each pair of sets in a block. Only off-diagonal entries are valid."""
    order = np.argsort(sets.values)
    postings = Ragged(
        sets.owners()[order],
        np.append(np.flatnonzero(is_run_start(sets.values[order])), len(order)),
    )
    postings = postings.take(np.flatnonzero(postings.sizes > 1))
    # Merge shingles with identical posting lists, such as those from one passage, into a single weighted column.
    posting_hashes = postings.sums(
        mix64(np.arange(1, len(sets) + 1, dtype=np.uint64))[postings.values], np.uint64
    )
    _, columns, weights = np.unique(
        posting_hashes, return_index=True, return_counts=True
    )
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, len(columns), _COLUMNS_PER_PRODUCT):
        batch = postings.take(columns[start : start + _COLUMNS_PER_PRODUCT])
        incidence = np.zeros((len(sets), len(batch)))
        incidence[batch.values, batch.owners()] = 1
        intersections += (
            incidence * weights[start : start + _COLUMNS_PER_PRODUCT]
        ) @ incidence.T
    return intersections.astype(np.int64)


def find_component_roots(sets: Ragged, threshold_percent: int) -> np.ndarray:
    """Return the lowest index in each set's connected component, linking a block's sets by exact Jaccard similarity."""
    intersections = pairwise_intersection_sizes(sets)
    sizes = sets.sizes
    edges = (intersections > 0) & (
        100 * intersections
        >= threshold_percent * (sizes[:, None] + sizes - intersections)
    )
    np.fill_diagonal(edges, True)
    roots = np.arange(len(sets))
    while not np.array_equal(
        next_roots := np.where(edges, roots, len(sets)).min(axis=1), roots
    ):
        roots = next_roots[next_roots]
    return roots
