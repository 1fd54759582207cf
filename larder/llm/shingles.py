"""Word shingle sets, stored as sorted 64-bit hashes, and exact Jaccard comparison."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from larder.llm.arrays import GOLDEN_RATIO, mix64, text_slices, hash_words

# The set-by-shingle membership matrix is built in chunks of at most this many cells.
MAX_CHUNK_CELLS = 1 << 22


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``shingle_size`` words.

    A shorter text produces a single shingle, and a text with no words produces an empty set.
    """
    for rows in text_slices(texts):
        words = hash_words(texts[rows])
        shingle_hashes = _window_hashes(words.hashes, shingle_size)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < shingle_size:
                yield _window_hashes(words.hashes[start:end], max(end - start, 1))
            else:
                sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]


def hash_shingle_set(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a shingle set."""
    return xxhash.xxh3_128_digest(shingles)


def find_similar_pairs(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs of sets whose Jaccard similarity is at least ``threshold``."""
    sizes = np.array([len(shingles) for shingles in sets])
    min_scaled_overlap = np.add.outer(sizes, sizes) * threshold.numerator
    is_similar = (
        _intersection_sizes(sets, sizes) * (threshold.numerator + threshold.denominator)
        >= min_scaled_overlap
    )
    return np.nonzero(np.triu(is_similar & (min_scaled_overlap > 0), 1))


def _window_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes = hashes * GOLDEN_RATIO + word_hashes[offset : offset + len(hashes)]
    return mix64(hashes)


def _intersection_sizes(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the membership matrix by its transpose.

    Only shingles that occur in more than one set are included.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = np.diff(shingles[order]) != 0
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    column_indices = np.cumsum(is_boundary[:-1][is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    chunk_width = max(1, MAX_CHUNK_CELLS // len(sets))
    column_count = column_indices.max(initial=-1) + 1
    for start in range(0, column_count, chunk_width):
        chunk = slice(*np.searchsorted(column_indices, [start, start + chunk_width]))
        membership = np.zeros(
            (len(sets), min(chunk_width, column_count - start)), np.float32
        )
        membership[set_indices[chunk], column_indices[chunk] - start] = 1
        intersections += (membership @ membership.T).astype(np.int32)
    return intersections
