"""Vectorised helpers for text batches: byte buffers, word hashing and row slicing."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class HashedWords(NamedTuple):
    """The 64-bit hash and byte length of each word in a batch, in order, with the word offsets of each text."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and its byte offsets, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def batch_slices(sizes: np.ndarray, max_rows: int, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices within both limits; a row larger than ``max_size`` gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop_by_size = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def text_slices(
    texts: pa.Array, max_rows: int = 1024, max_bytes: int = 256 << 10
) -> Iterator[slice]:
    """Return ``batch_slices`` of texts by byte length. The defaults keep a kernel's arrays in the CPU cache."""
    return batch_slices(pc.binary_length(texts).to_numpy(), max_rows, max_bytes)


def equal_key_slices(keys: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal keys. The array must not be empty."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(keys)])
    )


def hash_words(texts: pa.Array) -> HashedWords:
    """Lowercase ASCII letters, split the texts on ASCII whitespace and hash each word."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    in_word = np.pad((data != 0x20) & ((data < 0x09) | (data > 0x0D)), 1)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    return HashedWords(
        _hash_spans(data, starts, ends), ends - starts, np.searchsorted(starts, offsets)
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span in 8-byte chunks, mixing each chunk with its distance from the end of the span."""
    uint64_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    first_chunk = np.cumsum(chunk_counts) - chunk_counts
    positions = np.repeat(starts - 8 * first_chunk, chunk_counts) + 8 * np.arange(
        chunk_counts.sum()
    )
    remaining = np.repeat(ends, chunk_counts) - positions
    chunks = uint64_windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    prefix_sums = np.cumsum(
        mix64(mix64(chunks) + remaining.astype(np.uint64) * GOLDEN_RATIO)
    )
    return np.diff(prefix_sums[first_chunk + chunk_counts - 1], prepend=np.uint64(0))
