"""Batch tokenization that encodes each distinct segment (roughly a word) only once.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across its splits. Splitting at
boundaries that the regex guarantees therefore preserves the token ids, and yields highly repetitive segments.
"""

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from larder.llm.arrays import to_byte_buffer, from_byte_buffer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_FILE_BYTES = 64 << 20

# Packed token ids are contiguous little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

MAX_CACHED_SEGMENT_BYTES = 32

# The UTF-8 encoding of every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class TokenizerFile:
    """A broadcast tokenizer JSON file. Identical files compare equal, so workers can use it as a cache key."""

    sha256: str
    id_count: int
    text: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "TokenizerFile":
        """Read a plain byte-level BPE tokenizer, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

        Only the submitting machine needs the file. Any other kind of tokenizer is refused.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)
        )
        if file.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{file} is larger than {MAX_FILE_BYTES} bytes.")
        text = file.read_text(encoding="utf-8")
        config = json.loads(text)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer.")
        ids = [
            *config["model"]["vocab"].values(),
            *(token["id"] for token in config["added_tokens"]),
        ]
        return cls(
            hashlib.sha256(text.encode()).hexdigest(),
            max(ids) + 1,
            spark.sparkContext.broadcast(text),
        )


class SegmentEncoder:
    """Encodes texts as packed token ids, calling ``encode_segments`` only for cache misses.

    The cache holds about ``capacity`` segments, at roughly 150 bytes each.
    """

    def __init__(
        self,
        encode_segments: Callable[[list[str]], Iterable[bytes]],
        added_tokens: Sequence[str],
        capacity: int,
    ):
        self._capacity = capacity
        self._encode_segments = encode_segments
        self._added_tokens = [
            re.compile(re.escape(token.encode())) for token in added_tokens
        ]
        self._remembered: dict[bytes, bytes] = {}
        self._cuts_of_pair = _build_byte_pair_split_table()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, offsets = to_byte_buffer(texts)
        split_offsets = self._cuts(data, offsets)
        segments = from_byte_buffer(data, split_offsets).dictionary_encode()
        packed = pa.array(
            self._packed_ids(segments.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids, id_offsets = to_byte_buffer(packed.take(segments.indices))
        return from_byte_buffer(
            ids, id_offsets[np.searchsorted(split_offsets, offsets)]
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        split_flags = self._cuts_of_pair.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = split_flags & 1
        is_split[1:-1] |= split_flags > 1
        # Ignore splits derived from byte pairs that span two adjacent texts.
        is_split[offsets[offsets > 0] - 1] = False
        for token_pattern in self._added_tokens:
            for match in token_pattern.finditer(data.data):
                is_split[max(0, match.start() - 1) : match.end()] = False
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _packed_ids(self, segments: Sequence[bytes]) -> list[bytes]:
        if len(self._remembered) > self._capacity:
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(len(self._remembered) - self._capacity * 2 // 3):
                self._remembered.popitem()
        packed = list(map(self._remembered.get, segments))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for index, ids in zip(
            cache_misses,
            self._encode_segments([segments[i].decode() for i in cache_misses]),
        ):
            packed[index] = ids
            if len(segments[index]) <= MAX_CACHED_SEGMENT_BYTES:
                self._remembered[segments[index]] = ids
        return packed


def _build_byte_pair_split_table() -> np.ndarray:
    """Build a lookup table of bit flags per byte pair: 1 for a guaranteed split before it, 2 for one within it."""

    def byte_mask(pattern: bytes) -> np.ndarray:
        return np.array(
            [bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)]
        )

    space = byte_mask(rb"\s")
    non_space_start = byte_mask(rb"[^\s%b]" % _UNICODE_SPACE_LEAD_BYTES)
    last_space = np.outer(space, non_space_start)
    line_start = np.outer(space & ~byte_mask(b" "), non_space_start)
    word_end = np.outer(byte_mask(b"[A-Za-z0-9]"), byte_mask(rb"[^A-Za-z0-9\x80-\xff]"))
    return (last_space + 2 * (line_start | word_end)).astype(np.uint8).ravel()


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ["single_word", "lstrip", "rstrip"]
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
