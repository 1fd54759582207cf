"""Exact byte-level BPE encoding by dynamic programming over prefixes, and the matching decoder.

Two properties replace the usual merge loop. Dropping the last token of an encoding gives the encoding of the
remaining prefix, and a token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning
that the pair's text encodes to the same two tokens. Every prefix therefore has a unique last token. An Aho-Corasick
automaton lists the tokens that are suffixes of the prefix, and the one compatible with the preceding token is stored.
Running time is linear in the text length.
"""

import json
import math
import struct
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from larder.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    batch_slices,
    text_slices,
)
from larder.llm.segments import TOKEN_ID_DTYPE, SegmentEncoder, TokenizerFile
from larder.llm.tasks import (
    Columns,
    repartition_small_input,
    sanitize_text,
    with_kernel_columns,
)

# The pre-tokenization pattern of byte-level tokenizers, and the bytes that map to themselves in their vocabularies.
SPLIT_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)

_LIBRARY_SPLIT = Split(Regex(SPLIT_PATTERN.pattern), "isolated")

# These three limits bound memory usage per worker.
SEGMENT_CACHE_SIZE = 200_000
PAIR_CACHE_SIZE = 1 << 16
BYTES_PER_BATCH = 1 << 20


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, or an empty array for null or empty text.

    Added tokens found in the text map to their own ids, and no special tokens are prepended or appended. Rows are
    encoded independently, so encoding needs no shuffle. An existing ``ids`` column is replaced.
    """
    tokenizer_file = TokenizerFile.load(docs.sparkSession, tokenizer_path)
    schema = pa.schema({"ids": pa.list_(pa.int32())})
    return with_kernel_columns(
        repartition_small_input(docs),
        sanitize_text(),
        lambda texts: [_unpack_ids(_load_codec(tokenizer_file).encode(texts))],
        schema,
    )


def decode_ids(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids``, or an empty string if ``ids`` is null.

    Null and unknown ids are skipped, and invalid UTF-8 bytes become replacement characters.
    """
    tokenizer_file = TokenizerFile.load(df.sparkSession, tokenizer_path)
    ids = F.coalesce(F.col("ids").cast("array<long>"), F.array())
    return with_kernel_columns(
        df,
        ids,
        lambda id_lists: [_load_codec(tokenizer_file).decode(id_lists)],
        pa.schema({"decoded": pa.string()}),
    )


def round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode ``text`` in one pass, adding ``packed_ids`` (32-bit little-endian) and ``decoded``."""
    tokenizer_file = TokenizerFile.load(docs.sparkSession, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> Columns:
        packed = _load_codec(tokenizer_file).encode(texts)
        return packed, _load_codec(tokenizer_file).decode(_unpack_ids(packed))

    schema = pa.schema({"packed_ids": pa.binary(), "decoded": pa.string()})
    return with_kernel_columns(
        repartition_small_input(docs), sanitize_text(), encode_and_decode, schema
    )


class Codec:
    """BPE encoder and decoder for one tokenizer. Internal token strings hold one byte per character (Latin-1)."""

    def __init__(self, config: dict):
        vocab = config["model"]["vocab"]
        unprintable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
        symbol_to_byte = dict(enumerate(unprintable, start=256))
        token_texts = {
            token_id: symbols.translate(symbol_to_byte)
            for symbols, token_id in vocab.items()
        }

        # Map each token to the (rank, left id, right id) of the merge that produces it.
        self._origins = {
            token_id: (-1, token_id, token_id)
            for token_id, text in token_texts.items()
            if len(text) == 1
        }
        self._ranks: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            if all(
                token_id in self._origins for token_id in pair
            ) and self._is_compatible(*pair):
                self._origins[vocab[left + right]] = (rank, *pair)
            self._ranks[pair] = rank
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._is_compatible)

        self._lengths = {
            token_id: len(token_texts[token_id]) for token_id in self._origins
        }
        self._suffixes = ahocorasick.Automaton()
        for token_id, length in self._lengths.items():
            self._suffixes.add_word(token_texts[token_id], (token_id, length))
        self._suffixes.make_automaton()

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_token_pattern = "|".join(
            map(regex.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = regex.compile(f"({added_token_pattern or '(?!)'})")
        self._segments = SegmentEncoder(
            partial(map, self._packed_ids), list(self._added), SEGMENT_CACHE_SIZE
        )

        token_bytes = {
            token_id: text.encode("latin-1") for token_id, text in token_texts.items()
        }
        token_bytes |= {
            token_id: text.encode() for text, token_id in self._added.items()
        }
        self._contents = pa.array(
            [
                token_bytes.get(token_id, b"")
                for token_id in range(max(token_bytes) + 2)
            ],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        chunks = [
            self._segments.encode(texts[rows])
            for rows in text_slices(texts, len(texts), BYTES_PER_BATCH)
        ]
        return pa.chunked_array(chunks, pa.large_binary()).combine_chunks()

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to text."""
        slices = batch_slices(
            pc.list_value_length(id_lists).to_numpy(),
            len(id_lists),
            BYTES_PER_BATCH // TOKEN_ID_DTYPE.itemsize,
        )
        return [text for rows in slices for text in self._texts(id_lists[rows])]

    def _texts(self, id_lists: pa.Array) -> list[str]:
        unknown_id = len(self._contents) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, offsets = to_byte_buffer(
            self._contents.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        list_offsets = np.pad(
            np.cumsum(pc.list_value_length(id_lists).to_numpy()), (1, 0)
        )
        return [
            text.decode(errors="replace")
            for text in from_byte_buffer(data, offsets[list_offsets]).to_pylist()
        ]

    def _packed_ids(self, segment: str) -> bytes:
        ids: list[int] = []
        for part in self._around_added.split(segment):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word in _pre_tokenize(part):
                    ids += self._word_ids(word.encode().decode("latin-1"))
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word_ids(self, word: str) -> list[int]:
        """Encode a word by recording the last token of each prefix, then backtracking from the end."""
        last_tokens: list[int] = []
        is_compatible = self._compatible
        for end, (token_id, length) in self._suffixes.iter(word):
            if end == len(last_tokens) and (
                length > end or is_compatible(last_tokens[end - length], token_id)
            ):
                last_tokens.append(token_id)
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last_tokens[end])
            end -= self._lengths[last_tokens[end]]
        return ids[::-1]

    def _is_compatible(self, left: int, right: int) -> bool:
        """Undo the merges at the token boundary, latest first, and check that no merge across it takes priority.

        Equal-rank merges apply left to right, so a cross-boundary merge wins a tie only against the right token.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False


def _pre_tokenize(text: str) -> list[str]:
    """Split text into matches of ``SPLIT_PATTERN``; most segments are a single match.

    Unicode versions disagree on whether recently added characters are letters. Python treats those as unprintable,
    so text containing them falls back to the tokenizers library, which is several times slower.
    """
    if text.removeprefix(" ").isalpha():
        return [text]
    if text.isascii() or text.isprintable():
        return SPLIT_PATTERN.findall(text)
    return [word for word, _ in _LIBRARY_SPLIT.pre_tokenize_str(text)]


@lru_cache(maxsize=1)
def _load_codec(tokenizer_file: TokenizerFile) -> Codec:
    return Codec(json.loads(tokenizer_file.text.value))


def _unpack_ids(packed: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(packed)
    return pa.LargeListArray.from_arrays(
        offsets // TOKEN_ID_DTYPE.itemsize, data.view("<i4")
    )
