"""On-disk token id storage, with each document compressed independently using a shared Zstandard dictionary.

Directory layout:

``shards/*.bin``
    Range-partitioned by ascending ``doc_id``. Each shard starts with ``LRDTOK01`` and the dictionary's SHA-256,
    followed by one checksummed frame per document. Ids are little-endian, 2 bytes wide or 4 if the vocabulary needs it.
``index``
    Parquet, one row per document: its shard, its frame's offset and length, and its token offset within the shard.
``shard_starts``
    Parquet, one row per shard: the total token count of all preceding shards.
``manifest``
    Parquet, one row: the dictionary, its hash, the id width and the tokenizer's hash. It is written last.

Each task attempt writes a uniquely named shard, and only the attempt that Spark commits is recorded in the index,
so executor loss and speculative execution can leave orphaned files but cannot corrupt the store.
"""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    equal_key_slices,
    batch_slices,
)
from larder.llm.segments import TOKEN_ID_DTYPE, SegmentEncoder, TokenizerFile
from larder.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_batches,
    sanitize_text,
    with_kernel_columns,
)
from larder.operators.numbering import with_cumulative_offsets
from larder.operators.skew import join_lookup
from larder.sources.folders import Folder

MAGIC = b"LRDTOK01"
COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 64 << 10

# The dictionary is trained on this many chunks sampled from the whole corpus, at most 8 MB in total. It affects
# only the compressed size, never the token ids.
SAMPLE_PIECES = 1000
PIECE_CHARS = 2000

SEGMENTS_PER_CALL = 2000
SEGMENT_CACHE_SIZE = 600_000

_TaskFolder = tuple[fs.FileSystem, str]

_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "ids_before": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "packed_ids": pa.binary()}
)


class Manifest(NamedTuple):
    dictionary: bytes
    dictionary_sha256: str
    id_bytes: int
    tokenizer_sha256: str

    @property
    def shard_header(self) -> bytes:
        return MAGIC + hashlib.sha256(self.dictionary).digest()


class TokenStore:
    """A token store in a directory that must be accessible to both Spark and PyArrow on every node."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = Folder(spark, path).uri()
        self._shards = Folder(spark, f"{self.path}/shards")

    def write(
        self,
        docs: DataFrame,
        end_id: int,
        tokenizer_path: str | None = None,
        sample_size: int = SAMPLE_PIECES,
    ) -> None:
        """Encode each full ``text`` with the tokenizers library, append ``end_id`` and write the store.

        The directory must be empty. Null or empty text encodes to just ``end_id``. Each row is one document: a null
        ``doc_id`` sorts first, and ties are broken by text. Other columns are ignored. Empty input produces a valid,
        empty store.
        """
        if Folder(self.spark, self.path).children():
            raise FileExistsError(f"{self.path} is not empty.")
        tokenizer_file = TokenizerFile.load(self.spark, tokenizer_path)
        id_bytes = 2 if max(tokenizer_file.id_count - 1, end_id) < 1 << 16 else 4
        serializer = _Serializer(tokenizer_file, end_id, id_bytes)
        texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        dictionary = _train_dictionary(texts, serializer, sample_size)
        manifest = Manifest(
            dictionary,
            hashlib.sha256(dictionary).hexdigest(),
            id_bytes,
            tokenizer_file.sha256,
        )

        shard_folder = self._shards.for_tasks()
        self._shards.create()
        sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        index = map_batches(
            sorted_texts,
            lambda batches: _write_shard(batches, shard_folder, serializer, manifest),
            _INDEX_SCHEMA,
        )
        index.write.parquet(f"{self.path}/index")
        shard_sizes = (
            self._table("index").groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
        )
        with_cumulative_offsets(
            shard_sizes, ["shard"], F.col("ids"), "shard_start"
        ).write.parquet(f"{self.path}/shard_starts")
        fields = [
            F.lit(value).alias(name) for name, value in manifest._asdict().items()
        ]
        self.spark.range(1, numPartitions=1).select(fields).write.parquet(
            f"{self.path}/manifest"
        )

    def manifest(self) -> Manifest:
        """Read the manifest that describes how the shards were encoded."""
        row = self._table("manifest").first()
        return Manifest(bytes(row.dictionary), *row[1:])

    def read(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` (global token offset) and ``packed_ids`` (32-bit, little-endian).

        If ``doc_ids`` is given, only those documents' frames are fetched from the shards.
        """
        manifest = self.manifest()
        shard_folder = self._shards.for_tasks()
        index = self._table("index")
        if doc_ids is not None:
            index = index.filter(F.col("doc_id").isin(list(doc_ids)))
        shard_starts = self._table("shard_starts")
        entries = join_lookup(index, shard_starts, ["shard"], spread_by=["offset"])
        entries = entries.withColumn(
            "start", F.col("shard_start") + F.col("ids_before")
        )
        # Set the partition count explicitly, since the index is far smaller than the data it references.
        num_partitions = (
            shard_starts.count()
            if doc_ids is None
            else min(shard_starts.count(), len(doc_ids))
        )
        sorted_entries = entries.repartitionByRange(
            max(num_partitions, 1), "start"
        ).sortWithinPartitions("start")
        return map_batches(
            sorted_entries,
            lambda batches: _read_frames(batches, shard_folder, manifest),
            _DOCUMENTS_SCHEMA,
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


class _Serializer(NamedTuple):
    file: TokenizerFile
    end_id: int
    id_bytes: int

    def __call__(self, texts: pa.Array) -> list[bytes]:
        data, offsets = to_byte_buffer(_get_segment_encoder(self.file).encode(texts))
        bounds = offsets // TOKEN_ID_DTYPE.itemsize
        ids = np.insert(data.view(TOKEN_ID_DTYPE), bounds[1:], self.end_id).astype(
            f"<u{self.id_bytes}"
        )
        return from_byte_buffer(
            ids, (bounds + np.arange(len(bounds))) * self.id_bytes
        ).to_pylist()


@lru_cache(maxsize=1)
def _get_segment_encoder(tokenizer_file: TokenizerFile) -> SegmentEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_file.text.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_segments(segments: list[str]) -> Iterator[bytes]:
        for start in range(0, len(segments), SEGMENTS_PER_CALL):
            words = segments[start : start + SEGMENTS_PER_CALL]
            encoding = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            bounds = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            yield from from_byte_buffer(
                np.array(encoding.ids, TOKEN_ID_DTYPE), bounds * TOKEN_ID_DTYPE.itemsize
            ).to_pylist()

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return SegmentEncoder(encode_segments, added_tokens, SEGMENT_CACHE_SIZE)


def _train_dictionary(
    texts: DataFrame, serializer: _Serializer, sample_size: int
) -> bytes:
    """Train a Zstandard dictionary on a hash-based sample of text chunks.

    The chunks cover every text in full and are sampled uniformly. If there are too few to train on, their raw
    token ids are used as the dictionary.
    """
    with_chunk_counts = texts.withColumn(
        "pieces", F.greatest(F.ceil(F.length("text") / PIECE_CHARS), F.lit(1))
    )
    total_chunks = with_chunk_counts.agg(F.sum("pieces")).first()[0] or 1
    chunks = with_chunk_counts.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    sample_key = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(total_chunks))
    chunk_text = F.substring("text", F.col("piece") * PIECE_CHARS + 1, PIECE_CHARS)
    sampled = chunks.filter(sample_key < sample_size).select(
        sample_key.alias("draw"), chunk_text.alias("text")
    )
    encoded = with_kernel_columns(
        sampled,
        F.col("text"),
        lambda batch: [serializer(batch)],
        pa.schema({"ids": pa.binary()}),
    )
    samples = [
        bytes(row.ids)
        for row in encoded.drop("text").orderBy("draw", "ids").take(sample_size)
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return (MAGIC + b"".join(samples))[:DICTIONARY_BYTES]


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: _TaskFolder,
    serializer: _Serializer,
    manifest: Manifest,
) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return
    dictionary = zstandard.ZstdCompressionDict(manifest.dictionary)
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_checksum=True, write_dict_id=False
    )
    name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
    filesystem, path = folder
    with filesystem.open_output_stream(f"{path}/{name}") as shard:
        byte_offset, token_offset = shard.write(manifest.shard_header), 0
        for batch in chain([first_batch], batches):
            documents = serializer(batch["text"])
            frames = [compressor.compress(document) for document in documents]
            byte_offsets = np.cumsum([byte_offset, *map(len, frames)])
            token_offsets = np.cumsum(
                [
                    token_offset,
                    *(len(document) // manifest.id_bytes for document in documents),
                ]
            )
            shard.write(b"".join(frames))
            yield batch["doc_id"], [name] * len(frames), byte_offsets[:-1], np.diff(
                byte_offsets
            ), token_offsets[:-1], np.diff(token_offsets)
            byte_offset, token_offset = byte_offsets[-1], token_offsets[-1]


def _read_frames(
    batches: Iterator[pa.RecordBatch], folder: _TaskFolder, manifest: Manifest
) -> Iterator[Columns]:
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(manifest.dictionary)
    )
    filesystem, path = folder
    header = manifest.shard_header
    for entries in (
        batch[rows]
        for batch in batches
        for rows in equal_key_slices(batch["shard"].to_numpy(zero_copy_only=False))
    ):
        name = entries["shard"][0].as_py()
        with filesystem.open_input_file(f"{path}/{name}") as shard:
            if shard.read_at(len(header), 0) != header:
                raise ValueError(
                    f"The shard {name} was not written with this store's dictionary."
                )
            for rows in batch_slices(
                entries["n_tokens"].to_numpy(),
                entries.num_rows,
                BATCH_BYTES // TOKEN_ID_DTYPE.itemsize,
            ):
                frames = _read_byte_ranges(
                    shard,
                    entries["offset"][rows].to_numpy(),
                    entries["length"][rows].to_numpy(),
                )
                data, offsets = to_byte_buffer(
                    pa.array(map(decompressor.decompress, frames), pa.large_binary())
                )
                ids = data.view(f"<u{manifest.id_bytes}").astype(TOKEN_ID_DTYPE)
                packed = from_byte_buffer(
                    ids, offsets // manifest.id_bytes * TOKEN_ID_DTYPE.itemsize
                )
                yield entries["doc_id"][rows], entries["start"][rows], packed


def _read_byte_ranges(
    shard: pa.NativeFile, offsets: np.ndarray, lengths: np.ndarray
) -> Iterator[bytes]:
    """Yield the frames at the given ascending offsets, coalescing adjacent byte ranges into a single read."""
    skipped_bytes = offsets - (np.cumsum(lengths) - lengths)
    for rows in equal_key_slices(skipped_bytes):
        reader = pa.BufferReader(
            shard.read_at(lengths[rows].sum(), offsets[rows.start])
        )
        yield from map(reader.read, lengths[rows].tolist())
