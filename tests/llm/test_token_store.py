"""Round-trip tests for the token store, covering full reads and lookups by document ID."""

import hashlib
import struct
import zlib
from random import Random

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException

from larder.llm.queries import round_trip_token_store
from larder.llm.token_store import MAGIC, TokenStore
from larder.session import overridden
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    read_sample_rows,
    with_conflicting_columns,
)


def build_expected_rows(tokenizer, rows: list[tuple], end_id: int) -> list[tuple]:
    expected, start = [], 0
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        expected.append((doc_id, start, struct.pack(f"<{len(token_ids)}I", *token_ids)))
        start += len(token_ids)
    return expected


def read(store: TokenStore, doc_ids: list[int] | None = None) -> list[tuple]:
    return [tuple(row) for row in store.read(doc_ids).orderBy("start").collect()]


@pytest.fixture
def short_rows() -> list[tuple]:
    rng = Random(0)
    phrases = [" ".join(random_words(rng, 6)) for _ in range(40)]
    return [
        (doc_id, " ".join(rng.sample(phrases, 3)))
        for doc_id in rng.sample(range(-500, 5000), 600)
    ]


@pytest.fixture
def store(spark, tmp_path, short_rows) -> TokenStore:
    store = TokenStore(spark, str(tmp_path))
    with overridden(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        store.write(make_documents_df(spark, short_rows), end_id=2)
    return store


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_round_trips_edge_case_rows(spark, tmp_path, library, tiny_batches, end_id):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a  <|endoftext|>b", "word " * 300_000]),
        (3, "x"),
        (3, "a"),
    ]
    store = TokenStore(spark, str(tmp_path / "a store"))
    store.write(with_conflicting_columns(make_documents_df(spark, rows[::-1])), end_id)
    assert read(store) == build_expected_rows(library, rows, end_id)


def test_reads_documents_by_id_across_shards(store, tmp_path, library, short_rows):
    expected = build_expected_rows(library, short_rows, 2)
    assert len(list((tmp_path / "shards").iterdir())) == 3 and read(store) == expected
    subset = [expected[0], expected[7], expected[8], expected[-1]]
    assert read(store, [row[0] for row in subset] + [99_999]) == subset


def test_file_format_is_valid_and_dictionary_improves_compression(
    store, tmp_path, library, short_rows
):
    manifest = store.manifest()
    texts = dict(short_rows)
    size_with_dict = 0
    size_without_dict = 0
    assert manifest.dictionary_sha256 == hashlib.sha256(manifest.dictionary).hexdigest()
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(manifest.dictionary)
    )
    for entry in pq.read_table(tmp_path / "index").to_pylist():
        shard = (tmp_path / "shards" / entry["shard"]).read_bytes()
        assert shard.startswith(MAGIC + bytes.fromhex(manifest.dictionary_sha256))
        packed_ids = decompressor.decompress(
            shard[entry["offset"] :][: entry["length"]]
        )
        assert list(struct.unpack(f"<{entry['n_tokens']}H", packed_ids)) == [
            *library.encode(texts[entry["doc_id"]]).ids,
            2,
        ]
        size_with_dict = size_with_dict + entry["length"]
        size_without_dict = size_without_dict + len(zstandard.compress(packed_ids))
    assert size_with_dict < size_without_dict / 2


def test_dictionary_captures_common_suffix_of_long_documents(spark, tmp_path, library):
    rng = Random(1)
    suffix_words = random_words(rng, 150)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randint(600, 900)) + suffix_words))
        for doc_id in range(400)
    ]
    store = TokenStore(spark, str(tmp_path))
    store.write(make_documents_df(spark, rows), end_id=2)
    token_ids = library.encode(" ".join(suffix_words)).ids
    packed_ids = struct.pack(f"<{len(token_ids)}H", *token_ids)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(store.manifest().dictionary)
    )
    assert len(compressor.compress(packed_ids)) < len(packed_ids) / 4
    assert read(store) == build_expected_rows(library, rows, 2)


def test_ignores_orphaned_shard_and_detects_dictionary_mismatch(
    store, tmp_path, short_rows
):
    shard = next((tmp_path / "shards").iterdir())
    shard.with_name("00000000-abandoned.bin").write_bytes(shard.read_bytes()[:100])
    assert len(read(store)) == len(short_rows)
    # Deliberately corrupt the dictionary hash in the shard header.
    shard.write_bytes(MAGIC + bytes(32) + shard.read_bytes()[40:])
    with pytest.raises(PythonException, match="dictionary"):
        read(store)


def test_empty_store_is_valid_and_cannot_be_overwritten(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(make_documents_df(spark, []), end_id=2)
    assert read(store) == []
    with pytest.raises(FileExistsError):
        store.write(make_documents_df(spark, []), end_id=2)


def test_round_trips_sample_documents(spark, sample_dir, library):
    expected = build_expected_rows(
        library,
        [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)],
        2,
    )
    actual = sorted(map(tuple, round_trip_token_store(spark, sample_dir).collect()))
    assert actual == [
        (doc_id, start, len(packed_ids) // 4, zlib.crc32(packed_ids))
        for doc_id, start, packed_ids in expected
    ]
