"""Tests that dynamic-programming BPE encoding and the corresponding decoding match the tokenizers library."""

import hashlib
import json
import struct
import unicodedata
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.llm.bpe import Codec, decode_ids, encode_texts
from larder.llm.queries import document_tokens
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents_df,
    random_words,
    read_sample_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.<|aSé1٣日🙂",
    "'s",
    "'ll",
    "the",
    "aaa",
    "000",
    "--",
    "<|endoftext|>",
]
TEXTS = st.one_of(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
    st.text(st.characters(exclude_categories=["Cs"])),
)


def packed_ids(tokenizer: Tokenizer, text: str | None) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def codec(tokenizer_file):
    return Codec(json.loads(tokenizer_file.read_text(encoding="utf-8")))


@settings(max_examples=1000, deadline=None)
@given(st.lists(TEXTS, max_size=4))
def test_encoding_matches_library_for_arbitrary_text(codec, library, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        packed_ids(library, text) for text in texts
    ]


def test_encoding_matches_library_despite_unicode_version_differences(codec, library):
    unassigned_chars = [
        chr(code_point)
        for code_point in range(0x34000)
        if unicodedata.category(chr(code_point)) == "Cn"
    ]
    texts = [f"it{char}'s" for char in unassigned_chars]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        packed_ids(library, text) for text in texts
    ]


def test_encoding_matches_library_for_concatenated_tokens(codec, library, monkeypatch):
    monkeypatch.setattr(codec._segments, "_capacity", 100)
    rng = Random(0)
    for _ in range(3):
        texts = [
            library.decode(rng.sample(range(50_256), 4)).replace(" ", "")
            for _ in range(2000)
        ]
        assert codec.encode(pa.array(texts)).to_pylist() == [
            packed_ids(library, text) for text in texts
        ]


def test_ignores_tokens_unreachable_by_merges(tokenizer_file):
    definition = json.loads(tokenizer_file.read_text(encoding="utf-8")) | {
        "added_tokens": []
    }
    merges = [
        ["a", "b"],
        ["b", "c"],
        ["a", "bc"],
        ["a", "a"],
        ["a", "aa"],
        ["aa", "aa"],
    ]
    tokens = ["a", "b", "c", *map("".join, merges)]
    definition["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    texts = random_words(Random(0), 500, "aaabc")
    assert Codec(definition).encode(pa.array(texts)).to_pylist() == [
        packed_ids(tokenizer, text) for text in texts
    ]


def test_edge_case_rows_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, "a  <|endoftext|> b", "a" * 200_001, " " * 5000 + "x"]
    texts.append(" ".join(random_words(Random(0), 30_000)))
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (3, texts[3])])
    )
    rows = decode_ids(encode_texts(docs_df)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    assert decode_ids(encode_texts(make_documents_df(spark, []))).collect() == []


def test_decoding_matches_library_for_invalid_id_sequences(spark, library):
    id_sequences = [
        [],
        [127],
        [64, 158, 224, 65],
        [50_256, 99_999, 64],
        Random(0).sample(range(50_257), 5000),
    ]
    ids_df = spark.createDataFrame(
        [*enumerate(id_sequences), (-1, None), (-2, [64, None, -7])],
        "doc_id long, ids array<int>",
    )
    expected = {
        doc_id: library.decode(ids, skip_special_tokens=False)
        for doc_id, ids in enumerate(id_sequences)
    }
    assert collect_column_by_id(decode_ids(ids_df), "decoded") == expected | {
        -1: "",
        -2: "a",
    }


def test_rejects_unsupported_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="plain byte-level"):
        encode_texts(
            make_documents_df(spark, []),
            str(tokenizer_file.with_name("word_bpe_49k.json")),
        )


def test_document_tokens_match_library_on_sample_data(spark, sample_dir, library):
    expected = []
    for row in read_sample_rows(sample_dir):
        id_bytes = packed_ids(library, row["text"])
        text_bytes = row["text"].encode()
        expected.append(
            (
                row["doc_id"],
                len(id_bytes) // 4,
                hashlib.sha256(id_bytes).hexdigest(),
                hashlib.sha256(text_bytes).hexdigest(),
            )
        )
    assert sorted(map(tuple, document_tokens(spark, sample_dir).collect())) == sorted(
        expected
    )
