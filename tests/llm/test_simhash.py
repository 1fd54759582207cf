"""Tests that SimHash fingerprints match a reference implementation and block-based clustering matches brute force."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from larder.llm.arrays import mix64, hash_words
from larder.llm.simhash import cluster_fingerprints, with_fingerprints
from tests.llm.brute_force import find_connected_components, split_words
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)


def compute_fingerprints(spark, texts: list[str | None]) -> list[int]:
    fingerprints_by_id = collect_column_by_id(
        with_fingerprints(
            with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
        ),
        "fingerprint",
    )
    return [fingerprints_by_id[doc_id] for doc_id in range(len(texts))]


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def plain_fingerprint(text: str | None) -> int:
    bit_weights = np.zeros(64)
    for word, count in Counter(split_words(text)).items():
        term_hash = mix64(
            hash_words(pa.array([word])).hashes >> 14 << 14
            | min(len(word.encode()), 8) << 10
        )
        bit_weights += (
            min(len(word.encode()), 8)
            * count.bit_length()
            * (2.0 * np.unpackbits(term_hash.view(np.uint8)) - 1)
        )
    return int.from_bytes(np.packbits(bit_weights > 0).tobytes(), "little", signed=True)


def test_fingerprints_match_reference_implementation(spark):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, count, "abC")) for count in [1, 2, 50, 400]),
    ]
    assert compute_fingerprints(spark, texts) == list(map(plain_fingerprint, texts))
    assert compute_fingerprints(spark, []) == []


def test_hamming_distance_increases_with_fraction_of_changed_words(spark):
    words = random_words(Random(1), 60_000)
    other_words = random_words(Random(2), 60_000)
    texts = [
        words,
        map(str.upper, words),
        words[:-300] + other_words[:300],
        words[:30_000] + other_words[:30_000],
        other_words,
    ]
    original, *variants = compute_fingerprints(
        spark, [" ".join(text) for text in texts]
    )
    uppercase_dist, small_edit_dist, half_changed_dist, unrelated_dist = (
        hamming_distance(original, variant) for variant in variants
    )
    assert (
        uppercase_dist == 0
        and small_edit_dist <= 6 < half_changed_dist < unrelated_dist
    )


@pytest.mark.parametrize(
    "radius, blocks, part_size", [(3, 5, 1024), (3, 4, 10), (6, 8, 1024), (0, 1, 1024)]
)
def test_clusters_match_brute_force(
    spark, as_if_huge, tiny_batches, radius, blocks, part_size
):
    rng = Random(radius)
    centres = [rng.getrandbits(64) for _ in range(12)]
    fingerprints = [
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 2)))
        for centre in centres * 4 + centres[:1] * 60
    ]
    rows = [
        (doc_id, fingerprint - 2**63) for doc_id, fingerprint in enumerate(fingerprints)
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(rows, 2)
        if hamming_distance(left, right) <= radius
    ]
    fingerprints_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, fingerprint long")
    )
    result_df = cluster_fingerprints(fingerprints_df, radius, blocks, part_size)
    assert collect_column_by_id(result_df, "class_id") == find_connected_components(
        range(len(rows)), edges
    )


def test_clustering_handles_edge_cases(spark):
    rows = [(1, None), (2, None), (3, 7), (3, 7), (4, 6), (5, -1)]
    fingerprints_df = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    assert sorted(
        row.class_id for row in cluster_fingerprints(fingerprints_df).collect()
    ) == [1, 2, 3, 3, 3, 5]
    assert cluster_fingerprints(fingerprints_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="more blocks"):
        cluster_fingerprints(fingerprints_df, radius=5, blocks=5)
