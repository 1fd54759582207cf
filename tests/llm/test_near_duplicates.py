"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from larder.llm import crowds, near_duplicates, rare_shingles
from larder.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from larder.llm.queries import near_duplicate_documents
from larder.llm.rare_shingles import build_rare_shingle_edges
from larder.operators.graph import connected_components
from larder.session import overridden
from tests.llm.brute_force import find_near_duplicate_groups, get_shingles
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    read_sample_rows,
    with_conflicting_columns,
)


def assert_matches_brute_force(
    result_df, texts: dict[int, str | None], shingle_size: int
) -> None:
    groups = find_near_duplicate_groups(texts, shingle_size)
    expected = [
        (
            doc_id,
            len(get_shingles(text, shingle_size)),
            groups[doc_id],
            groups[doc_id] == doc_id,
        )
        for doc_id, text in texts.items()
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def replace_random_words(rng: Random, words: list[str], num_replacements: int) -> str:
    positions = rng.sample(range(len(words)), num_replacements)
    return " ".join(
        random_words(rng, 1)[0] if i in positions else word
        for i, word in enumerate(words)
    )


def test_edge_cases_transitive_chains_and_threshold_boundary(spark, tiny_batches):
    rng = Random(0)
    chain_words = random_words(rng, 300)
    long_doc_words = random_words(rng, 80_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB\n",
        "b a",
        "É b",
        "é b",
        "a a a a a a",
        "a a a a",
        "a a a",
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        " ".join(words)
        for words in [
            long_doc_words,
            long_doc_words[:70_000],
            long_doc_words[:40_000] + chain_words * 130,
        ]
    ]
    for _ in range(40):
        words = random_words(rng, 103)
        texts += [" ".join(words), " ".join(words[:83]), " ".join(words[-82:])]
    rng.shuffle(texts)
    docs_df = with_conflicting_columns(make_documents_df(spark, enumerate(texts, -5)))
    assert_matches_brute_force(
        near_duplicate_groups(docs_df, 4), dict(enumerate(texts, -5)), 4
    )


@pytest.mark.parametrize("block_slots", [25, 600])
def test_dense_clusters_match_brute_force(spark, as_if_huge, block_slots):
    rng = Random(1)
    tight_cluster_words, loose_cluster_words, passage = (
        random_words(rng, 200) for _ in range(3)
    )
    texts = [replace_random_words(rng, tight_cluster_words, 1) for _ in range(150)] + [
        " ".join(tight_cluster_words)
    ] * 100
    texts += [
        replace_random_words(rng, loose_cluster_words, rng.randint(2, 4))
        for _ in range(100)
    ]
    for _ in range(150):
        words = passage + random_words(rng, rng.randint(15, 120))
        texts += [" ".join(words), replace_random_words(rng, words, 5)][
            : rng.randint(1, 2)
        ]
    rng.shuffle(texts)
    result_df = near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), block_slots=block_slots
    )
    assert_matches_brute_force(result_df, dict(enumerate(texts)), 5)


def test_typical_dense_clusters_skip_exhaustive_outlier_comparison(
    spark, tiny_batches, monkeypatch
):
    spy_results = []

    def spy(*args):
        spy_results.append(crowds.strays_with_every_block(*args))
        return spy_results[-1]

    monkeypatch.setattr(near_duplicates, "strays_with_every_block", spy)
    monkeypatch.setattr(crowds, "SHINGLES_PER_CELL", 10_000)
    rng = Random(2)
    original = random_words(rng, 200)
    passage = random_words(rng, 200)
    texts = [
        " ".join(original),
        *(replace_random_words(rng, original, rng.randint(3, 6)) for _ in range(150)),
    ]
    texts += [
        " ".join(passage + random_words(rng, rng.randint(27, 35))) for _ in range(150)
    ]
    result_df = near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), block_slots=25
    )
    assert_matches_brute_force(result_df, dict(enumerate(texts)), 5)
    assert spy_results == [None]


def test_finds_near_duplicates_among_many_documents_with_shared_passage(spark):
    def make_text(doc_id: int, num_unique_words: int) -> str:
        return passage + "".join(f" {doc_id}-{i}" for i in range(num_unique_words))

    # The shared passage has 40 shingles. Two texts with 28 unique shingles each are well below the similarity threshold; with 5 each, exactly at it.
    passage = " ".join(random_words(Random(3), 44))
    texts = {doc_id: make_text(doc_id, 28) for doc_id in range(100_000)}
    short_ids = range(7, 100_000, 25_000)
    duplicated_ids = range(0, 100_000, 100)
    texts |= {doc_id: make_text(doc_id, 5) for doc_id in short_ids} | {
        100_000 + doc_id: make_text(doc_id, 45) for doc_id in duplicated_ids
    }
    duplicates_df = (
        near_duplicate_groups(make_documents_df(spark, texts.items()))
        .filter("not kept")
        .select("doc_id", "component_id")
    )
    assert dict(duplicates_df.collect()) == dict.fromkeys(
        short_ids[1:], short_ids[0]
    ) | {100_000 + doc_id: doc_id for doc_id in duplicated_ids}


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_rare_shingles_connect_every_similar_pair(
    spark, tiny_batches, monkeypatch, threshold
):
    monkeypatch.setattr(rare_shingles, "SHINGLES_PER_CELL", 200)
    rng, word_sets = Random(4), []
    for _ in range(150):
        words = random_words(rng, rng.randint(2, 14))
        word_sets += [
            set(rng.sample(words, rng.randint(1, len(words)))) for _ in range(3)
        ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, word_sets)))
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        groups = dict(
            connected_components(
                build_rare_shingle_edges(docs_df, 1, threshold)
            ).collect()
        )
    pairs = combinations(enumerate(word_sets), 2)
    similar_pairs = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in pairs
        if len(left & right) >= threshold * len(left | right)
    ]
    assert similar_pairs and all(
        groups[left_id] == groups[right_id] for left_id, right_id in similar_pairs
    )


def test_handles_duplicate_rows_and_ids(spark):
    rows = [
        (1, "one two"),
        (1, "one two"),
        (2, "ONE two"),
        (2, "ONE two"),
        (3, "x"),
        (3, "y"),
        (4, "y"),
        (None, "z"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (5, None), (6, None)])
    )
    actual = near_duplicate_groups(docs_df).orderBy("doc_id").collect()
    assert [row.component_id for row in actual] == [1, 1, 1, 1, 3, 3, 3, 5, 6]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[:2] for row in deduplicated_df.orderBy("doc_id").collect()] == [
        (1, "one two"),
        (3, "x"),
        (5, None),
        (6, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    assert_matches_brute_force(near_duplicate_documents(spark, sample_dir), texts, 4)
