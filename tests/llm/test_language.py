"""Tests for language profiles: vector arithmetic, held-out accuracy and edge cases."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from larder.llm.language import (
    DIMENSIONS,
    _letter_vector,
    identify_languages,
    train_profiles,
)
from larder.llm.queries import document_languages
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents_df,
    random_words,
    read_sample_rows,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    (
        1,
        "the bread is in the oven and the butter is on the table with the other things",
        "en",
    ),
    (
        2,
        "das Brot ist im Ofen und die Butter steht mit den anderen Sachen auf dem Tisch",
        "de",
    ),
    (3, "хлеб в печи, а масло стоит на столе вместе с другими продуктами", "ru"),
    (4, "this one has no label", None),
    (5, None, "en"),
]


def reference_bundle(text: str) -> np.ndarray:
    padded_text = (
        " " + "".join(char.lower() if char.isalpha() else " " for char in text) + " "
    )
    trigram_counts = Counter(
        padded_text[i : i + 3] for i in range(len(text)) if padded_text[i + 1] != " "
    )
    bundle = np.zeros(DIMENSIONS)
    for trigram, count in trigram_counts.items():
        rotated_vectors = [
            np.roll(_letter_vector(ord(char), DIMENSIONS), 2 - position)
            for position, char in enumerate(trigram)
        ]
        bundle += math.ceil(math.sqrt(count)) * np.prod(rotated_vectors, axis=0)
    return bundle


@pytest.fixture(scope="module")
def profiles(spark):
    return train_profiles(
        with_conflicting_columns(
            make_documents_df(spark, [*TRAINING_ROWS, TRAINING_ROWS[0]])
        )
    )


def test_prototypes_match_reference_implementation(profiles):
    assert profiles.languages == ("de", "en", "ru")
    english, german, russian = (
        reference_bundle(text) for _, text, _ in TRAINING_ROWS[:3]
    )
    assert np.array_equal(profiles.prototypes, [german, 2 * english, russian])


def test_prediction_uses_cosine_similarity_and_ignores_label(spark, profiles):
    row = identify_languages(
        make_documents_df(spark, [(1, "DIE Butter ist auf dem Brot", "en")]), profiles
    ).first()
    vector = reference_bundle(row.text)
    german = profiles.prototypes[0]
    assert row.lang_pred == "de"
    assert row.score == pytest.approx(
        vector @ german / np.linalg.norm(vector) / np.linalg.norm(german)
    )


def test_handles_edge_case_texts(spark, profiles):
    texts = [*EDGE_CASE_TEXTS, "\u0301", "1 " * 500_000 + "масло на столе"]
    predictions_df = identify_languages(
        with_conflicting_columns(make_documents_df(spark, enumerate(texts))), profiles
    )
    rows = predictions_df.orderBy("doc_id").collect()
    assert [row.lang_pred == "und" for row in rows] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert (
        all(0 <= row.score <= (row.lang_pred != "und") for row in rows)
        and rows[-1].lang_pred == "ru"
    )


def test_unseen_script_scores_below_chance_threshold(spark, profiles):
    greek_df = make_documents_df(
        spark, [(1, " ".join(random_words(Random(0), 300, "αβγδεζηθικλμνξοπρστ")))]
    )
    assert identify_languages(greek_df, profiles).first().score < profiles.chance_score


def test_language_is_undetermined_without_training_labels(spark, profiles):
    empty_profiles = train_profiles(make_documents_df(spark, []))
    assert set(
        collect_column_by_id(
            identify_languages(make_documents_df(spark, TRAINING_ROWS), empty_profiles),
            "lang_pred",
        ).values()
    ) == {"und"}
    assert identify_languages(make_documents_df(spark, []), profiles).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_profiles(make_documents_df(spark, TRAINING_ROWS), max_languages=2)


def test_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)}
    rows = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
