"""Language identification using hyperdimensional computing.

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by binding: its letter vectors are
rotated by position and multiplied element-wise. A text vector is the bundle (weighted sum) of its trigrams, and a
language prototype is the bundle of its texts. Texts are classified by highest cosine similarity to a prototype.
"""

import hashlib
import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import text_slices
from larder.llm.tasks import (
    Columns,
    map_batches,
    repartition_small_input,
    sanitize_text,
    with_kernel_columns,
)

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1000

# The cosine similarity of unrelated vectors has mean 0 and standard deviation 1 / sqrt(dimensions). A score this
# many standard deviations above 0 is considered significant.
CHANCE_DEVIATIONS = 3

TEXTS_PER_MATMUL = 64
TRIGRAMS_PER_MATMUL = 256

_SUMS_SCHEMA = pa.schema({"lang": pa.string(), "sums": pa.list_(pa.int64())})
_PREDICTIONS_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained language labels in code point order, with one row of ``prototypes`` per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """The score threshold below which a match is no better than chance."""
        return CHANCE_DEVIATIONS / math.sqrt(self.prototypes.shape[1])


def train_profiles(
    docs: DataFrame, dimensions: int = DIMENSIONS, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Train one prototype per language from the full ``text`` of every row with a non-null ``lang``.

    Each task emits one partial sum per language. The sums are integers, so the result is independent of
    partitioning. Rows are not deduplicated. Raises ``ValueError`` if there are more than ``max_languages`` labels,
    which bounds the data collected and broadcast.
    """

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in batches:
            for rows in text_slices(batch["text"], TEXTS_PER_MATMUL):
                labels = batch["lang"][rows].dictionary_encode()
                trigrams, weights = _weighted_trigrams(batch["text"][rows].to_pylist())
                label_mask = np.equal.outer(
                    np.arange(len(labels.dictionary)), labels.indices.to_numpy()
                )
                for lang, vector in zip(
                    labels.dictionary,
                    _bundle(trigrams, label_mask @ weights, dimensions),
                ):
                    sums[lang.as_py()] += vector.astype(np.int64)
        yield list(sums), list(sums.values())

    labelled = repartition_small_input(
        docs.select(F.col("lang").cast("string"), sanitize_text().alias("text")).dropna(
            subset="lang"
        )
    )
    partial_sums = map_batches(labelled, compute_partial_sums, _SUMS_SCHEMA).select(
        "lang", F.posexplode("sums")
    )
    totals = partial_sums.groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    vectors = totals.groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("pos", "total")))["total"]
    )
    prototypes = dict(vectors.orderBy("lang").take(max_languages + 1))
    if len(prototypes) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values.")
    return LanguageProfiles(
        tuple(prototypes),
        np.array(list(prototypes.values()), np.float64).reshape(
            len(prototypes), dimensions
        ),
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine similarity to its prototype, clipped at 0), using only ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``profiles`` is empty.
    Ties resolve to the first language. Rows are classified independently; existing output columns are overwritten.
    """
    labels = np.array([*profiles.languages, UNDETERMINED], object)
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(
        _normalize_rows(profiles.prototypes)
    )

    def predict(texts: pa.Array) -> Columns:
        prototypes = broadcast_prototypes.value
        label_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        for rows in text_slices(texts, TEXTS_PER_MATMUL) if len(prototypes) else ():
            strings = texts[rows].to_pylist()
            vectors = _normalize_rows(
                _bundle(*_weighted_trigrams(strings), prototypes.shape[1])
            )
            similarities = np.einsum("td,ld->tl", vectors, prototypes)
            has_letter = [any(map(str.isalpha, text)) for text in strings]
            label_indices[rows] = np.where(has_letter, similarities.argmax(axis=1), -1)
            scores[rows] = np.where(has_letter, similarities.max(axis=1).clip(0, 1), 0)
        return labels[label_indices], scores

    return with_kernel_columns(
        repartition_small_input(docs), sanitize_text(), predict, _PREDICTIONS_SCHEMA
    )


def _weighted_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams as a (3, n) array of code points, and a text-by-trigram weight matrix.

    Characters other than letters and marks become spaces, and trigrams centred on a space are skipped. Weights are
    ``ceil(sqrt(count))``, so a frequently repeated line cannot dominate the rest of a text.
    """
    code_points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    lookup = np.bincount(code_points)
    present = np.flatnonzero(lookup)
    lookup[present] = [
        _normalize_code_point(code_point) for code_point in present.tolist()
    ]
    letters = lookup[code_points]
    in_word = letters[1:-1] != ord(" ")
    keys = pa.array(
        (letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:])[in_word]
    ).dictionary_encode()
    distinct_keys = keys.dictionary.to_numpy()
    row_offsets = np.repeat(
        np.arange(len(texts)) * len(distinct_keys), [len(text) + 1 for text in texts]
    )[:-1]
    counts = np.bincount(
        row_offsets[in_word] + keys.indices.to_numpy(),
        minlength=len(texts) * len(distinct_keys),
    )
    weights = np.ceil(np.sqrt(counts.astype(np.float32))).reshape(
        len(texts), len(distinct_keys)
    )
    return distinct_keys >> np.array([[42], [21], [0]]) & (1 << 21) - 1, weights


def _normalize_code_point(code_point: int) -> int:
    character = chr(code_point)
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


def _bundle(trigrams: np.ndarray, weights: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the weighted sum of the bound trigram vectors for each row of ``weights``."""
    alphabet, indices = np.unique(trigrams, return_inverse=True)
    letter_vectors = np.array(
        [_letter_vector(code_point, dimensions) for code_point in alphabet.tolist()]
    ).reshape(-1, dimensions)
    first, second, third = (
        np.roll(letter_vectors, shift, axis=1) for shift in (2, 1, 0)
    )
    total = np.zeros((len(weights), dimensions), np.float32)
    for start in range(0, trigrams.shape[1], TRIGRAMS_PER_MATMUL):
        chunk = slice(start, start + TRIGRAMS_PER_MATMUL)
        trigram_vectors = (
            first[indices[0, chunk]]
            * second[indices[1, chunk]]
            * third[indices[2, chunk]]
        )
        total += weights[:, chunk] @ trigram_vectors.astype(np.float32)
    return total.astype(np.float64)


@lru_cache(maxsize=8192)
def _letter_vector(code_point: int, dimensions: int) -> np.ndarray:
    """Derive a vector from a hash of the code point, so it is identical across tasks for any script."""
    digest = hashlib.shake_128(code_point.to_bytes(4, "little")).digest(dimensions)
    return (np.frombuffer(digest, np.int8) & 2) - 1


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
