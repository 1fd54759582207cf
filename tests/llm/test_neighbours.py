"""Tests that the blocked k-NN join matches a brute-force search."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from larder.llm.neighbours import nearest_neighbours
from larder.llm.queries import embedding_neighbours
from larder.statements import statement
from tests.comparing import assert_results_equal
from tests.llm.documents import with_conflicting_columns


def search(spark, rows: list[tuple], k: int, **options) -> list[tuple]:
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )
    return sorted(
        map(
            tuple,
            nearest_neighbours(
                vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, **options
            ).collect(),
        )
    )


def brute_force_knn(rows: list[tuple], k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in (row for row in rows if row[0] % 5 == 0):
        scores = [
            (-np.cumsum(np.multiply(query, candidate))[-1], vec_id)
            for vec_id, candidate in rows
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(neighbours)


@pytest.mark.parametrize("block_values", [200, 1 << 21])
def test_matches_brute_force_with_ties_clusters_and_mixed_magnitudes(
    spark, tiny_batches, block_values
):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(150, 8)) * 10.0 ** rng.integers(-6, 6, size=(150, 1))
    cluster = 1e6 * (
        scattered[0] / np.abs(scattered[0]).max() + 1e-5 * rng.normal(size=(60, 8))
    )
    vectors = rng.permutation(
        np.vstack([scattered, cluster, np.repeat(cluster[:1], 60, axis=0)])
    )
    rows = list(enumerate(vectors.tolist(), -20))
    assert search(spark, rows, 7, block_values=block_values) == brute_force_knn(rows, 7)


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [-1.0, 0.0]),
        (2, [3.0, 1.0]),
        (3, [1.0, 1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(5 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    assert search(spark, rows, 20) == [(0, 1, 2, 5.0), (0, 2, 1, -1.0)]


def test_deduplicates_ids_keeping_highest_score(spark):
    rows = [(0, [1.0])] * 2 + [(1, [5.0])] * 4 + [(1, [6.0]), (2, [4.0]), (3, [3.0])]
    assert search(spark, rows, 2) == [(0, 1, 1, 6.0), (0, 2, 2, 4.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 3) == []


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = pa.table(connection.sql(statement("embedding_neighbours")))
    assert_results_equal(embedding_neighbours(spark, sample_dir), expected)
