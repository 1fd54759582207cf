"""Exact nearest-neighbour search by inner product, implemented as a block join of queries and candidates.

Within each tile of the join, vectors are quantised to int8. Integer dot products approximate every score, and the
quantisation errors bound the approximation error. Only pairs that these bounds cannot prune are rescored in double
precision, so there is no loss of recall. Each query's sorted lists from all tiles are then combined by a heap merge.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import equal_key_slices
from larder.llm.tasks import Columns, map_batches, map_cells
from larder.session import get_parallelism

# Approximate number of vector components per block, regardless of dimension.
BLOCK_VALUES = 1 << 21
MIN_BLOCK_ROWS = 4096

# Maximum size of an intermediate array of pairs, or of the vector components of unpruned pairs.
WORKING_VALUES = 1 << 20

# Pads the error bounds to cover floating-point rounding in their computation.
ROUNDING_MARGIN = 1e-9

LISTS_PER_MERGE = 64
QUERIES_PER_BATCH = 1000

_TOP_K_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.float64()),
    }
)


class _Block(NamedTuple):
    """Vectors and their int8 codes. Each vector is ``scale * code`` plus a residual with norm at most ``error``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantised(cls, ids: np.ndarray, vectors: np.ndarray) -> "_Block":
        vectors = vectors.astype(np.float64)
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * 127
        codes = np.rint(scaled).astype(np.int8)
        scales = max_abs / 127
        norms, errors = (
            scales * np.linalg.norm(values, axis=1)
            for values in (scaled, scaled - codes)
        )
        return cls(ids, vectors, codes, scales, norms, errors + ROUNDING_MARGIN * norms)


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return each query's top ``k`` by inner product as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each query is compared with candidates of
    the same dimension, excluding its own id. Ties resolve to the smaller ``vec_id``. Rows are skipped if the id is null
    or the vector is null, empty, all zeros, or has a null or non-finite component. Duplicate ids keep their best score.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    combined = queries.withColumn("is_query", F.lit(True)).unionByName(
        candidates.withColumn("is_query", F.lit(False))
    )
    query_values, candidate_values, candidate_rows = combined.agg(
        F.sum(F.when(F.col("is_query"), F.size("embedding"))),
        F.sum(F.when(~F.col("is_query"), F.size("embedding"))),
        F.count_if(~F.col("is_query")),
    ).first()
    query_blocks = math.ceil((query_values or 1) / block_values)
    blocks_for_parallelism = min(
        get_parallelism(queries.sparkSession) // query_blocks,
        candidate_rows // MIN_BLOCK_ROWS,
    )
    candidate_blocks = max(
        math.ceil((candidate_values or 1) / block_values), blocks_for_parallelism
    )

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_blocks))

    # Tiles are numbered in row-major order. Replicate each query across a row and each candidate down a column.
    row_start = hash_to_block(query_blocks) * candidate_blocks
    last_tile = F.lit(query_blocks * candidate_blocks - 1)
    query_tiles = F.sequence(row_start, row_start + candidate_blocks - 1)
    candidate_tiles = F.sequence(
        hash_to_block(candidate_blocks), last_tile, F.lit(candidate_blocks)
    )
    tiled = combined.withColumn(
        "cell",
        F.explode(F.when(F.col("is_query"), query_tiles).otherwise(candidate_tiles)),
    )

    partial_top_k = map_cells(
        tiled, lambda tiles: _search_tiles(tiles, k), _TOP_K_SCHEMA
    )
    by_query = partial_top_k.repartition("query_id").sortWithinPartitions("query_id")
    merged = map_batches(
        by_query, lambda batches: _merge_lists(batches, k), _TOP_K_SCHEMA
    )
    ranked = merged.select("query_id", F.posexplode(F.arrays_zip("vec_id", "score")))
    return ranked.select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def _search_tiles(tiles: pa.RecordBatch, k: int) -> Iterator[Columns]:
    for tile in (tiles[rows] for rows in equal_key_slices(tiles["cell"].to_numpy())):
        dimensions = pc.list_value_length(tile["embedding"])
        for dimension in dimensions.unique():
            rows = tile.filter(pc.equal(dimensions, dimension))
            ids, is_query = rows["vec_id"].to_numpy(), rows["is_query"].to_numpy(
                zero_copy_only=False
            )
            vectors = rows["embedding"].flatten().to_numpy().reshape(len(ids), -1)
            if is_query.any() and not is_query.all():
                queries, candidates = (
                    _Block.quantised(ids[mask], vectors[mask])
                    for mask in (is_query, ~is_query)
                )
                yield from _search_tile(queries, candidates, k)


def _search_tile(queries: _Block, candidates: _Block, k: int) -> Iterator[Columns]:
    # Fast BLAS matrix multiplication requires floats, so pick a float type that holds these integer sums exactly.
    exact_dtype = (
        np.float32 if candidates.codes.shape[1] * 127**2 < 1 << 24 else np.float64
    )
    candidate_codes = candidates.codes.astype(exact_dtype).T
    # Over-fetch by the number of duplicate ids so that k distinct ids remain.
    fetch_k = min(
        k + len(candidates.ids) - len(set(candidates.ids.tolist())), len(candidates.ids)
    )
    chunk_size = max(1, WORKING_VALUES // len(candidates.ids))
    for start in range(0, len(queries.ids), chunk_size):
        chunk = _Block(*(values[start : start + chunk_size] for values in queries))
        estimates = (chunk.codes.astype(exact_dtype) @ candidate_codes) * np.outer(
            chunk.scales, candidates.scales
        )
        error_bounds = np.outer(
            chunk.norms + chunk.errors, candidates.errors
        ) + np.outer(chunk.errors, candidates.norms)
        is_self_match = np.equal.outer(chunk.ids, candidates.ids)
        cutoffs = np.partition(
            np.where(is_self_match, -np.inf, estimates - error_bounds), -fetch_k, axis=1
        )[:, [-fetch_k]]
        rescore_mask = ~(is_self_match | (estimates + error_bounds < cutoffs))
        top_k = [
            _exact_top_k(vector, candidates, np.flatnonzero(row), fetch_k)
            for vector, row in zip(chunk.vectors, rescore_mask)
        ]
        yield chunk.ids, *zip(*top_k)


def _exact_top_k(
    query: np.ndarray, candidates: _Block, indices: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ids and their exact scores. Products are summed in order, so equal vectors tie across tiles."""
    ids = candidates.ids[indices]
    scores = np.cumsum(candidates.vectors[indices] * query, axis=1)[:, -1]
    order = np.lexsort((ids, -scores))[:limit]
    return ids[order], scores[order]


def _merge_lists(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[Columns]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    merged = (
        (query_id, *_merge_top_k(hit_lists, k))
        for query_id, hit_lists in groupby(rows, itemgetter(0))
    )
    while chunk := list(islice(merged, QUERIES_PER_BATCH)):
        yield list(zip(*chunk))


def _merge_top_k(hit_lists: Iterator[tuple], k: int) -> tuple[list[int], list[float]]:
    """Merge one query's sorted hit lists in chunks and return the top ``k`` distinct ids and their scores."""
    top_k: dict[int, float] = {}
    while chunk := [
        zip(ids, scores) for _, ids, scores in islice(hit_lists, LISTS_PER_MERGE)
    ]:
        merged = heapq.merge(top_k.items(), *chunk, key=lambda hit: (-hit[1], hit[0]))
        top_k = {}
        for vec_id, score in merged:
            if len(top_k) == k:
                break
            top_k.setdefault(vec_id, score)
    return list(top_k), list(top_k.values())
