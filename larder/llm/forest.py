"""An LSH forest over MinHash signatures that generates candidate pairs of shingle sets.

Each tree encodes eight MinHash values of a set as a path of one-byte labels, and is stored as a sorted list of
those paths. Similar sets share long prefixes, so they sort close together in some tree. Sets that share a
three-label prefix form a region. Small regions are screened pairwise, and oversized ones fall back to exact search.
A pair with similarity 0.8 therefore has a false negative rate of about 1 in 10,000, however many sets resemble it.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import GOLDEN_RATIO, to_byte_buffer, from_byte_buffer, mix64
from larder.llm.tasks import Columns, map_batches
from larder.operators.skew import join_lookup
from larder.scratch import materialize
from larder.session import get_parallelism

NUM_PERMUTATIONS = 256
NUM_TREES = 16
MIN_DEPTH, MAX_DEPTH = 3, 8

# Regions with more sets than this are oversized and fall back to exact search.
REGION_SIZE = 32

# Drop pairs whose similarity, estimated from full signatures, is this many standard deviations below the threshold.
SCREEN_DEVIATIONS = 4

MIN_TASK_ENTRIES = 20_000
MAX_TASK_ENTRIES = 1_000_000
SHINGLES_PER_BATCH = 256

SIGNATURE_FIELDS = {"paths": pa.list_(pa.int64()), "screen": pa.binary()}

_MULTIPLIERS = (
    mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64) * GOLDEN_RATIO).astype(
        np.uint32
    )
    | 1
)
_EDGES_SCHEMA = pa.schema({"source": pa.int64(), "target": pa.int64()})


def compute_signatures(shingle_sets: Sequence[np.ndarray]) -> Columns:
    """Compute each set's path in every tree, and its 2-bit MinHash signature for screening candidate pairs."""
    minhashes = np.full(
        (len(shingle_sets), NUM_PERMUTATIONS), np.iinfo(np.uint32).max, np.uint32
    )
    for row, shingles in zip(minhashes, shingle_sets):
        values = shingles.astype(np.uint32)[:, None] | 1
        for start in range(0, len(values), SHINGLES_PER_BATCH):
            np.minimum(
                row,
                (values[start : start + SHINGLES_PER_BATCH] * _MULTIPLIERS).min(axis=0),
                out=row,
            )
    labels = mix64(minhashes.astype(np.uint64))
    paths = labels[:, : NUM_TREES * MAX_DEPTH].astype(np.uint8).view("<i8")
    sketches = np.packbits(np.hstack([labels & 0x100 > 0, labels & 0x200 > 0]), axis=1)
    row_offsets = np.arange(len(shingle_sets) + 1)
    return pa.LargeListArray.from_arrays(
        row_offsets * NUM_TREES, paths.ravel()
    ), from_byte_buffer(sketches, row_offsets * sketches.shape[1])


def search_forest(
    signatures: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate edges (``source``, ``target``) and the ``doc_id`` of each set that needs exact search.

    ``signatures`` is a materialized DataFrame of distinct sets, with ``doc_id`` and the ``compute_signatures``
    columns. The trees are range-partitioned evenly, so an oversized region can span many tasks. All sets in a region
    that is oversized or touches a partition boundary fall back to exact search. Any two sets in a region that may
    reach ``threshold`` either get an edge or both fall back.
    """
    num_entries = signatures.count() * NUM_TREES
    num_partitions = max(
        min(get_parallelism(signatures.sparkSession), num_entries // MIN_TASK_ENTRIES),
        num_entries // MAX_TASK_ENTRIES + 1,
    )
    entries = signatures.select(
        "doc_id", "screen", F.posexplode("paths").alias("tree", "path")
    )
    sort_keys = ["tree", "path", F.hash("doc_id", "tree")]
    forest = entries.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)

    # Different MinHash values still collide on two bits a quarter of the time.
    mismatch_rate = 0.75 * (1 - threshold)
    max_mismatches = NUM_PERMUTATIONS * mismatch_rate + SCREEN_DEVIATIONS * math.sqrt(
        NUM_PERMUTATIONS * mismatch_rate * (1 - mismatch_rate)
    )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        overlap: list[pa.RecordBatch] = []
        for batch in batches:
            window = pa.concat_batches([*overlap, batch])
            regions = _region_keys(window)
            if not overlap:
                first_region = regions[0]
            _, region_indices, region_sizes = np.unique(
                regions, return_inverse=True, return_counts=True
            )
            needs_exact_search = (region_sizes[region_indices] > REGION_SIZE) | (
                regions == first_region
            )
            yield _exact_search_rows(window.filter(needs_exact_search))
            yield _find_region_edges(
                window, np.flatnonzero(~needs_exact_search), max_mismatches
            )
            overlap = [window.slice(max(0, window.num_rows - REGION_SIZE))]
        if overlap:
            yield _exact_search_rows(window.filter(regions == regions[-1]))

    candidates = materialize(
        map_batches(forest, find_candidates, _EDGES_SCHEMA).distinct()
    )
    exact_search_ids = materialize(
        candidates.filter(F.col("target").isNull()).select(
            F.col("source").alias("doc_id")
        )
    )
    edges = candidates.filter(F.col("target").isNotNull())
    # Drop edges between two exact-search sets: they would only merge components that exact search can keep separate.
    for endpoint, other_endpoint in [("source", "target"), ("target", "source")]:
        flags = exact_search_ids.select(
            F.col("doc_id").alias(endpoint), F.lit(True).alias(f"{endpoint}_left_over")
        )
        edges = join_lookup(edges, flags, [endpoint], spread_by=[other_endpoint])
    return (
        edges.filter("source_left_over IS NULL OR target_left_over IS NULL").select(
            "source", "target"
        ),
        exact_search_ids,
    )


def _region_keys(entries: pa.RecordBatch) -> np.ndarray:
    prefixes = entries["path"].to_numpy().view(np.uint64) >> 8 * (MAX_DEPTH - MIN_DEPTH)
    return prefixes.astype(np.int64) * NUM_TREES + entries["tree"].to_numpy()


def _exact_search_rows(entries: pa.RecordBatch) -> Columns:
    return entries["doc_id"], pa.nulls(entries.num_rows)


def _find_region_edges(
    entries: pa.RecordBatch, rows: np.ndarray, max_mismatches: float
) -> Columns:
    regions = _region_keys(entries)
    left = []
    right = []
    sketches = (
        to_byte_buffer(entries["screen"])[0]
        .view(np.uint64)
        .reshape(len(regions), 2, -1)
    )
    for offset in range(1, REGION_SIZE):
        rows = rows[rows + offset < len(regions)]
        rows = rows[regions[rows] == regions[rows + offset]]
        diff_bits = sketches[rows] ^ sketches[rows + offset]
        left.append(
            rows[
                np.bitwise_count(diff_bits[:, 0] | diff_bits[:, 1]).sum(axis=1)
                <= max_mismatches
            ]
        )
        right.append(left[-1] + offset)
    endpoints = entries["doc_id"].to_numpy()[
        [np.concatenate(left), np.concatenate(right)]
    ]
    return endpoints.min(axis=0), endpoints.max(axis=0)
