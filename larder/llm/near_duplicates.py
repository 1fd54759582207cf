"""Near-duplicate detection: generate candidates with an LSH forest, then verify them on full shingle sets.

1. Deduplicate documents with identical shingle sets.
2. Group sets into neighbourhoods, the connected components of the candidate graph. Edges come from the forest, or
   from ``rare_shingles`` where its buckets are oversized. Most sets have no candidates and need no further work.
3. Compute exact results within each neighbourhood, including pairs the forest missed. Small neighbourhoods are
   compared in a single block, and large ones are split into blocks as described in ``crowds``.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import equal_key_slices
from larder.llm.crowds import (
    assign_blocks,
    strays_with_every_block,
    prune_unmatchable_members,
)
from larder.llm.forest import SIGNATURE_FIELDS, search_forest, compute_signatures
from larder.llm.links import spanning_edges, with_component_ids
from larder.llm.rare_shingles import build_rare_shingle_edges
from larder.llm.shingles import hash_shingle_set, iter_shingle_sets, find_similar_pairs
from larder.llm.tasks import (
    Columns,
    map_cells,
    repartition_small_input,
    sanitize_text,
    with_kernel_columns,
)
from larder.operators.graph import connected_components
from larder.operators.rows import top_n_per_key, union_all
from larder.operators.skew import join_lookup
from larder.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = Fraction(4, 5)

# Approximate block capacity. Each set uses one slot, plus one per SHINGLES_PER_SLOT shingles.
BLOCK_SLOTS = 600
SHINGLES_PER_SLOT = 1000

_SKETCHES_SCHEMA = pa.schema(
    {"n_shingles": pa.int64(), "digest": pa.binary(), **SIGNATURE_FIELDS}
)
_EDGES_SCHEMA = pa.schema({"source": pa.binary(), "target": pa.binary()})


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: Fraction = THRESHOLD,
    block_slots: int = BLOCK_SLOTS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` marks rows with that id.

    Two documents are linked if the Jaccard similarity of their word shingles is at least ``threshold``. Text is split
    on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text shorter than
    ``shingle_words`` yields one shingle; one that is null or has no words yields none and never matches. Rows with
    duplicate ids are each compared on their own text, rows with a null id are dropped, and other columns are ignored.
    """

    def compute_sketches(texts: pa.Array) -> Columns:
        sets = list(iter_shingle_sets(texts, shingle_words))
        return (
            list(map(len, sets)),
            [
                hash_shingle_set(shingles) if len(shingles) else None
                for shingles in sets
            ],
            *compute_signatures(sets),
        )

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).filter(F.col("doc_id").isNotNull())
    sketches = materialize(
        with_kernel_columns(
            repartition_small_input(texts),
            F.col("text"),
            compute_sketches,
            _SKETCHES_SCHEMA,
        ).drop("text")
    )
    distinct_sketches = materialize(
        top_n_per_key(
            sketches.dropna(subset="digest"), ["digest"], ["doc_id"], 1, "rank"
        )
    )
    lsh_edges, unresolved = search_forest(distinct_sketches, float(threshold))
    fallback_edges = build_rare_shingle_edges(
        texts.join(unresolved, "doc_id", "left_semi"), shingle_words, threshold
    )
    members = _build_neighbourhoods(
        lsh_edges.unionByName(fallback_edges), distinct_sketches, texts, block_slots
    )
    components = _exact_components(members, shingle_words, threshold, block_slots)
    grouped = with_component_ids(
        sketches.select("doc_id", "n_shingles", "digest"),
        "digest",
        components,
        "component_id",
    )
    return grouped.drop("digest").withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` marks as ``kept``, with all their columns.

    Rows sharing a retained id are deduplicated to the first row ordered by text, nulls last.
    """
    by_id = near_duplicate_groups(docs, shingle_words, threshold).groupBy("doc_id")
    dropped_ids = materialize(
        by_id.agg(F.bool_or("kept").alias("kept")).filter(~F.col("kept"))
    )
    packed = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long")
    ).filter(F.col("doc_id").isNotNull())
    retained_docs = packed.join(dropped_ids, "doc_id", "left_anti")
    return top_n_per_key(
        retained_docs, ["doc_id"], [F.col("row.text").asc_nulls_last()], 1, "rank"
    ).select("row.*")


def _build_neighbourhoods(
    edges: DataFrame, distinct_sketches: DataFrame, texts: DataFrame, block_slots: int
) -> DataFrame:
    """Materialize the sets that have candidates, with their text, ``neighbourhood`` and its number of ``blocks``."""
    neighbourhoods = connected_components(edges).toDF("doc_id", "neighbourhood")
    slots = (1 + F.col("n_shingles") / SHINGLES_PER_SLOT).alias("slots")
    members = materialize(
        neighbourhoods.join(
            distinct_sketches.select("doc_id", "digest", "n_shingles", slots), "doc_id"
        )
    )
    block_counts = members.groupBy("neighbourhood").agg(
        F.ceil(F.sum("slots") / block_slots).alias("blocks")
    )
    joined = join_lookup(
        members,
        materialize(block_counts.filter(F.col("blocks") > 1)),
        ["neighbourhood"],
        spread_by=["doc_id"],
    )
    return materialize(texts.join(joined.fillna({"blocks": 1}), "doc_id"))


def _exact_components(
    members: DataFrame, shingle_words: int, threshold: Fraction, block_slots: int
) -> DataFrame:
    """Map each linked set's digest (``node``) to its exact connected ``component`` within its neighbourhood."""

    def verify_blocks(*block_dfs: DataFrame) -> DataFrame:
        cell = F.xxhash64("neighbourhood", "block").alias("cell")
        cells = union_all(df.select(cell, "text") for df in block_dfs)
        return map_cells(
            cells,
            lambda batch: _verify_edges(batch, shingle_words, threshold),
            _EDGES_SCHEMA,
        )

    single_block = members.filter("blocks = 1").withColumn("block", F.lit(0))
    multi_block = members.filter("blocks > 1")
    if multi_block.isEmpty():
        return connected_components(verify_blocks(single_block))
    multi_block = prune_unmatchable_members(multi_block, shingle_words, threshold)
    initial_components = connected_components(
        verify_blocks(single_block, assign_blocks(multi_block))
    )
    cross_block = strays_with_every_block(multi_block, initial_components, block_slots)
    if cross_block is None:
        return initial_components
    return connected_components(
        initial_components.toDF("source", "target").unionByName(
            verify_blocks(cross_block)
        )
    )


def _verify_edges(
    batch: pa.RecordBatch, shingle_words: int, threshold: Fraction
) -> Iterator[Columns]:
    sets = list(iter_shingle_sets(batch["text"], shingle_words))
    pairs = [
        np.add(find_similar_pairs(sets[rows], threshold), rows.start)
        for rows in equal_key_slices(batch["cell"].to_numpy())
    ]
    yield spanning_edges(
        np.array([hash_shingle_set(shingles) for shingles in sets], object),
        *np.hstack(pairs),
    )
