"""Exact comparison of shingle sets in neighbourhoods that are too large for one task.

An oversized neighbourhood usually holds thousands of edits of one text, or texts that share one long passage.
Three steps keep the cost close to linear without missing a match:

1. Prune sets with so many private shingles that no other set can reach the similarity threshold.
2. Hash-partition the rest into blocks twice, with different seeds, and replicate the most representative sets to
   every block of the first partitioning. This connects the main component.
3. Compare only the strays (sets still outside the main component) against every block.

A members DataFrame has the columns ``doc_id``, ``digest``, ``text``, ``n_shingles``, ``slots`` (the block capacity
that the set uses), ``neighbourhood`` and ``blocks`` (the number of blocks in that neighbourhood).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import to_byte_buffer, from_byte_buffer
from larder.llm.shingles import iter_shingle_sets
from larder.llm.tasks import Columns, map_batches, map_cells
from larder.operators.rows import top_n_per_key
from larder.operators.skew import join_lookup
from larder.scratch import materialize

NUM_REPRESENTATIVE_SETS = 8
SHINGLES_PER_CELL = 1 << 20

# Sentinel owner for a shingle that occurs in more than one text.
_SHARED_OWNER = 0

_SHINGLE_OWNERS_SCHEMA = pa.schema(
    {"cell": pa.int64(), "shingles": pa.binary(), "owners": pa.binary()}
)
_COUNTS_SCHEMA = pa.schema({"owner": pa.int64(), "private": pa.int64()})


def prune_unmatchable_members(
    members: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Materialize the members that can still reach ``threshold``, with their ``private`` shingle count.

    A private shingle occurs in only one set, so it counts towards every union with that set but no intersection.
    A set's Jaccard similarity is therefore at most its shared shingle count divided by the smallest union possible
    in its neighbourhood.
    """
    with_owner = members.withColumn("owner", F.xxhash64("text"))
    with_counts = materialize(
        with_owner.join(
            _count_private_shingles(with_owner, shingle_words), "owner", "left"
        ).fillna({"private": 0})
    )
    size = F.col("n_shingles")
    num_private = F.col("private")
    minima = with_counts.groupBy("neighbourhood").agg(
        F.min(size).alias("min_size"), F.min(num_private).alias("min_private")
    )
    with_minima = join_lookup(
        with_counts, materialize(minima), ["neighbourhood"], spread_by=["doc_id"]
    )
    min_union = F.greatest(size + F.col("min_private"), num_private + F.col("min_size"))
    return materialize(
        with_minima.filter(
            (size - num_private) * threshold.denominator
            >= min_union * threshold.numerator
        )
    )


def assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member a ``block`` in each of two overlapping hash partitionings.

    The most representative members are also replicated to every block of the first partitioning.
    """
    block_ids = F.array(
        _hash_block_id("blocks", 0), F.col("blocks") + _hash_block_id("blocks", 1)
    )
    representatives = top_n_per_key(
        members,
        ["neighbourhood"],
        ["private", "doc_id"],
        NUM_REPRESENTATIVE_SETS,
        "rank",
    ).drop("rank")
    replicated = representatives.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return members.withColumn("block", F.explode(block_ids)).unionByName(replicated)


def strays_with_every_block(
    members: DataFrame, components: DataFrame, block_slots: int
) -> DataFrame | None:
    """Assign blocks that pair each set outside its neighbourhood's largest component with all other members.

    Return None if there are no such sets.
    """
    nodes = members.select("doc_id", "digest", "neighbourhood", "slots")
    with_component = nodes.join(components.toDF("digest", "group"), "digest", "left")
    with_component = materialize(
        with_component.withColumn("group", F.coalesce("group", "digest"))
    )
    component_sizes = with_component.groupBy("neighbourhood", "group").agg(
        F.sum("slots").alias("slots")
    )
    disconnected = component_sizes.groupBy("neighbourhood").agg(
        F.max_by("group", "slots").alias("main"),
        F.ceil((F.sum("slots") - F.max("slots")) / block_slots).alias("stray_blocks"),
    )
    disconnected = materialize(disconnected.filter(F.col("stray_blocks") > 0))
    if disconnected.isEmpty():
        return None
    flagged = join_lookup(
        with_component,
        disconnected,
        ["neighbourhood"],
        spread_by=["doc_id"],
        how="inner",
    )
    flagged = flagged.select(
        "digest", "stray_blocks", (F.col("group") != F.col("main")).alias("is_stray")
    )

    # In a stray_blocks x blocks grid, replicate every set down one column, and each stray also across one row.
    num_blocks = F.col("blocks")
    row_start = _hash_block_id("stray_blocks", 2) * F.col("blocks")
    column_blocks = F.sequence(
        _hash_block_id("blocks", 0), F.col("stray_blocks") * num_blocks - 1, num_blocks
    )
    row_blocks = F.when(
        F.col("is_stray"), F.sequence(row_start, row_start + num_blocks - 1)
    ).otherwise(F.array())
    return members.join(flagged, "digest").withColumn(
        "block", F.explode(F.array_union(column_blocks, row_blocks))
    )


def _hash_block_id(count: str, seed: int) -> Column:
    return F.pmod(F.xxhash64("digest", F.lit(seed)), F.col(count))


def _count_private_shingles(members: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles unique to each owner.

    Shingles are pre-aggregated so a common one is shuffled only once per batch, then partitioned by hash range.
    """
    cell_count = members.agg(F.sum("n_shingles")).first()[0] // SHINGLES_PER_CELL + 1

    def partition_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shingle_sets = list(iter_shingle_sets(batch["text"], shingle_words))
            repeated_owners = np.repeat(
                batch["owner"].to_numpy(), list(map(len, shingle_sets))
            )
            shingles, owners = _find_unique_owners(
                np.concatenate(shingle_sets), repeated_owners
            )
            cells, starts = np.unique(
                (shingles >> 32) * cell_count >> 32, return_index=True
            )
            offsets = np.append(starts, len(shingles)) * shingles.itemsize
            yield cells, from_byte_buffer(shingles, offsets), from_byte_buffer(
                owners, offsets
            )

    def count_by_owner(cells: pa.RecordBatch) -> Iterator[Columns]:
        _, owners = _find_unique_owners(
            *(
                to_byte_buffer(cells[name])[0].view(np.int64)
                for name in ["shingles", "owners"]
            )
        )
        yield np.unique(owners[owners != _SHARED_OWNER], return_counts=True)

    partial_counts = map_cells(
        map_batches(
            members.select("owner", "text"), partition_shingles, _SHINGLE_OWNERS_SCHEMA
        ),
        count_by_owner,
        _COUNTS_SCHEMA,
    )
    return partial_counts.groupBy("owner").agg(F.sum("private").alias("private"))


def _find_unique_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct, first_indices, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, owners[first_indices], _SHARED_OWNER)
