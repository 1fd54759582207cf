"""SimHash fingerprinting and near-duplicate clustering by Hamming distance."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import mix64, text_slices, hash_words
from larder.llm.links import spanning_edges, with_component_ids
from larder.llm.tasks import Columns, map_cells, sanitize_text, with_kernel_columns
from larder.operators.graph import connected_components
from larder.operators.skew import join_lookup
from larder.scratch import materialize

BITS = 64
MAX_HAMMING_DISTANCE = 3
NUM_BLOCKS = 5

# Short words tend to be common, so terms are weighted by byte length, capped at this value.
FULL_WEIGHT_BYTES = 8

# Larger buckets are split into parts of about this many fingerprints; each pair of parts is compared in one task.
PART_SIZE = 1024

# Each term is packed into one integer for sorting: text index, word hash and word length.
_TEXT_BITS, _LENGTH_BITS = 10, 4
_SIGNS_OF_BYTE = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
)
_EDGES_SCHEMA = pa.schema({"source": pa.int64(), "target": pa.int64()})


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add or replace ``output_col`` with the 64-bit SimHash of the full text, as a long.

    Each distinct ASCII-lowercased word adds its weight to the bits set in its hash and subtracts it from the rest.
    The weight is its capped byte length times ``1 + floor(log2(count))``. No corpus statistics are used, so
    fingerprints are stable across runs. Tied bits are 0. Null text and text with no words get fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        fingerprints = np.zeros(len(texts), np.int64)
        for rows in text_slices(texts, 1 << _TEXT_BITS):
            fingerprints[rows] = _compute_simhash(texts[rows])
        return [fingerprints]

    return with_kernel_columns(
        docs,
        sanitize_text(text_col),
        compute_fingerprints,
        pa.schema({output_col: pa.int64()}),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def cluster_fingerprints(
    df: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    blocks: int = NUM_BLOCKS,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in each connected component of near-duplicates.

    Rows are connected when their ``fingerprint`` values are within Hamming distance ``radius``. The bits are split
    into ``blocks`` blocks, of which such a pair shares at least ``blocks - radius``. There is one hash table for each
    such choice of leading blocks, so comparing only within buckets gives no false negatives. More blocks mean more
    tables and smaller buckets. Fingerprints are deduplicated before bucketing, a null fingerprint forms a singleton
    cluster, and duplicate rows are preserved. ``df`` is read more than once, so pass a materialized DataFrame.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            "There must be more blocks than the radius, and no more than bits."
        )
    fingerprint = F.col("fingerprint")
    buckets = [
        F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask))
        for mask in _table_masks(radius, blocks)
    ]
    entries = (
        df.select(fingerprint)
        .dropna()
        .distinct()
        .withColumn("bucket", F.explode(F.array(*buckets)))
    )
    large_buckets = (
        entries.groupBy("bucket")
        .agg(F.ceil(F.count("*") / part_size).alias("parts"))
        .filter("parts > 1")
    )
    with_part_counts = join_lookup(
        entries, materialize(large_buckets), ["bucket"], spread_by=["fingerprint"]
    ).fillna({"parts": 1})

    part_id = F.pmod(F.xxhash64(fingerprint), F.col("parts"))
    paired = with_part_counts.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    cell = F.hash("bucket", F.least(part_id, "other"), F.greatest(part_id, "other"))
    edges = map_cells(
        paired.select(cell.alias("cell"), fingerprint),
        lambda batch: _find_near_duplicate_edges(batch, radius),
        _EDGES_SCHEMA,
    )
    return with_component_ids(
        df, "fingerprint", connected_components(edges.distinct()), "class_id"
    )


def _compute_simhash(texts: pa.Array) -> np.ndarray:
    words = hash_words(texts)
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint64), np.diff(words.bounds)
    )
    lengths = np.minimum(words.lengths, FULL_WEIGHT_BYTES).astype(np.uint64)
    packed = (
        text_indices << BITS - _TEXT_BITS
        | words.hashes >> _TEXT_BITS + _LENGTH_BITS << _LENGTH_BITS
        | lengths
    )
    terms, counts = np.unique(packed, return_counts=True)
    weights = (terms & (1 << _LENGTH_BITS) - 1) * (1 + np.floor(np.log2(counts)))
    row_starts = (terms >> BITS - _TEXT_BITS).astype(np.int64) * 256
    term_bytes = mix64(terms << _TEXT_BITS).view(np.uint8).reshape(-1, 8)
    # Sum the weights by value for each hash byte first, which takes an eighth of the work of summing per bit.
    histograms = [
        np.bincount(row_starts + byte, weights, 256 * len(texts)).reshape(-1, 256)
        for byte in term_bytes.T
    ]
    bit_scores = np.hstack([histogram @ _SIGNS_OF_BYTE for histogram in histograms])
    return np.packbits(bit_scores > 0, axis=1).view("<i8").ravel()


def _table_masks(radius: int, blocks: int) -> list[int]:
    """Return the bitmask that selects each hash table's leading blocks, as a signed long."""
    masks = [
        sum(1 << bit for bit in range(BITS) if bit * blocks // BITS in leading_blocks)
        for leading_blocks in combinations(range(blocks), blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_near_duplicate_edges(batch: pa.RecordBatch, radius: int) -> Iterator[Columns]:
    """Compare all pairs in each cell by increasing row offset and yield spanning edges for those within ``radius``."""
    cells = batch["cell"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    bits = fingerprints.view(np.uint64)
    rows = np.arange(len(cells))
    left = []
    right = []
    while len(rows):
        offset = len(left) + 1
        rows = rows[rows + offset < len(cells)]
        rows = rows[cells[rows] == cells[rows + offset]]
        left.append(rows[np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= radius])
        right.append(left[-1] + offset)
    yield spanning_edges(fingerprints, np.concatenate(left), np.concatenate(right))
