"""Prefix-filter candidate generation, with no false negatives, for shingle sets that the forest cannot separate.

All sets sort their shingles in the same global order, rarest first. The overlap of two sets is bounded by the
length of either suffix starting at their first shared shingle, so in a similar pair that shingle is in both
prefixes. Passages common to many texts sort last, and only link texts that contain little else.

A DataFrame of sets has ``doc_id``, ``size``, packed ``shingles`` and ``cell``, the key that groups sets for processing.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import to_byte_buffer, from_byte_buffer, equal_key_slices
from larder.llm.crowds import SHINGLES_PER_CELL
from larder.llm.links import spanning_edges
from larder.llm.shingles import iter_shingle_sets
from larder.llm.tasks import Columns, map_cells, with_kernel_columns
from larder.scratch import materialize

# Sentinel id and size for a set that cannot be the smaller one of a pair.
_NO_HUB = np.iinfo(np.int64).max

_SHINGLE_SETS_SCHEMA = pa.schema({"size": pa.int64(), "shingles": pa.binary()})
_PREFIX_SCHEMA = pa.schema(
    [
        ("cell", pa.int64()),
        ("doc_id", pa.int64()),
        *_SHINGLE_SETS_SCHEMA,
        ("largest_partners", pa.binary()),
    ]
)
_PARTIAL_AGGREGATES_SCHEMA = pa.schema(
    {
        "cell": pa.int64(),
        "sender": pa.int64(),
        "shingles": pa.binary(),
        "values": pa.binary(),
    }
)
_EDGES_SCHEMA = pa.schema({"source": pa.int64(), "target": pa.int64()})


def build_rare_shingle_edges(
    docs_df: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return (``source``, ``target``) edges that connect all document pairs with similarity of at least ``threshold``.

    Sets that share a prefix shingle are linked to one representative, the hub, which avoids enumerating pairs.
    """

    def compute_shingle_sets(texts: pa.Array) -> Columns:
        shingle_sets = list(iter_shingle_sets(texts, shingle_words))
        return list(map(len, shingle_sets)), [
            shingles.tobytes() for shingles in shingle_sets
        ]

    sets_df = with_kernel_columns(
        docs_df.select("doc_id", "text").distinct(),
        F.col("text"),
        compute_shingle_sets,
        _SHINGLE_SETS_SCHEMA,
    )
    sets_df = materialize(sets_df.drop("text")).filter(F.col("size") > 0)
    cell_count = (sets_df.agg(F.sum("size")).first()[0] or 0) // SHINGLES_PER_CELL + 1
    sets_df = sets_df.withColumn(
        "cell", F.pmod(F.xxhash64("doc_id", "shingles"), F.lit(cell_count))
    )
    prefixes_df = _map_with_shingle_aggregates(
        sets_df,
        cell_count,
        _unit_counts,
        np.add,
        lambda batch, doc_frequencies: _extract_prefixes(
            batch, doc_frequencies, threshold
        ),
        _PREFIX_SCHEMA,
    )
    return _map_with_shingle_aggregates(
        materialize(prefixes_df),
        cell_count,
        _hub_candidates,
        np.minimum,
        _build_hub_edges,
        _EDGES_SCHEMA,
    )


def _unit_counts(batch: pa.RecordBatch) -> np.ndarray:
    return np.ones((len(_unpack_int64(batch["shingles"])), 1), np.int64)


def _extract_prefixes(
    batch: pa.RecordBatch, doc_frequencies: np.ndarray, threshold: Fraction
) -> Columns:
    """Return each set's prefix shingles and, for each, the maximum size of a similar set that first overlaps there."""
    shingles = _unpack_int64(batch["shingles"])
    sizes = batch["size"].to_numpy()
    row_indices = _shingle_row_indices(batch)
    order = np.lexsort((shingles, doc_frequencies[:, 0], row_indices))
    suffix_lengths = np.cumsum(sizes)[row_indices] - np.arange(len(row_indices))
    in_prefix = (doc_frequencies[order, 0] > 1) & (
        suffix_lengths * threshold.denominator
        >= sizes[row_indices] * threshold.numerator
    )
    max_partner_sizes = (
        suffix_lengths
        + suffix_lengths * threshold.denominator // threshold.numerator
        - sizes[row_indices]
    )
    prefix_rows, starts = np.unique(row_indices[in_prefix], return_index=True)
    offsets = np.append(starts, in_prefix.sum()) * shingles.itemsize
    packed = [
        from_byte_buffer(values[in_prefix], offsets)
        for values in [shingles[order], max_partner_sizes]
    ]
    return (
        *(batch[name].take(prefix_rows) for name in ["cell", "doc_id", "size"]),
        *packed,
    )


def _hub_candidates(batch: pa.RecordBatch) -> np.ndarray:
    """Return the set's id and size for each shingle, or ``_NO_HUB`` where the set cannot be the hub.

    A hub must be able to be the smaller set of a similar pair, so its suffix must allow a partner of its own size.
    """
    candidates = np.column_stack(
        [batch["doc_id"].to_numpy(), batch["size"].to_numpy()]
    )[_shingle_row_indices(batch)]
    candidates[_unpack_int64(batch["largest_partners"]) < candidates[:, 1]] = _NO_HUB
    return candidates


def _build_hub_edges(batch: pa.RecordBatch, candidate_minima: np.ndarray) -> Columns:
    passes_size_filter = candidate_minima[:, 1] <= _unpack_int64(
        batch["largest_partners"]
    )
    endpoints = np.concatenate(
        [
            candidate_minima[passes_size_filter, 0],
            batch["doc_id"].to_numpy()[_shingle_row_indices(batch)[passes_size_filter]],
        ]
    )
    return spanning_edges(endpoints, *np.arange(len(endpoints)).reshape(2, -1))


def _map_with_shingle_aggregates(
    sets_df: DataFrame,
    cell_count: int,
    get_values: Callable[[pa.RecordBatch], np.ndarray],
    combine: np.ufunc,
    kernel: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``kernel`` to batches of sets, passing each shingle's values aggregated over all sets that contain it.

    Values are pre-aggregated so that a frequent shingle is shuffled only once per cell. The partial aggregates are
    then merged by hash range and shuffled back to their original cells.
    """

    def pre_aggregate(batch: pa.RecordBatch) -> Iterator[Columns]:
        for cell in (
            batch[cell_slice]
            for cell_slice in equal_key_slices(batch["cell"].to_numpy())
        ):
            shingles, values = _reduce_by_shingle(
                _unpack_int64(cell["shingles"]), get_values(cell), combine
            )
            hash_ranges, starts = np.unique(
                (shingles >> 32) * cell_count >> 32, return_index=True
            )
            bounds, senders = np.append(starts, len(shingles)), np.full(
                len(hash_ranges), cell["cell"][0].as_py()
            )
            yield hash_ranges, senders, *(
                from_byte_buffer(array, bounds * array[0].nbytes)
                for array in [shingles, values]
            )

    def merge_partials(partials: pa.RecordBatch) -> Iterator[Columns]:
        partial_shingles, (data, offsets) = _unpack_int64(
            partials["shingles"]
        ), to_byte_buffer(partials["values"])
        shingles, values = _reduce_by_shingle(
            partial_shingles,
            data.view(np.int64).reshape(len(partial_shingles), -1),
            combine,
        )
        merged_values = from_byte_buffer(
            values[np.searchsorted(shingles, partial_shingles)], offsets
        )
        yield partials["sender"], partials["cell"], partials["shingles"], merged_values

    def apply_kernel(batch: pa.RecordBatch) -> Iterator[Columns]:
        set_rows = batch.filter(batch["sender"].is_null())
        aggregate_rows = batch.filter(batch["sender"].is_valid())
        shingles = _unpack_int64(aggregate_rows["shingles"])
        order = np.argsort(shingles)
        lookup_indices = order[
            np.searchsorted(shingles[order], _unpack_int64(set_rows["shingles"]))
        ]
        yield kernel(
            set_rows,
            _unpack_int64(aggregate_rows["values"]).reshape(len(shingles), -1)[
                lookup_indices
            ],
        )

    aggregates_df = map_cells(
        map_cells(sets_df, pre_aggregate, _PARTIAL_AGGREGATES_SCHEMA),
        merge_partials,
        _PARTIAL_AGGREGATES_SCHEMA,
    )
    return map_cells(
        sets_df.unionByName(aggregates_df, allowMissingColumns=True),
        apply_kernel,
        schema,
    )


def _reduce_by_shingle(
    shingles: np.ndarray, values: np.ndarray, combine: np.ufunc
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(shingles)
    unique_shingles, starts = np.unique(shingles[order], return_index=True)
    return unique_shingles, combine.reduceat(values[order], starts)


def _unpack_int64(packed: pa.Array) -> np.ndarray:
    return to_byte_buffer(packed)[0].view(np.int64)


def _shingle_row_indices(batch: pa.RecordBatch) -> np.ndarray:
    return np.repeat(
        np.arange(batch.num_rows), np.diff(to_byte_buffer(batch["shingles"])[1]) // 8
    )
