"""Exact set similarity join that avoids an all-pairs comparison within each block.

Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection") with multi-element
signatures. Two similar sets can differ in only a few elements, so when elements are sorted by ascending
frequency, their first shared elements fall in a short prefix of both sets. Each set emits one signature per
combination of prefix elements, and only sets that share a signature are compared. A combination of rare
elements is far more selective than the single element used by the classic prefix filter.

Large sets would produce too many combinations. Their elements are instead hash-partitioned into slices, and
each signature hashes a whole slice. The slice count exceeds the maximum symmetric difference of two similar
sets, so at least one slice is identical in both.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.skew import pair_join

# Maps maximum set size to elements per signature. The number of combinations grows quickly with set size,
# so larger sets use shorter signatures, and the largest use slice signatures instead.
SIGNATURE_LENGTHS = {12: 4, 30: 3, 100: 2}
MIN_SLICED_SIZE = max(SIGNATURE_LENGTHS) + 1

# Slice counts are powers of this factor (rounded up), so sets of similar size are partitioned the same way.
SLICE_GROWTH = 1.25


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of sets in the same block with a Jaccard similarity of at least ``threshold``.

    ``sets`` is a materialized DataFrame with a unique ``set_no``, a ``block`` and ascending, distinct ``codes``.
    The result has ``block``, ``codes_a``, ``codes_b``, ``shared`` (the intersection size) and ``similarity``.
    """
    size = F.size("codes")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    overlap_ratio = threshold / (1 + threshold)

    # The smaller set of a pair determines the signature scheme and can have fewer unmatched elements.
    # The larger set emits signatures for every scheme that a matching set could use.
    min_match_size = _ceil_fraction(threshold, size)
    is_sliced = size >= MIN_SLICED_SIZE
    own_tier = _slice_tier(size, threshold)
    own_length = _signature_length(size, threshold)
    own_slack = size - _ceil_fraction(2 * overlap_ratio, size)
    match_sizes = F.sequence(min_match_size, F.least(size, F.lit(MIN_SLICED_SIZE - 1)))
    lengths = F.array_distinct(
        F.transform(
            match_sizes, lambda match_size: _signature_length(match_size, threshold)
        )
    )
    tiers = F.sequence(
        _slice_tier(F.greatest(min_match_size, F.lit(MIN_SLICED_SIZE)), threshold),
        own_tier,
    )
    smaller_set_signatures = _union_signatures(
        _build_combination_signatures(
            sets.filter(~is_sliced), F.array(own_length), own_slack
        ),
        _build_slice_signatures(
            sets.filter(is_sliced),
            F.array(own_tier),
            _max_symmetric_difference(size, threshold) + 1,
        ),
        "a",
    )
    larger_set_signatures = _union_signatures(
        _build_combination_signatures(
            sets.filter(min_match_size < MIN_SLICED_SIZE),
            lengths,
            size - min_match_size,
        ),
        _build_slice_signatures(sets.filter(is_sliced), tiers, F.col("slice_count")),
        "b",
    )

    min_overlap = _ceil_fraction(overlap_ratio, size_a + size_b)
    candidates = (
        pair_join(smaller_set_signatures, larger_set_signatures, ["signature"])
        .filter(F.struct(size_a, "set_a") < F.struct(size_b, "set_b"))
        .filter(
            (size_a - F.col("skipped_a") >= min_overlap)
            & (size_b - F.col("skipped_b") >= min_overlap)
        )
        .select("set_a", "set_b", "size_a", "size_b")
        .distinct()
    )
    sets_a = sets.select(
        F.col("set_no").alias("set_a"), "block", F.col("codes").alias("codes_a")
    )
    sets_b = sets.select(
        F.col("set_no").alias("set_b"), F.col("codes").alias("codes_b")
    )
    overlap = F.col("shared")
    return (
        candidates.join(sets_a, "set_a")
        .join(sets_b, "set_b")
        .withColumn("shared", F.size(F.array_intersect("codes_a", "codes_b")))
        .filter(overlap >= min_overlap)
        .select(
            "block",
            "codes_a",
            "codes_b",
            overlap,
            (overlap / (size_a + size_b - overlap)).alias("similarity"),
        )
    )


def _ceil_fraction(ratio: Fraction, count: Column) -> Column:
    """Return ``ceil(ratio * count)`` as an integer column."""
    return F.ceil(count * ratio.numerator / ratio.denominator).cast("int")


def _signature_length(size: Column, threshold: Fraction) -> Column:
    """Return a set's signature length, capped at its minimum overlap with a similar set of the same size."""
    length_cases = [
        F.when(size <= max_size, length)
        for max_size, length in SIGNATURE_LENGTHS.items()
    ]
    return F.least(
        F.coalesce(*length_cases), _ceil_fraction(2 * threshold / (1 + threshold), size)
    )


def _max_symmetric_difference(size: Column, threshold: Fraction) -> Column:
    """Return an upper bound on a set's symmetric difference with a similar set of equal or greater size."""
    return _ceil_fraction((1 - threshold) / threshold, size)


def _slice_tier(size: Column, threshold: Fraction) -> Column:
    """Return a ``SLICE_GROWTH`` exponent whose slice count exceeds the maximum symmetric difference with a margin."""
    return (
        F.ceil(F.log(SLICE_GROWTH, _max_symmetric_difference(size, threshold) + 1)) + 1
    )


def _build_slice_signatures(sets: DataFrame, tiers: Column, count: Column) -> DataFrame:
    """Hash each of a set's ``count`` largest slices per tier together with its block."""
    df = sets.withColumn("tier", F.explode(tiers))
    df = df.withColumn(
        "slice_count", F.ceil(F.pow(F.lit(SLICE_GROWTH), "tier")).cast("int")
    )

    def build_slice_struct(slice_index: Column) -> Column:
        codes = F.filter(
            "codes",
            lambda code: F.pmod(F.hash(code), F.col("slice_count")) == slice_index,
        )
        return F.struct(
            F.size(codes),
            F.xxhash64("block", "tier", slice_index, codes).alias("signature"),
        )

    sorted_slices = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.col("slice_count") - 1), build_slice_struct),
        asc=False,
    )
    signature = F.explode(F.slice(sorted_slices, 1, count)["signature"])
    return df.withColumn("signature", signature).withColumn("skipped", F.lit(0))


def _build_combination_signatures(
    sets: DataFrame, lengths: Column, slack: Column
) -> DataFrame:
    """Hash the block with each combination of ``length`` elements that skips at most ``slack`` other elements."""
    df = sets.select(
        "set_no",
        "codes",
        slack.alias("slack"),
        F.xxhash64("block").alias("signature"),
        F.lit(0).alias("skipped"),
        F.explode(lengths).alias("length"),
    )
    for position in range(max(SIGNATURE_LENGTHS.values())):
        needs_element = F.col("length") > position
        skip_counts = F.sequence(
            "skipped", F.when(needs_element, F.col("slack")).otherwise(F.col("skipped"))
        )
        element = F.when(needs_element, F.get("codes", F.col("skipped") + position))
        df = df.withColumn("skipped", F.explode(skip_counts)).withColumn(
            "signature", F.xxhash64("signature", element)
        )
    return df


def _union_signatures(choices: DataFrame, slices: DataFrame, side: str) -> DataFrame:
    columns = ["signature", "set_no", F.size("codes"), "skipped"]
    signatures = choices.select(columns).union(slices.select(columns))
    return signatures.toDF(
        "signature", f"set_{side}", f"size_{side}", f"skipped_{side}"
    )
