"""Mix possibly overlapping sources according to target weights.

Word counts are aggregated by membership pattern, the set of sources a document belongs to. A minimum-cost flow
allocates words from each pattern to each source. A pattern's documents are then arranged in a seeded order, repeated
up to the repeat limit, and its sources are assigned consecutive intervals of that sequence.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.quotas import (
    SourcePattern,
    Source,
    compute_capped_targets,
    solve_min_cost_flow,
)
from larder.llm.tasks import repartition_small_input, sanitize_text
from larder.operators.numbering import with_cumulative_offsets
from larder.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_PATTERNS = 50_000

# Weights by source, or a function computing them from the observed sources (sorted by code point, nulls last).
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

_INTERVAL_FIELDS = {
    "source": pa.string(),
    "source_size": pa.int64(),
    "target": pa.float64(),
}
_PLAN_SCHEMA = pa.schema(
    {
        "pattern": pa.string(),
        "pattern_start": pa.int64(),
        "pattern_size": pa.int64(),
        "stretches": pa.list_(
            pa.struct({**_INTERVAL_FIELDS, "from": pa.int64(), "to": pa.int64()})
        ),
    }
)


def plan_mix(
    docs: DataFrame,
    sources: Column,
    weights: Weights,
    passes: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    max_patterns: int = MAX_PATTERNS,
) -> DataFrame:
    """Compute how many copies of each document to sample for a mix of ``passes`` times the corpus word count.

    ``sources`` is an array of the sources a row belongs to. Null is a valid source, and sources without a weight
    are not sampled. The result has ``doc_id``, ``pattern``, ``seed``, ``size`` in words, ``copies`` (at most
    ``max_repeats``) and ``shares``, which holds the size, target and sampled copies for each of the document's sources.
    Documents are never split, so a source with a single pattern misses its target by at most half a document.

    Rows with null text, no words or no sources are never sampled. Rows with the same id and pattern are sampled
    as one document, and other columns are ignored. The mix is deterministic for a given seed, regardless of
    partitioning. More than ``max_patterns`` patterns raise ``ValueError``, bounding the data collected and broadcast.
    """
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN))
    texts = repartition_small_input(
        docs.select(
            "doc_id", _membership_pattern(sources), sanitize_text().alias("text")
        )
    )
    doc_sizes = materialize(
        texts.groupBy("doc_id", "pattern").agg(F.sum(word_count).alias("size"))
    )
    pattern_sizes = dict(
        doc_sizes.groupBy("pattern")
        .agg(F.sum("size"))
        .orderBy("pattern")
        .take(max_patterns + 1)
    )
    if len(pattern_sizes) > max_patterns:
        raise ValueError(f"The sources overlap in more than {max_patterns} ways.")
    plan = docs.sparkSession.createDataFrame(
        _compute_intervals(pattern_sizes, weights, passes, max_repeats)
    )

    hashed_docs = doc_sizes.withColumn("draw", _sampling_hash(F.lit(seed)))
    doc_offsets = with_cumulative_offsets(
        hashed_docs, ["pattern", "draw", "doc_id"], F.col("size"), "offset"
    )

    def count_copies_before(position: Column) -> Column:
        """Count the copies of a document whose midpoint precedes ``position``, calculating in half-word units."""
        midpoint = 2 * (F.col("offset") - F.col("pattern_start")) + F.col("size")
        period = 2 * F.col("pattern_size")
        return F.when(
            F.col("size") > 0,
            F.call_function("div", 2 * position - midpoint + period - 1, period),
        ).otherwise(0)

    def build_share(interval: Column) -> Column:
        copies = count_copies_before(interval["to"]) - count_copies_before(
            interval["from"]
        )
        return F.struct(
            *[interval[name].alias(name) for name in _INTERVAL_FIELDS],
            copies.alias("copies"),
        )

    return doc_offsets.join(F.broadcast(plan), "pattern").select(
        "doc_id",
        "pattern",
        F.lit(seed).alias("seed"),
        "size",
        count_copies_before(F.coalesce(F.array_max("stretches.to"), F.lit(0))).alias(
            "copies"
        ),
        F.transform("stretches", build_share).alias("shares"),
    )


def apply_mix(docs: DataFrame, sources: Column, plan: DataFrame) -> DataFrame:
    """Emit each row of ``docs`` unchanged, as many times as ``plan`` specifies. The plan must use the same ``sources``.

    Within a pattern, documents up to a cutoff in the seeded order get one extra copy. The plan therefore reduces
    to one cutoff per pattern, which is broadcast to avoid shuffling the text.
    """
    sort_key = F.struct(_sampling_hash(F.col("seed")).alias("draw"), "doc_id")
    by_pattern = plan.filter(F.col("size") > 0).groupBy("pattern", "seed")
    cutoffs = by_pattern.agg(
        F.max(F.struct("copies", sort_key.alias("place"))).alias("last")
    )
    copies = F.col("last.copies").cast("int") - (sort_key > F.col("last.place")).cast(
        "int"
    )
    packed = docs.filter(sanitize_text().rlike(WORD_PATTERN)).select(
        F.struct("*").alias("row"), "doc_id", _membership_pattern(sources)
    )
    return packed.join(F.broadcast(cutoffs), "pattern").select(
        F.inline(F.array_repeat("row", copies))
    )


def _sampling_hash(seed: Column) -> Column:
    return F.xxhash64("doc_id", seed)


def _membership_pattern(sources: Column) -> Column:
    sorted_sources = F.array_sort(
        F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
    )
    return F.to_json(sorted_sources).alias("pattern")


def _compute_intervals(
    pattern_sizes: Mapping[str, int], weights: Weights, passes: float, max_repeats: int
) -> pa.Table:
    """Compute each pattern's start offset and per-source intervals, in the order of ``pattern_sizes``."""
    patterns: dict[str, SourcePattern] = {
        key: tuple(json.loads(key)) for key in pattern_sizes
    }
    source_sizes: Counter[Source] = Counter()
    for key, pattern in patterns.items():
        source_sizes.update(dict.fromkeys(pattern, pattern_sizes[key]))
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    targets = compute_capped_targets(
        source_sizes, weights, passes * sum(pattern_sizes.values()), max_repeats
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flow = solve_min_cost_flow(
        {patterns[key]: size for key, size in pattern_sizes.items()},
        quotas,
        max_repeats,
    )

    rows = []
    for (key, pattern), start in zip(
        patterns.items(), accumulate(pattern_sizes.values(), initial=0)
    ):
        bounds = pairwise(
            accumulate((flow[source].get(pattern, 0) for source in pattern), initial=0)
        )
        intervals = [
            (source, source_sizes[source], targets[source], *span)
            for source, span in zip(pattern, bounds)
        ]
        rows.append(
            dict(zip(_PLAN_SCHEMA.names, [key, start, pattern_sizes[key], intervals]))
        )
    return pa.Table.from_pylist(rows, _PLAN_SCHEMA)
