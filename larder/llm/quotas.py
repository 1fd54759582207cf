"""Compute per-source word quotas and allocate document words to fill them. All inputs are small aggregates."""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None

# The sources that a document belongs to.
SourcePattern = tuple[Source, ...]

# Number of times the per-word cost increases within one pass over a pattern, so that patterns are sampled evenly.
COST_STEPS_PER_PASS = 8


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Split ``total`` by weight, capping each source at ``max_repeats`` times its size and reallocating the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_budget = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            remaining_budget * positive_weights[source] / remaining_weight,
            max_repeats * sizes[source],
        )
        targets[source], remaining_budget, remaining_weight = (
            float(target),
            remaining_budget - target,
            remaining_weight - positive_weights[source],
        )
    return targets


def solve_min_cost_flow(
    capacities: Mapping[SourcePattern, int],
    quotas: Mapping[Source, int],
    max_repeats: int,
) -> dict[Source, dict[SourcePattern, int]]:
    """Allocate words from patterns to sources, filling the quotas as far as possible with minimal repetition.

    Words flow from patterns to their sources, and each successive slice of a pattern costs more than the last.
    All other arcs have zero cost, so any path from the cheapest remaining slice is a shortest augmenting path.
    Saturating the slices in cost order is therefore the successive shortest path algorithm.
    """
    flow: dict[Source, dict[SourcePattern, int]] = {
        source: defaultdict(int) for source in quotas
    }
    unmet_demand = dict(quotas)
    active_patterns = dict(capacities)
    for step in range(max_repeats * COST_STEPS_PER_PASS):
        for pattern, size in list(active_patterns.items()):
            supply = (
                size * (step + 1) // COST_STEPS_PER_PASS
                - size * step // COST_STEPS_PER_PASS
            )
            while supply and (
                pushed_flow := _augment_flow(pattern, supply, flow, unmet_demand)
            ):
                supply -= pushed_flow
            if supply:
                del active_patterns[pattern]
    return {source: dict(allocation) for source, allocation in flow.items()}


def _augment_flow(
    start_pattern: SourcePattern,
    supply: int,
    flow: dict[Source, dict[SourcePattern, int]],
    unmet_demand: dict[Source, int],
) -> int:
    """Push flow to a source with unmet demand, rerouting via saturated sources if needed, and return the amount."""
    queue = deque(
        [(start_pattern, source)]
        for source in sorted(start_pattern, key=unmet_demand.get, reverse=True)
    )
    visited = set(start_pattern)
    while queue:
        path = queue.popleft()
        _, last_source = path[-1]
        if unmet_demand[last_source]:
            reverse_arcs = [
                (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
            ]
            pushed_flow = min(
                supply,
                unmet_demand[last_source],
                *(flow[source][pattern] for pattern, source in reverse_arcs),
            )
            for pattern, source in path:
                flow[source][pattern] += pushed_flow
            for pattern, source in reverse_arcs:
                flow[source][pattern] -= pushed_flow
            unmet_demand[last_source] -= pushed_flow
            return pushed_flow
        for pattern, word_count in flow[last_source].items():
            next_sources = [
                source for source in pattern if word_count and source not in visited
            ]
            visited.update(next_sources)
            queue.extend([*path, (pattern, source)] for source in next_sources)
    return 0
