"""Test generic operators against brute-force results, with hot keys split as they would be at scale."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from larder.operators import graph, similarity
from larder.operators.graph import connected_components, shortest_paths
from larder.operators.numbering import (
    number_rows,
    with_offsets_by_digest,
    with_cumulative_offsets,
)
from larder.operators.ordered import ScanSpec, scan_groups
from larder.operators.quantiles import compute_order_statistics
from larder.operators.similarity import find_similar_sets
from larder.operators.skew import (
    HOT_KEY_CONF_KEY,
    find_hot_keys,
    fits_broadcast,
    join_lookup,
    pair_join,
)
from larder.operators.together import count_distinct_lists, count_cooccurrences
from larder.scratch import materialize
from larder.session import overridden
from tests.building import make_df
from tests.comparing import assert_results_equal

with_large_data_settings = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    rng = Random(3)
    keys = [*["hot"] * 10, *[None] * 5, *"abcdefghijklmno"]
    return [
        (rng.choice(keys), position, rng.choice([None, None, rng.randrange(40)]))
        for position in range(150)
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    return make_df(spark, "key string, place long, value long", skewed_rows)


@pytest.fixture
def pairs_by_task(monkeypatch) -> list[Counter]:
    """Record output row counts per partition for each many-to-many join in the graph and similarity operators."""
    partition_counts = []

    def pair_join_spy(*args):
        joined_df = pair_join(*args)
        partition_counts.append(
            Counter(dict(joined_df.groupBy(F.spark_partition_id()).count().collect()))
        )
        return joined_df

    monkeypatch.setattr(graph, "pair_join", pair_join_spy)
    monkeypatch.setattr(similarity, "pair_join", pair_join_spy)
    return partition_counts


@with_large_data_settings
@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_propagates_values_across_slice_boundaries(skewed, skewed_rows, keys):
    value_col = F.col("value")
    position_col = F.col("place")
    spec = ScanSpec(
        {"before": value_col},
        {"after": value_col},
        {"so_far": position_col},
        {"total": position_col},
    )
    actual = scan_groups(skewed, keys, ["place"], spec).collect()
    assert len(actual) == len(skewed_rows)
    for row in actual:
        group = [
            (position, value)
            for key, position, value in skewed_rows
            if not keys or key == row.key
        ]
        preceding = [
            value
            for position, value in group
            if position < row.place and value is not None
        ]
        following = [
            value
            for position, value in group
            if position > row.place and value is not None
        ]
        assert (row.before, row.after) == (
            preceding[-1] if preceding else None,
            following[0] if following else None,
        )
        assert row.so_far == sum(
            position for position, _ in group if position <= row.place
        )
        assert row.total == sum(position for position, _ in group)


@with_large_data_settings
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how):
    lookup_df = make_df(
        spark,
        "key string, extra long",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("absent", 5)],
    )
    assert_results_equal(
        join_lookup(skewed, lookup_df, ["key"], spread_by=["place"], how=how),
        skewed.join(lookup_df, "key", how),
    )


@with_large_data_settings
def test_hot_key_is_distributed_across_partitions(spark, skewed):
    joined_df = join_lookup(
        skewed,
        make_df(spark, "key string", [("hot",)]),
        ["key"],
        spread_by=["place"],
        how="inner",
    )
    assert joined_df.select(F.spark_partition_id()).distinct().count() == 2
    assert find_hot_keys(skewed, ["place"]) is None


def test_pair_join_salts_larger_side_of_each_hot_key(spark):
    left_df = make_df(
        spark, "key string, one long", list(zip("a" * 30 + "b" * 2 + "cd", range(99)))
    )
    right_df = make_df(
        spark, "key string, other long", list(zip("a" * 2 + "b" * 30 + "ce", range(99)))
    )
    with overridden(spark, {HOT_KEY_CONF_KEY: "40"}):
        joined_df = pair_join(left_df, right_df, ["key"])
        assert_results_equal(joined_df, left_df.join(right_df, "key"))
        key_partitions = set(joined_df.select("key", F.spark_partition_id()).collect())
    assert Counter(key for key, _ in key_partitions) == {"a": 2, "b": 2, "c": 1}


def test_only_hot_keys_are_salted_and_bucket_count_scales_with_frequency(spark):
    df = make_df(spark, "key string", list(zip("a" * 40 + "b" * 11 + "c" * 10)))
    with overridden(spark, {"spark.sql.shuffle.partitions": "4"}):
        hot_keys = find_hot_keys(df, ["key"], limit=10)
    bucket_counts = dict(df.select("key", hot_keys.key_pieces).collect())
    assert bucket_counts["a"] >= bucket_counts["b"] > bucket_counts["c"] == 1


def test_broadcast_requires_known_small_table_size(spark, skewed):
    assert fits_broadcast(materialize(skewed))
    assert not fits_broadcast(spark.range(10**10))


@with_large_data_settings
def test_order_statistics_match_python_reference(skewed, skewed_rows):
    positions = {"middle": lambda count: F.ceil(count / 2), "last": lambda count: count}
    result_df = compute_order_statistics(skewed, ["key"], "value", positions)
    groups = {
        key: sorted(v for k, _, v in skewed_rows if k == key and v is not None)
        for key, _, _ in skewed_rows
    }
    expected = {
        (key, len(values), values[(len(values) - 1) // 2], values[-1])
        for key, values in groups.items()
        if values
    }
    assert set(result_df.collect()) == expected


@with_large_data_settings
def test_rows_are_numbered_without_gaps(skewed):
    numbered_df = number_rows(skewed, [F.desc("place")], "number")
    assert {(row.place, row.number) for row in numbered_df.collect()} == {
        (position, 150 - position) for position in range(150)
    }


@with_large_data_settings
def test_offsets_sum_weights_of_smaller_digests(skewed):
    df = skewed.select(F.md5(F.col("place").cast("string")).alias("digest"), "place")
    actual = sorted(
        with_offsets_by_digest(df, "digest", F.col("place"), "offset").collect()
    )
    assert [row.offset for row in actual] == list(
        accumulate((row.place for row in actual[:-1]), initial=0)
    )


@with_large_data_settings
def test_offsets_sum_weights_of_preceding_rows(skewed):
    actual = with_cumulative_offsets(
        skewed, ["place"], F.col("place"), "offset"
    ).collect()
    assert {row.place: row.offset for row in actual} == {
        position: sum(range(position)) for position in range(150)
    }


@with_large_data_settings
def test_counts_cooccurrences_in_short_and_long_lists(spark):
    lists = [[], [1], [2, 1], [1, 2], [3, 1, 2], list(range(400))]
    pairs = count_cooccurrences(
        count_distinct_lists(
            make_df(spark, "items array<long>", [(items,) for items in lists]), "items"
        )
    )
    expected = Counter(
        pair for items in lists for pair in combinations(sorted(items), 2)
    )
    assert {
        (first, second): count for first, second, count in pairs.collect()
    } == expected


@with_large_data_settings
@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_of_chain_star_and_cycle(spark, edges_per_task):
    chain = Random(5).sample(range(120), 120)
    star = [(200, leaf) for leaf in range(201, 260)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (300, 301),
        (301, 302),
        (302, 300),
        (301, 300),
        (400, 400),
    ]
    result_df = connected_components(
        make_df(spark, "source long, target long", edges), edges_per_task
    )
    components = [
        sorted(row[1])
        for row in result_df.groupBy("component").agg(F.collect_list("node")).collect()
    ]
    assert sorted(components) == [
        list(range(120)),
        list(range(200, 260)),
        [300, 301, 302],
        [400],
    ]


def test_shortest_paths_on_a_long_cycle_with_a_shortcut(spark):
    size = 21
    edges = [*((node, (node + 1) % size) for node in range(size)), (0, 5)]

    def reference_distance(source: int, target: int) -> int:
        return min((target - source) % size, -source % size + 1 + (target - 5) % size)

    result_df = shortest_paths(make_df(spark, "source long, target long", edges))
    assert sorted(result_df.collect()) == [
        (s, t, reference_distance(s, t))
        for s in range(size)
        for t in range(size)
        if s != t
    ]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1, 3)])
def test_similar_sets_match_brute_force_jaccard_across_set_sizes(spark, threshold):
    rng, sets = Random(7), set()
    for size in [1, 2, 3, 4, 5, 6, 9, 11, 12, 13, 15, 28, 31, 36, 95, 110, 170]:
        base_codes = rng.sample(range(500), size)
        for _ in range(14):
            retained_codes = rng.sample(base_codes, size - rng.randint(0, size // 5))
            added_codes = rng.sample(range(500), rng.randint(0, 1 + size // 8))
            sets.add((rng.choice("xxy"), frozenset(retained_codes + added_codes)))
    rows = [
        (set_no, block, sorted(codes)) for set_no, (block, codes) in enumerate(sets)
    ]
    actual = find_similar_sets(
        make_df(spark, "set_no long, block string, codes array<long>", rows), threshold
    ).collect()
    expected = [
        (block_a, sorted([sorted(codes_a), sorted(codes_b)]), len(codes_a & codes_b))
        for (block_a, codes_a), (block_b, codes_b) in combinations(sets, 2)
        if block_a == block_b
        and Fraction(len(codes_a & codes_b), len(codes_a | codes_b)) >= threshold
    ]
    assert len(expected) > 100
    assert sorted(
        (row.block, sorted([row.codes_a, row.codes_b]), row.shared) for row in actual
    ) == sorted(expected)


@with_large_data_settings
def test_paths_through_hub_are_distributed_across_partitions(spark, pairs_by_task):
    edges = [
        *((parent, 0) for parent in range(1, 41)),
        *((0, child) for child in range(41, 81)),
    ]
    result_df = shortest_paths(make_df(spark, "source long, target long", edges))
    two_hop_paths = [
        (parent, child, 2) for parent in range(1, 41) for child in range(41, 81)
    ]
    assert sorted(result_df.collect()) == sorted(
        [*((*edge, 1) for edge in edges), *two_hop_paths]
    )
    assert len(pairs_by_task[0]) == 2


@with_large_data_settings
def test_large_set_similarity_prunes_candidates_and_distributes_hot_signatures(
    spark, pairs_by_task
):
    rng = Random(8)
    sets = [sorted(rng.sample(range(300), 130)) for _ in range(200)]
    sets += [[*sets[0], extra] for extra in range(300, 305)]
    df = make_df(
        spark,
        "set_no long, block string, codes array<long>",
        [(n, "x", s) for n, s in enumerate(sets)],
    )
    assert (
        sorted(row.shared for row in find_similar_sets(df, Fraction(4, 5)).collect())
        == [130] * 15
    )
    assert len(pairs_by_task[0]) == 2 and pairs_by_task[0].total() < len(sets) ** 2
