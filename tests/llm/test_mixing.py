"""Tests for source mixing: per-source targets, min-cost flow against a brute-force search, and document sampling."""

from collections import Counter
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.llm.mixing import apply_mix, plan_mix
from larder.llm.queries import source_mix, plan_standard_mix
from larder.llm.quotas import (
    COST_STEPS_PER_PASS,
    compute_capped_targets,
    solve_min_cost_flow,
)
from tests.llm.brute_force import split_words
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)

PATTERNS = [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c"), ("a", "b", "c")]


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 60, "c": 500, "d": 0, "e": 9}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert compute_capped_targets(sizes, weights, 300, 2) == {
        "a": 20,
        "b": 120,
        "c": 160,
        "d": 0,
        "e": 0,
    }
    assert compute_capped_targets(sizes, weights, 9999, 2) == {
        "a": 20,
        "b": 120,
        "c": 1000,
        "d": 0,
        "e": 0,
    }


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.sampled_from(PATTERNS), min_size=1, max_size=3, unique=True),
    st.tuples(*[st.integers(0, 24)] * 3),
)
def test_solver_maximizes_flow_then_minimizes_cost(patterns, quota_values):
    quotas = dict(zip("abc", quota_values))
    max_load = 2 * COST_STEPS_PER_PASS

    def is_feasible(loads: tuple[int, ...]) -> bool:
        for subset_mask in product([0, 1], repeat=len(patterns)):
            sources = {
                source
                for pattern, selected in zip(patterns, subset_mask)
                for source in pattern * selected
            }
            if sum(load * selected for load, selected in zip(loads, subset_mask)) > sum(
                map(quotas.get, sources)
            ):
                return False
        return True

    def compute_objective(loads) -> tuple[int, int]:
        return sum(loads), -sum(load**2 for load in loads)

    flow = solve_min_cost_flow(dict.fromkeys(patterns, COST_STEPS_PER_PASS), quotas, 2)
    assert all(sum(flow[source].values()) <= quotas[source] for source in quotas)
    assert all(
        word_count >= 0 and source in pattern
        for source in quotas
        for pattern, word_count in flow[source].items()
    )
    optimum = max(
        map(
            compute_objective,
            filter(is_feasible, product(range(max_load + 1), repeat=len(patterns))),
        )
    )
    assert (
        compute_objective(
            [
                sum(source_flow.get(pattern, 0) for source_flow in flow.values())
                for pattern in patterns
            ]
        )
        == optimum
    )


def test_assigns_multi_source_documents_to_minimize_repeats(spark):
    memberships = (
        [["web"]] * 100 + [["web", "news", "web"]] * 80 + [["news"]] * 20 + [[], None]
    )
    rows = [
        (doc_id, "five words in each text" if tags else None, tags)
        for doc_id, tags in enumerate(memberships)
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, tags array<string>"
    )
    plan_rows = plan_mix(docs_df, F.col("tags"), {"web": 1, "news": 1}).collect()
    assert Counter(row.copies for row in plan_rows) == {1: 200, 0: 2}
    assert Counter(
        share.source for row in plan_rows for share in row.shares if share.copies
    ) == {"web": 100, "news": 100}
    with pytest.raises(ValueError, match="more than 3"):
        plan_mix(docs_df, F.col("tags"), {}, max_patterns=3)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    rng = Random(0)
    docs_df = make_documents_df(
        spark,
        [(doc_id, "word " * rng.randint(1, 9), None, "web") for doc_id in range(200)],
    )

    def get_planned_copies(df, seed: int) -> dict:
        return collect_column_by_id(
            plan_mix(df, F.array("source"), {"web": 1}, passes=0.5, seed=seed), "copies"
        )

    assert (
        get_planned_copies(docs_df.repartition(5), 1)
        == get_planned_copies(docs_df, 1)
        != get_planned_copies(docs_df, 2)
    )


@pytest.mark.parametrize("passes", [0, 0.4, 1, 1.3])
def test_apply_mix_produces_planned_copies(spark, passes):
    rng = Random(1)
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, "word " * rng.randrange(9), None, rng.choice("abc"))
            for doc_id in range(200)
        ],
    )
    plan_df = plan_mix(
        docs_df, F.array("source"), {"a": 2, "b": 1}, passes, max_repeats=3, seed=7
    )
    actual_copies = Counter(
        row.doc_id for row in apply_mix(docs_df, F.array("source"), plan_df).collect()
    )
    assert actual_copies == Counter(collect_column_by_id(plan_df, "copies"))


def test_handles_edge_case_rows(spark, as_if_huge):
    texts = [*EDGE_CASE_TEXTS, "word " * 100_000]
    sources = [None, "é", '"'] * 3 + ["books"]
    rows = [(doc_id, text, None, sources[doc_id]) for doc_id, text in enumerate(texts)]
    docs_df = with_conflicting_columns(make_documents_df(spark, [*rows, rows[3]]))
    plan_df = plan_standard_mix(docs_df)
    assert collect_column_by_id(plan_df, "size") == {
        doc_id: len(split_words(text)) for doc_id, text in enumerate(texts)
    } | {3: 2}
    mixed_df = apply_mix(docs_df, F.array("source"), plan_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        3: 4,
        4: 2,
        5: 2,
        6: 2,
        7: 2,
        8: 2,
        9: 1,
    }
    assert (
        apply_mix(
            docs_df.limit(0), F.array("source"), plan_standard_mix(docs_df.limit(0))
        ).collect()
        == []
    )


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sizes = {"Z": 50, "a": 20, "é": 10, None: 50}
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, "word " * sizes[source], None, source)
            for doc_id, source in enumerate(sizes)
        ],
    )
    targets = collect_column_by_id(
        plan_standard_mix(docs_df).withColumn("target", F.col("shares")[0]["target"]),
        "target",
    )
    assert targets == {0: 75, 1: 30, 2: 15, 3: 75}


def test_source_mix_meets_targets_on_sample_data(spark, sample_dir):
    docs_by_id = {row["doc_id"]: row for row in read_sample_rows(sample_dir)}
    rows = source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(doc["text"])) for doc_id, doc in docs_by_id.items()
    }
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    targets = []
    for source in {doc["source"] for doc in docs_by_id.values()}:
        source_rows = [
            row for row in rows if docs_by_id[row.doc_id]["source"] == source
        ]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        targets.append(source_rows[0].target)
    assert sum(targets) == pytest.approx(1.5 * sum(row.size for row in rows))
