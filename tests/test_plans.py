"""Tests for physical plan shape and result ordering, which unordered row comparisons do not cover."""

import re

import pytest

from larder.gold.dimensions import build_bridge_table
from larder.gold.fact import prepare_fact_products, numbered_facts
from larder.queries import QUERIES
from larder.scratch import materialize
from larder.silver.products import read_staged
from larder.sources.schemas import BRAND


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, ordered from the scans to the root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_staging_applies_window_group_limit_before_single_shuffle(
    spark, sample_dir, plan_of
):
    operators = get_plan_operators(plan_of(read_staged(spark, sample_dir)))
    assert operators.count("Exchange") == 1 and operators.index(
        "WindowGroupLimit"
    ) < operators.index("Exchange")


def test_brand_report_prunes_ingredients_text_and_has_no_joins(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["report_nutrition_by_brand"](spark, sample_dir))
    assert "ingredients_text" not in plan and "Join" not in plan


def test_gold_rows_are_exploded_after_last_shuffle(spark, sample_dir, plan_of):
    products_df = materialize(read_staged(spark, sample_dir))
    assert "Exchange" not in plan_of(build_bridge_table(products_df, BRAND))
    plan = plan_of(numbered_facts(prepare_fact_products(products_df)))
    operators = get_plan_operators(plan)
    assert (
        "SinglePartition" not in plan
        and "Exchange" not in operators[operators.index("Generate") :]
    )


def test_ingredient_windows_reuse_staging_shuffle(spark, sample_dir, plan_of):
    assert (
        get_plan_operators(
            plan_of(QUERIES["parse_ingredient_tree"](spark, sample_dir))
        ).count("Exchange")
        == 1
    )


def test_as_of_filter_is_pushed_down_to_history_scan(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["products_as_of"](spark, sample_dir))
    assert re.search(r"PushedFilters:.*LessThanOrEqual\(valid_from", plan)


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("report_nutrition_by_brand", "avg_energy", True),
        ("report_products_by_grade", "nutriscore_grade", False),
        ("duplicate_check_report", "duplicate_count", True),
    ],
)
def test_reports_are_sorted_with_nulls_last(
    spark, sample_dir, name, column, descending
):
    values = [row[column] for row in QUERIES[name](spark, sample_dir).collect()]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert values == sorted_non_null + [None] * (len(values) - len(sorted_non_null))
