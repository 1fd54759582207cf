"""Tests that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from larder.quality.profile import approx_heavy_keys, find_heavy_hitters
from larder.reports.categories import QUANTILES, approx_nutrition_quantiles
from larder.reports.countries import (
    approx_distinct_products,
    estimate_products_by_period,
    store_daily_sketches,
)
from larder.silver.products import read_cleaned
from tests.building import make_timestamp, make_raw_df, make_raw_rows, write_tables
from tests.comparing import assert_results_equal, to_sorted_rows, run_named_statement


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset whose cardinality exceeds the sketches' capacity, forcing approximation."""
    rng = Random(4)
    rows = [
        {
            "id": f"hot{i % 7}" if i % 25 == 0 else str(rng.randrange(90_000)),
            "countries": "a, b" if i % 3 else "a",
            "categories": "all",
            "energy_100g": rng.lognormvariate(5, 1),
            "loaded_at": make_timestamp(i % 9),
        }
        for i in range(60_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), products_raw=make_raw_rows(*rows)
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_product_estimates_are_within_tolerance(spark, data_dir):
    approx_rows = to_sorted_rows(approx_distinct_products(spark, data_dir))
    exact_rows = to_sorted_rows(
        run_named_statement("exact_distinct_products", data_dir)
    )
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    assert all(
        abs(approx[-1] - exact[-1]) <= max(2, 0.05 * exact[-1])
        for approx, exact in zip(approx_rows, exact_rows)
    )


def test_estimates_are_unaffected_by_duplicates_row_order_and_incremental_loads(
    spark, warehouse, crowded_dir
):
    cleaned_df = read_cleaned(spark, crowded_dir)
    shuffled_df = cleaned_df.union(cleaned_df.limit(500)).repartition(5)
    store_daily_sketches(
        warehouse, shuffled_df.filter(F.col("loaded_at") < make_timestamp(5))
    )
    sketches_df = store_daily_sketches(
        warehouse, shuffled_df.filter(F.col("loaded_at") >= make_timestamp(3))
    )
    single_batch_df = approx_distinct_products(spark, crowded_dir)
    assert_results_equal(
        estimate_products_by_period(sketches_df).drop("row_count"),
        single_batch_df.drop("row_count"),
    )


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    amounts_by_group = defaultdict(list)
    for category, measure, _, amount in to_sorted_rows(
        run_named_statement("category_amounts", data_dir)
    ):
        amounts_by_group[category, measure].append(amount)
    actual = approx_nutrition_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*group, len(amounts)) for group, amounts in amounts_by_group.items()
    )
    for row in actual:
        amounts, tolerance = (
            sorted(amounts_by_group[row[:2]]),
            0.005 * row.value_count + 1,
        )
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    exact_counts = {
        row[:2]: row[2]
        for row in to_sorted_rows(run_named_statement("exact_key_counts", data_dir))
    }
    total_rows = sum(
        count for (key_type, _), count in exact_counts.items() if key_type == "id"
    )
    actual = approx_heavy_keys(spark, data_dir).collect()
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total_rows
    } <= {row[:2] for row in actual}
    for row in actual:
        assert row.total_rows == total_rows
        assert row.approx_rows == exact_counts[row[:2]] >= 0.005 * total_rows


def test_finds_all_heavy_hitters_in_very_long_brand_list(spark):
    num_brands = 8000
    result_df = find_heavy_hitters(
        make_raw_df(spark, {"brands": ",".join(map(str, range(num_brands)))})
    )
    assert result_df.filter(F.col("key_type") == "brand").count() == num_brands
