"""Test that models outperform naive baselines on held-out products, with no test set leakage."""

import math
from collections import Counter
from hashlib import md5
from statistics import mean, median, mode

import pytest
from pyspark.sql import functions as F

from larder.learning import gaps
from larder.learning.clues import assign_split
from larder.learning.segments import nutrition_segments, segment_products
from larder.silver.products import read_staged, stage_products
from tests.building import make_raw_df
from tests.comparing import to_sorted_rows, run_named_statement


def filter_by_split(rows, split):
    return [row for row in rows if row.split == split]


def held_out(product_id: str) -> str:
    return "test" if md5(product_id.encode()).hexdigest()[0] in "012" else "train"


def test_grade_model_beats_majority_class_baseline(spark, sample_dir):
    rows = gaps.predict_missing_grades(spark, sample_dir).collect()
    majority_grade = mode(
        row.nutriscore_grade for row in filter_by_split(rows, "train")
    )
    test_rows = filter_by_split(rows, "test")
    baseline_accuracy = mean(
        row.nutriscore_grade == majority_grade for row in test_rows
    )
    assert (
        mean(row.nutriscore_grade == row.predicted_grade for row in test_rows)
        >= baseline_accuracy + 0.35
    )


def test_energy_model_beats_median_baseline(spark, sample_dir):
    rows = gaps.impute_missing_energy(spark, sample_dir).collect()
    median_energy = median(row.energy_100g for row in filter_by_split(rows, "train"))
    test_rows = filter_by_split(rows, "test")
    baseline_mae = mean(abs(row.energy_100g - median_energy) for row in test_rows)
    assert (
        mean(abs(row.energy_100g - row.predicted_energy) for row in test_rows)
        <= 0.45 * baseline_mae
    )


def test_category_model_meets_accuracy_threshold(spark, sample_dir):
    rows = gaps.suggest_categories(spark, sample_dir).collect()
    category_counts = Counter(row.main_category for row in rows if row.main_category)
    classes = sorted(category_counts, key=lambda name: (-category_counts[name], name))[
        :12
    ]
    assert all(row.predicted_category in classes for row in rows)
    assert {row.main_category for row in filter_by_split(rows, "other")} == set(
        category_counts
    ) - set(classes)
    assert (
        mean(
            row.main_category == row.predicted_category
            for row in filter_by_split(rows, "test")
        )
        >= 0.85
    )


@pytest.mark.parametrize(
    ("query", "is_known", "is_possible"),
    [
        (
            gaps.predict_missing_grades,
            lambda grade: grade is not None,
            lambda grade: grade in set("ABCDE"),
        ),
        (
            gaps.impute_missing_energy,
            lambda energy: energy and energy <= 900,
            lambda energy: 0 <= energy <= 900,
        ),
        (
            gaps.suggest_categories,
            lambda name: name is not None,
            lambda name: name is not None,
        ),
    ],
)
def test_every_edge_case_product_gets_split_and_valid_prediction(
    spark, awkward_dir, query, is_known, is_possible
):
    rows = query(spark, awkward_dir).collect()
    assert sorted(row.product_id for row in rows) == sorted(
        run_named_statement("stg_products", awkward_dir)["id"].to_pylist()
    )
    for product_id, split, label, prediction in rows:
        assert split == (held_out(product_id) if is_known(label) else "unlabelled")
        assert is_possible(prediction)


@pytest.mark.parametrize(
    ("predict", "name", "value"),
    [
        (gaps.predict_grades, "nutriscore_grade", "E"),
        (gaps.predict_energy, "energy_100g", 7.0),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward_dir, predict, name, value
):
    products = read_staged(spark, awkward_dir)
    modified_df = products.withColumn(
        name, F.when(assign_split() == "test", value).otherwise(F.col(name))
    ).repartition(3)
    assert to_sorted_rows(predict(modified_df).drop("split", name)) == to_sorted_rows(
        predict(products).drop("split", name)
    )


@pytest.mark.parametrize(
    "predict", [gaps.predict_grades, gaps.predict_energy, gaps.predict_categories]
)
def test_prediction_is_null_without_training_data(spark, predict):
    assert predict(stage_products(make_raw_df(spark, {}))).collect() == [
        ("p1", "unlabelled", None, None)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segments_are_compact_ordered_and_assigned_by_nearest_centroid(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = nutrition_segments(spark, data_dir).collect()
    staged = run_named_statement("stg_products", data_dir).to_pandas()
    valid_products = staged[(staged.energy_100g <= 900) & (staged.sugars_100g <= 100)]
    assert sorted(row.product_id for row in rows) == sorted(valid_products.id)

    centroids = sorted(
        {(row.centre_energy / 900, row.centre_sugars / 100) for row in rows}
    )
    points = [(row.energy_100g / 900, row.sugars_100g / 100) for row in rows]
    distances = [
        math.dist(point, centroids[row.segment - 1]) for row, point in zip(rows, points)
    ]
    assert len(centroids) <= 8
    assert distances == pytest.approx(
        [min(math.dist(point, centroid) for centroid in centroids) for point in points]
    )
    global_mean = [mean(axis) for axis in zip(*points)]
    assert sum(distance**2 for distance in distances) <= 0.2 * sum(
        math.dist(point, global_mean) ** 2 for point in points
    )


def test_identical_points_form_single_segment(spark):
    products = stage_products(
        make_raw_df(spark, *[{"energy_100g": 450.0, "sugars_100g": 0.0}] * 3, {})
    )
    assert [row[3:] for row in segment_products(products).collect()] == [
        (1, 450.0, 0.0)
    ] * 3
