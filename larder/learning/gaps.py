"""Impute missing product grades, energy values and categories.

Every product gets a prediction. Rows in the 'test' split have a known value that was held out from training,
so comparing it with the prediction estimates the model's accuracy on the other rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import MAX_ENERGY
from larder.learning import clues
from larder.learning.classifier import classify
from larder.scratch import materialize
from larder.silver.products import read_staged

CATEGORY_CLASSES = 12

# Log bucket resolutions, in buckets per doubling.
COARSE, MEDIUM, FINE = 1, 3, 4


def predict_grades(products: DataFrame) -> DataFrame:
    """Predict each product's grade from its name, categories, and nutrient buckets crossed with its main category."""
    grade = F.col("nutriscore_grade")
    category = clues.main_category()
    energy = clues.log_bucket("energy_100g", MEDIUM)
    sugars = clues.log_bucket("sugars_100g", MEDIUM)
    features = F.concat(
        clues.interaction_feature(energy=energy, sugars=sugars),
        clues.interaction_feature(kind=category, energy=energy),
        clues.interaction_feature(kind=category, sugars=sugars),
        clues.name_features(),
        clues.category_features(),
    )
    split = F.when(grade.isNull(), "unlabelled").otherwise(clues.assign_split())
    examples = materialize(
        products.select(
            "id", split.alias("split"), grade.alias("label"), features.alias("clues")
        )
    )
    predictions = classify(examples).select("id", "split", "label", "predicted")
    return predictions.toDF(
        "product_id", "split", "nutriscore_grade", "predicted_grade"
    )


def predict_energy(products: DataFrame) -> DataFrame:
    """Predict each product's energy as the probability-weighted mean of the energy bucket midpoints."""

    def expected_energy(buckets: Column, probabilities: Column) -> Column:
        terms = F.zip_with(
            buckets,
            probabilities,
            lambda bucket, prob: prob * clues.log_bucket_midpoint(bucket, FINE),
        )
        estimate = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return F.when(estimate > MAX_ENERGY, MAX_ENERGY).otherwise(estimate)

    energy = F.col("energy_100g")
    grade = F.col("nutriscore_grade")
    sugars = clues.log_bucket("sugars_100g", COARSE)
    features = F.concat(
        clues.interaction_feature(sugars=sugars),
        clues.interaction_feature(sugars=sugars, grade=grade),
        clues.interaction_feature(
            sugars=sugars, grade=grade, kind=clues.main_category()
        ),
        clues.name_features(),
        clues.category_features(),
    )
    split = F.when(energy <= MAX_ENERGY, clues.assign_split()).otherwise("unlabelled")
    label = clues.log_bucket(energy, FINE).alias("label")
    examples = materialize(
        products.select(
            "id", split.alias("split"), energy, label, features.alias("clues")
        )
    )
    predictions = classify(examples, expected_energy).select(
        "id", "split", energy, "predicted"
    )
    return predictions.toDF("product_id", "split", "energy_100g", "predicted_energy")


def predict_categories(products: DataFrame) -> DataFrame:
    """Classify each product into one of the most frequent main categories, using only its name and ingredients."""
    # Weight name features twice: the few name words are more informative than the many ingredients.
    features = F.concat(
        F.flatten(F.array_repeat(clues.name_features(), 2)), clues.ingredient_features()
    )
    examples = materialize(
        products.select(
            "id", clues.main_category().alias("label"), features.alias("clues")
        )
    )
    top_labels = (
        examples.groupBy("label")
        .count()
        .dropna()
        .orderBy(F.desc("count"), "label")
        .take(CATEGORY_CLASSES)
    )
    is_top_label = F.col("label").isin([row.label for row in top_labels])
    split = (
        F.when(F.isnull("label"), "unlabelled")
        .when(is_top_label, clues.assign_split())
        .otherwise("other")
    )
    predictions = classify(examples.withColumn("split", split)).select(
        "id", "split", "label", "predicted"
    )
    return predictions.toDF(
        "product_id", "split", "main_category", "predicted_category"
    )


def predict_missing_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a grade for every staged product, including held-out rows for model evaluation."""
    return predict_grades(read_staged(spark, data_dir))


def impute_missing_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict energy for every staged product, for imputing missing or out-of-range values."""
    return predict_energy(read_staged(spark, data_dir))


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a top-level category for every staged product, for labelling those that have none."""
    return predict_categories(read_staged(spark, data_dir))
