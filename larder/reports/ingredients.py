"""Ingredient frequency and co-occurrence reports."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.lists import ingredients
from larder.operators.rows import evaluate_once
from larder.operators.together import count_distinct_lists, count_cooccurrences
from larder.operators.vocabulary import build_vocabulary, encode
from larder.scratch import materialize
from larder.silver.products import read_staged

# Minimum support for a frequent pair: at least MIN_PAIR_PRODUCTS and 1 in PAIR_SUPPORT_DIVISOR labelled products.
MIN_PAIR_PRODUCTS = 5
PAIR_SUPPORT_DIVISOR = 1_000


def compute_ingredient_usage(products: DataFrame) -> DataFrame:
    """Compute each ingredient's product count, share of labelled products, first-listed count and mean sugars."""
    exploded_ingredients = F.posexplode(ingredients("ingredients_text")).alias(
        "place", "ingredient"
    )
    occurrences = products.select(exploded_ingredients, "sugars_100g")
    usage = materialize(
        occurrences.groupBy("ingredient").agg(
            F.count("*").alias("product_count"),
            F.count_if(F.col("place") == 0).alias("leading_count"),
            F.avg("sugars_100g").alias("avg_sugars"),
        )
    )
    # Each labelled product has exactly one first ingredient, so leading_count sums to the labelled product count.
    share = F.col("product_count") / usage.agg(F.sum("leading_count")).scalar()
    return usage.select(
        "ingredient",
        "product_count",
        share.alias("product_share"),
        "leading_count",
        "avg_sugars",
    )


def find_frequent_pairs(products: DataFrame) -> DataFrame:
    """Find ingredient pairs that meet the minimum support and compute their lift.

    A pair cannot be more frequent than either ingredient, so rare ingredients are pruned before generating pairs.
    """
    ingredient_lists = products.select(
        "id", evaluate_once(ingredients("ingredients_text")).alias("names")
    )
    baskets = materialize(ingredient_lists.filter(F.size("names") > 0))
    basket_count = baskets.count()
    min_support = max(MIN_PAIR_PRODUCTS, math.ceil(basket_count / PAIR_SUPPORT_DIVISOR))
    vocabulary = build_vocabulary(baskets, "names", min_support)
    list_counts = count_distinct_lists(
        encode(baskets, ["id"], "names", vocabulary), "codes"
    )
    pairs = count_cooccurrences(list_counts).filter(F.col("row_count") >= min_support)
    for side in ["first", "second"]:
        pairs = pairs.join(
            vocabulary.select("code", F.struct("word", "row_count")).toDF(
                side, f"{side}_word"
            ),
            side,
        )

    a = F.least("first_word", "second_word")
    b = F.greatest("first_word", "second_word")
    lift = (
        F.col("row_count")
        * float(basket_count)
        / (a["row_count"].cast("double") * b["row_count"])
    )
    return pairs.select(
        a["word"].alias("ingredient_a"),
        b["word"].alias("ingredient_b"),
        F.col("row_count").alias("pair_count"),
        a["row_count"].alias("count_a"),
        b["row_count"].alias("count_b"),
        lift.alias("lift"),
    )


def ingredient_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ingredient's frequency and the mean sugar content of the products that contain it."""
    return compute_ingredient_usage(read_staged(spark, data_dir))


def ingredient_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a market-basket analysis on ingredient labels, returning frequent pairs and their lift."""
    return find_frequent_pairs(read_staged(spark, data_dir))
