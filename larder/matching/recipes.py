"""Near-duplicate detection for products of the same brand with nearly identical ingredients."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.lists import ingredients, split_distinct_items
from larder.operators.rows import evaluate_once
from larder.operators.similarity import find_similar_sets
from larder.operators.skew import find_hot_keys, get_hot_key_threshold, salted_join
from larder.operators.vocabulary import build_vocabulary, encode
from larder.scratch import materialize
from larder.silver.products import read_staged

MIN_INGREDIENTS = 5
MIN_SIMILARITY = Fraction(4, 5)

# A recipe is a distinct (brand, ingredient set) pair, which any number of products may share.
RECIPE_KEY = ("block", "codes")


def find_similar_products(products: DataFrame) -> DataFrame:
    """Return all product pairs with a shared brand and an ingredient similarity of at least ``MIN_SIMILARITY``.

    The search is exact and runs on deduplicated recipes, so duplicates add no cost until the matches are
    expanded into product pairs.
    """
    listings = _explode_brands(products)
    recipes = materialize(
        listings.groupBy(*RECIPE_KEY)
        .count()
        .withColumn("set_no", F.monotonically_increasing_id())
    )
    exact_duplicates = recipes.filter(F.col("count") > 1).select(
        "block",
        F.col("codes").alias("codes_a"),
        F.col("codes").alias("codes_b"),
        F.size("codes").alias("shared"),
        F.lit(1.0).alias("similarity"),
    )
    matches = find_similar_sets(recipes, MIN_SIMILARITY).unionByName(exact_duplicates)

    left_df = matches.join(
        listings.toDF("one", "one_before", "block", "codes_a"), ["block", "codes_a"]
    ).drop("codes_a")
    # A recipe's pair count is quadratic in its product count, so use the square root of the hot key threshold.
    hot_keys = find_hot_keys(
        listings, RECIPE_KEY, math.isqrt(get_hot_key_threshold(products.sparkSession))
    )
    pairs = salted_join(
        left_df.withColumnRenamed("codes_b", "codes"),
        listings,
        RECIPE_KEY,
        "inner",
        ["one"],
        hot_keys,
    )
    is_redundant_pair = (F.col("similarity") == 1) & (F.col("one") >= F.col("id"))
    return pairs.filter(
        ~is_redundant_pair & ~F.arrays_overlap("one_before", "brands_before")
    ).select(
        F.least("one", "id").alias("id_a"),
        F.greatest("one", "id").alias("id_b"),
        F.col("shared").alias("shared_ingredients"),
        "similarity",
    )


def _explode_brands(products: DataFrame) -> DataFrame:
    """Return one row per product and brand.

    ``brands_before`` is used to deduplicate pairs by keeping each only under its first shared brand.
    """
    branded = products.filter((F.col("id") != "") & (F.col("brands") != ""))
    parsed = branded.select(
        "id", "brands", evaluate_once(ingredients("ingredients_text")).alias("names")
    )
    eligible = materialize(parsed.filter(F.size("names") >= MIN_INGREDIENTS))
    encoded = encode(
        eligible, ["id", "brands"], "names", build_vocabulary(eligible, "names")
    )
    exploded = encoded.withColumn(
        "brands", evaluate_once(F.sort_array(split_distinct_items("brands")))
    ).select("*", F.posexplode("brands").alias("place", "block"))
    return materialize(
        exploded.select(
            "id",
            F.slice("brands", 1, F.col("place")).alias("brands_before"),
            *RECIPE_KEY
        )
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate products: same brand, different IDs and nearly identical ingredients."""
    return find_similar_products(read_staged(spark, data_dir))
