"""Nutrition reports by category: subtotals, lowest-sugar products, quantiles and outliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.lists import split_distinct_items
from larder.functions.numbers import is_finite
from larder.operators.quantiles import compute_order_statistics
from larder.operators.rows import stack_variants, top_n_per_key
from larder.operators.skew import join_lookup
from larder.scratch import materialize
from larder.silver.members import explode_members
from larder.silver.products import read_staged
from larder.sources.schemas import CATEGORY, NUTRIENTS

MISSING_VALUE_LABEL = "(none)"
LOWEST_SUGAR_TOP_N = 10

# Outliers lie more than IQR_MULTIPLIER * IQR below Q1 or above Q3. Groups smaller than MIN_GROUP_SIZE are skipped.
IQR_MULTIPLIER = 3
MIN_GROUP_SIZE = 10

# The rank error of an approximate quantile is at most group size / QUANTILE_ACCURACY.
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 1_000


def build_nutrition_cube(products: DataFrame) -> DataFrame:
    """Compute product counts and nutrient means by category, country and grade. Null marks a subtotal.

    A product can have several categories or countries but must count once per subtotal, so a null "all" member is
    appended to each list before exploding. It has only one grade, so grade subtotals are summed from the base aggregates.
    """

    def explode_with_subtotal(array_column: str) -> Column:
        members = F.when(F.size(array_column) > 0, F.col(array_column)).otherwise(
            F.array(F.lit(MISSING_VALUE_LABEL))
        )
        return F.explode(F.array_append(members, F.lit(None).cast("string")))

    dimensions = ["category_name", "country_code", "nutriscore_grade"]
    base_aggregates = (
        products.withColumns(
            {name: split_distinct_items(name) for name in ["categories", "countries"]}
        )
        .fillna(MISSING_VALUE_LABEL, ["nutriscore_grade"])
        .withColumn("category_name", explode_with_subtotal("categories"))
        .withColumn("country_code", explode_with_subtotal("countries"))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("products"),
            *[F.sum(name).alias(f"{name}_sum") for name in NUTRIENTS],
            *[F.count(name).alias(f"{name}_count") for name in NUTRIENTS],
        )
    )
    return base_aggregates.groupingSets([dimensions, dimensions[:2]], *dimensions).agg(
        F.sum("products").alias("product_count"),
        F.try_divide(F.sum("energy_100g_sum"), F.sum("energy_100g_count")).alias(
            "avg_energy"
        ),
        F.try_divide(F.sum("sugars_100g_sum"), F.sum("sugars_100g_count")).alias(
            "avg_sugars"
        ),
    )


def rank_lowest_sugar(
    products: DataFrame, top_n: int = LOWEST_SUGAR_TOP_N
) -> DataFrame:
    """Return the ``top_n`` lowest-sugar products per category, breaking ties by lower energy, then lower id."""
    output_columns = [
        "product_id",
        "product_name",
        "sugars_100g",
        "energy_100g",
        "nutriscore_grade",
    ]
    with_sugar_data = products.filter(
        F.col("sugars_100g").isNotNull()
    ).withColumnRenamed("id", "product_id")
    sort_order = ["sugars_100g", F.asc_nulls_last("energy_100g"), "product_id"]
    ranked = top_n_per_key(
        explode_members(with_sugar_data, CATEGORY, *output_columns),
        ["category_name"],
        sort_order,
        top_n,
        "position",
    )
    return ranked.select("category_name", "position", *output_columns)


def _unpivot_nutrients(products: DataFrame) -> DataFrame:
    """Unpivot nutrients to one row per category, measure and product, keeping only finite amounts."""
    measures = stack_variants(
        "measure", {name: {"amount": F.col(name)} for name in NUTRIENTS}
    )
    products_by_category = explode_members(
        products, CATEGORY, F.col("id").alias("product_id"), *NUTRIENTS
    )
    return products_by_category.select("category_name", "product_id", measures).filter(
        is_finite("amount")
    )


def estimate_nutrient_quantiles(products: DataFrame) -> DataFrame:
    """Estimate energy and sugar quantiles per category using mergeable sketches of bounded size."""
    estimates = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = [
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        _unpivot_nutrients(products)
        .groupBy("category_name", "measure")
        .agg(F.count("*").alias("value_count"), *quantile_columns)
    )


def find_outliers(products: DataFrame) -> DataFrame:
    """Find nutrient outliers with the interquartile range (IQR) rule, using exact quartiles per category."""
    group_keys = ["category_name", "measure"]
    amounts = _unpivot_nutrients(
        materialize(products.select("id", "categories", *NUTRIENTS))
    )
    quartile_ranks = {
        "q1": lambda count: F.ceil(count / 4),
        "q3": lambda count: F.ceil(3 * count / 4),
    }
    quartiles = materialize(
        compute_order_statistics(amounts, group_keys, "amount", quartile_ranks).filter(
            F.col("value_count") >= MIN_GROUP_SIZE
        )
    )
    amount, q1, q3 = map(F.col, ["amount", "q1", "q3"])
    outlier_side = F.when(amount < q1 - IQR_MULTIPLIER * (q3 - q1), "low").when(
        amount > q3 + IQR_MULTIPLIER * (q3 - q1), "high"
    )
    with_quartiles = join_lookup(
        amounts, quartiles, group_keys, spread_by=["product_id"], how="inner"
    )
    return with_quartiles.filter(outlier_side.isNotNull()).select(
        *group_keys, "product_id", amount, q1, q3, outlier_side.alias("side")
    )


def nutrition_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product counts and nutrient means for every roll-up of category, country and grade."""
    return build_nutrition_cube(read_staged(spark, data_dir))


def lowest_sugar_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten lowest-sugar products in each category."""
    return rank_lowest_sugar(read_staged(spark, data_dir))


def approx_nutrition_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate energy and sugar percentiles for each category."""
    return estimate_nutrient_quantiles(read_staged(spark, data_dir))


def nutrition_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nutrient values beyond their category's outer Tukey fences, which are often unit or data entry errors."""
    return find_outliers(read_staged(spark, data_dir))
