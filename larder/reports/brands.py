"""Nutrition metrics by brand, either weighted by fact rows or counting each product once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.cleaning import GOOD_GRADES
from larder.functions.numbers import weighted_mean
from larder.gold.fact import fan_out
from larder.operators.quantiles import compute_order_statistics
from larder.scratch import materialize
from larder.silver.members import explode_members, explode_members_by_kind
from larder.silver.products import read_staged
from larder.sources.schemas import (
    BRAND,
    CATEGORY,
    COUNTRY,
    DOUBLE,
    FACT_MEASURES,
    LONG,
    NUTRIENTS,
    column,
)

BRAND_MEANS = (
    column("fact_rows", LONG, "Fact rows of the brand"),
    column("avg_energy", DOUBLE, "Mean energy over those rows"),
    column("avg_sugars", DOUBLE, "Mean sugars over those rows"),
)


def fact_rows_per_brand() -> Column:
    """Return the number of fact rows a staged product generates for each of its brands."""
    return fan_out([CATEGORY, COUNTRY])


def compute_brand_contributions(products: DataFrame) -> DataFrame:
    """Explode to one row per product and brand, keeping the nutrients and the required ``rows_per_brand`` column."""
    return explode_members(products, BRAND, "id", *NUTRIENTS, "rows_per_brand")


def compute_weighted_brand_means(contributions: DataFrame) -> DataFrame:
    """Aggregate ``compute_brand_contributions`` output into product count, fact row count and weighted means per brand."""
    return contributions.groupBy("brand_name").agg(
        F.count("*").alias("product_count"),
        F.sum("rows_per_brand").alias("fact_rows"),
        weighted_mean("energy_100g", "rows_per_brand").alias("avg_energy"),
        weighted_mean("sugars_100g", "rows_per_brand").alias("avg_sugars"),
    )


def compute_brand_means_from_fact(fact: DataFrame, dim_brand: DataFrame) -> DataFrame:
    """Compute row counts and nutrient means per current brand, aggregating the stored fact table before the join."""
    means = fact.groupBy("brand_sk").agg(
        F.count("*").alias("fact_rows"),
        F.avg("energy_100g").alias("avg_energy"),
        F.avg("sugars_100g").alias("avg_sugars"),
    )
    brand_names = (
        dim_brand.filter("is_current")
        .select("brand_sk", "brand_name")
        .dropDuplicates(["brand_sk"])
    )
    return brand_names.join(means, "brand_sk").drop("brand_sk")


def build_brand_scorecards(products: DataFrame) -> DataFrame:
    """Compute unweighted means, exact median sugars, good-grade share and distinct category and country counts per brand."""
    products_by_brand = materialize(
        explode_members(products, BRAND, *FACT_MEASURES, "categories", "countries")
    )
    means = products_by_brand.groupBy("brand_name").agg(
        F.count("*").alias("product_count"),
        F.avg("energy_100g").alias("avg_energy"),
        F.avg("sugars_100g").alias("avg_sugars"),
        F.avg(F.col("nutriscore_grade").isin(*GOOD_GRADES).cast("int")).alias(
            "good_grade_share"
        ),
    )
    median_ranks = {
        "lower": lambda count: F.ceil(count / 2),
        "upper": lambda count: F.floor(count / 2) + 1,
    }
    medians = compute_order_statistics(
        products_by_brand, ["brand_name"], "sugars_100g", median_ranks
    )
    distinct_counts = (
        explode_members_by_kind(
            products_by_brand, "brand_name", kinds=[CATEGORY, COUNTRY]
        )
        .distinct()
        .groupBy("brand_name")
        .agg(
            *[
                F.count_if(F.col("kind") == attribute.name).alias(
                    f"{attribute.name}_count"
                )
                for attribute in [CATEGORY, COUNTRY]
            ]
        )
    )
    return (
        means.join(medians, "brand_name", "left")
        .join(distinct_counts, "brand_name", "left")
        .select(
            "brand_name",
            "product_count",
            "avg_energy",
            "avg_sugars",
            (F.col("lower") / 2 + F.col("upper") / 2).alias("median_sugars"),
            "good_grade_share",
            "category_count",
            "country_count",
        )
        .fillna(0, ["category_count", "country_count"])
    )


def report_nutrition_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean energy and sugars per brand over the fact table, ordered by descending energy.

    Weighting each product by its fact row count gives the same means without building the fact table.
    """
    means = compute_weighted_brand_means(
        compute_brand_contributions(
            read_staged(spark, data_dir).withColumn(
                "rows_per_brand", fact_rows_per_brand()
            )
        )
    )
    return means.select("brand_name", "avg_energy", "avg_sugars").orderBy(
        F.desc_nulls_last("avg_energy"), "brand_name"
    )


def brand_nutrition_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard per brand with all products weighted equally."""
    return build_brand_scorecards(read_staged(spark, data_dir))
