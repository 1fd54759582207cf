"""Reports on fact table row counts and fan-out per product."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.lists import split_distinct_items
from larder.gold.fact import fan_out
from larder.history.snapshots import read_history
from larder.operators.snapshot import with_matching_versions
from larder.scratch import materialize
from larder.silver.products import read_staged
from larder.sources.schemas import LIST_ATTRIBUTES, TRACKED_COLUMNS

PROFILED_PRODUCTS = 100


def count_by_name_and_grade_from_fact(
    fact: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Count stored fact rows per current product name and grade, pre-aggregating both sides of the join."""
    current_products = (
        dim_product.filter("is_current")
        .groupBy("product_sk", "product_name", "nutriscore_grade")
        .count()
    )
    fact_counts = fact.groupBy("product_sk").agg(F.count("*").alias("fact_rows"))
    return _count_by_name_and_grade(
        current_products.join(fact_counts, "product_sk"), F.col("count")
    )


def _count_by_name_and_grade(
    products: DataFrame, current_version_count: Column
) -> DataFrame:
    """Count fact rows per product name and grade. The count is named ``brand_count`` for backward compatibility."""
    return (
        products.groupBy("product_name", "nutriscore_grade")
        .agg(F.sum(current_version_count * F.col("fact_rows")).alias("brand_count"))
        .orderBy(F.asc_nulls_last("nutriscore_grade"), "product_name")
    )


def find_largest_fan_outs(
    products: DataFrame, top_n: int = PROFILED_PRODUCTS
) -> DataFrame:
    """Return the ``top_n`` products by fact row count, with their cumulative share of the fact table."""
    fan_outs = materialize(
        products.select(
            F.col("id").alias("product_id"),
            *[
                F.size(split_distinct_items(kind.list_column)).alias(
                    f"{kind.name}_count"
                )
                for kind in LIST_ATTRIBUTES
            ],
            fan_out().alias("fact_rows"),
        )
    )
    sort_order = [F.desc("fact_rows"), "product_id"]
    rank_window = Window.orderBy(*sort_order)
    share = (
        F.sum("fact_rows").over(rank_window) / fan_outs.agg(F.sum("fact_rows")).scalar()
    )
    top_products = fan_outs.orderBy(*sort_order).limit(top_n)
    return top_products.select(
        F.row_number().over(rank_window).alias("position"),
        "*",
        share.alias("cumulative_share"),
    )


def report_products_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per current product name and grade, best grade first."""
    # After a snapshot, a staged product's current versions are its confirmed (unchanged) ones, or else one new version.
    products = read_staged(spark, data_dir).withColumn("fact_rows", fan_out())
    matched = with_matching_versions(
        products, read_history(spark, data_dir), "id", TRACKED_COLUMNS
    )
    return _count_by_name_and_grade(matched, F.greatest("confirmed", F.lit(1)))


def fact_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 100 products with the most fact rows, which carry the most weight in fact table averages."""
    return find_largest_fan_outs(read_staged(spark, data_dir))
