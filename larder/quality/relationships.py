"""Referential integrity checks for fact foreign keys with no matching current dimension row."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.keys import surrogate_key
from larder.functions.lists import split_distinct_items, slots
from larder.gold.dimensions import build_member_dimension, build_product_dimension
from larder.history.snapshots import read_history
from larder.operators.rows import stack_variants, union_all, add_zero_counts
from larder.silver.products import read_staged
from larder.sources.inputs import read_input
from larder.sources.schemas import FACT_KEYS, LIST_ATTRIBUTES, LIST_COLUMNS


def count_key_usage(fact: DataFrame) -> DataFrame:
    """Count a stored fact table's rows per foreign key value, returning ``column_name``, ``key`` and ``fact_rows``."""
    foreign_keys = fact.select(
        stack_variants(
            "column_name", {name: {"key": F.col(name)} for name in FACT_KEYS}
        )
    )
    return foreign_keys.groupBy("column_name", "key").agg(
        F.count("*").alias("fact_rows")
    )


def compute_expected_key_usage(products: DataFrame) -> DataFrame:
    """Derive the ``count_key_usage`` result from staged products without building the fact table."""
    arrays = products.select(
        F.array("id").alias("id"),
        *[split_distinct_items(name).alias(name) for name in LIST_COLUMNS]
    )
    names_by_column = stack_variants(
        "column_name",
        {key: {"names": F.col(name)} for key, name in zip(FACT_KEYS, arrays.columns)},
    )
    unpivoted = arrays.select(
        names_by_column, math.prod(map(slots, LIST_COLUMNS)).alias("product_rows")
    )
    rows_per_name = F.call_function("div", F.col("product_rows"), slots("names"))
    return (
        unpivoted.select(
            "column_name",
            F.explode_outer("names").alias("name"),
            rows_per_name.alias("fact_rows"),
        )
        .groupBy("column_name", surrogate_key("name").alias("key"))
        .agg(F.sum("fact_rows").alias("fact_rows"))
    )


def check_relationships(key_usage: DataFrame, dimensions: list[DataFrame]) -> DataFrame:
    """Check each foreign key against its dimension (product, brand, category, country). Null keys never fail."""
    current_keys = union_all(
        dimension.filter("is_current").select(
            F.lit(name).alias("column_name"), F.col(name).alias("key"), "is_current"
        )
        for name, dimension in zip(FACT_KEYS, dimensions, strict=True)
    ).dropDuplicates(["column_name", "key"])
    joined = add_zero_counts(
        key_usage.join(current_keys, ["column_name", "key"], "left"),
        "column_name",
        FACT_KEYS,
        "fact_rows",
    )
    row_count = F.col("fact_rows")
    is_null = F.isnull("key")
    is_orphan = ~is_null & F.isnull("is_current")
    return joined.groupBy("column_name").agg(
        F.sum(row_count).alias("fact_rows"),
        F.sum(F.when(is_null, row_count).otherwise(0)).alias("null_rows"),
        F.sum(F.when(is_orphan, row_count).otherwise(0)).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        (F.count_if(is_orphan) == 0).alias("passed"),
    )


def relationship_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each foreign key, count the fact rows that would be orphaned given the stored dimensions."""
    dimensions = [
        build_product_dimension(read_history(spark, data_dir)),
        *(
            build_member_dimension(
                read_input(spark, data_dir, attribute.history_name), attribute
            )
            for attribute in LIST_ATTRIBUTES
        ),
    ]
    return check_relationships(
        compute_expected_key_usage(read_staged(spark, data_dir)), dimensions
    )
