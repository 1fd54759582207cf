"""Data profiling for the raw table: column statistics and heavy-hitter keys."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.cleaning import cleaned
from larder.functions.lists import split_distinct_items
from larder.operators.rows import stack_variants, add_zero_counts
from larder.silver.products import read_raw
from larder.sources.schemas import NUTRIENTS, PRODUCT_COLUMNS

DIGEST_BYTES = 32

# A key is a heavy hitter if it appears in at least 1 / HEAVY_HITTER_DIVISOR of the rows.
HEAVY_HITTER_DIVISOR = 200

# Number of hash buckets in the first counting pass. Bounds per-task shuffle output and the collected result size.
SKETCH_BUCKETS = 1 << 16


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute exact counts and min/max for the ten product columns in one scan. Long strings are shuffled as hashes."""

    def split_by_type(name: str) -> dict[str, Column]:
        value, is_numeric = F.col(name), name in NUTRIENTS
        return {
            "text": F.lit(None) if is_numeric else value,
            "number": value if is_numeric else F.lit(None),
        }

    text = F.col("text")
    number = F.col("number")
    row_count = F.col("count")
    text_key = F.when(
        F.octet_length(text) < DIGEST_BYTES, text.cast("binary")
    ).otherwise(F.unhex(F.sha2(text, 256)))
    value_counts = (
        raw.select(
            stack_variants(
                "column_name", {name: split_by_type(name) for name in PRODUCT_COLUMNS}
            )
        )
        .groupBy("column_name", text_key.alias("text"), number)
        .agg(
            F.count("*").alias("count"),
            F.max(F.length(text)).alias("length"),
            F.bool_or(F.trim(text) == "").alias("is_blank"),
        )
    )

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, row_count).otherwise(0)

    is_not_null = text.isNotNull() | number.isNotNull()
    return (
        add_zero_counts(value_counts, "column_name", PRODUCT_COLUMNS, "count")
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(row_count_if(~is_not_null)).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.max(row_count_if(is_not_null)).alias("top_count"),
            F.when(
                ~F.col("column_name").isin(*NUTRIENTS),
                F.sum(row_count_if(F.col("is_blank"))),
            ).alias("blank_count"),
            F.max("length").alias("max_length"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
    )


def find_heavy_hitters(raw: DataFrame) -> DataFrame:
    """Find the cleaned ids, codes and brands that appear in at least ``1 / HEAVY_HITTER_DIVISOR`` of the rows.

    A heavy hitter's hash bucket always meets the threshold too, so the second pass only counts keys in those
    buckets. There are no false negatives and the counts are exact, regardless of brand list length.
    """
    total_rows = raw.count()
    meets_threshold = F.col("count") >= math.ceil(total_rows / HEAVY_HITTER_DIVISOR)
    key_arrays = {
        "id": F.array(cleaned("id")),
        "code": F.array(cleaned("code")),
        "brand": split_distinct_items(cleaned("brands")),
    }
    keys_by_type = raw.select(
        stack_variants(
            "key_type",
            {key_type: {"values": values} for key_type, values in key_arrays.items()},
        )
    )
    keys = keys_by_type.select("key_type", F.explode("values").alias("key_value"))
    bucketed_keys = keys.withColumn(
        "cell", F.pmod(F.hash(*keys.columns), F.lit(SKETCH_BUCKETS))
    )
    heavy_buckets = F.broadcast(
        bucketed_keys.groupBy("cell").count().filter(meets_threshold)
    )
    key_counts = (
        bucketed_keys.join(heavy_buckets, "cell", "left_semi")
        .groupBy(*keys.columns)
        .count()
        .filter(meets_threshold)
    )
    return key_counts.withColumnRenamed("count", "approx_rows").withColumn(
        "total_rows", F.lit(total_rows).cast("long")
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each raw product column, before any cleaning."""
    return profile_columns(read_raw(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter ids, codes and brands in the raw table using a hash sketch."""
    return find_heavy_hitters(read_raw(spark, data_dir))
