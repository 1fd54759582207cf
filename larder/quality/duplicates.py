"""Duplicate key report for the raw, silver and gold layers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.gold.dimensions import build_product_dimension
from larder.history.snapshots import merge_products, read_history
from larder.operators.rows import stack_variants, union_all
from larder.scratch import materialize
from larder.silver.products import read_raw, stage_products
from larder.sources.schemas import LONG, TEXT, TRACKED_COLUMNS, column
from larder.sources.table import TableSpec
from larder.sources.warehouse import DRY_RUN_TIME, register_view

DUPLICATE_REPORT = TableSpec(
    "monitoring",
    "duplicate_check_report",
    StructType(
        [
            column("check_type", TEXT, "The layer and key that were checked"),
            column("key_value", TEXT, "The key as it stands there"),
            column("occurrence_count", LONG, "Rows with the key"),
            column("duplicate_count", LONG, "Rows beyond the first"),
        ]
    ),
)

# The check_type labels of the four checks.
RAW_BY_ID = "RAW - By ID"
RAW_BY_CODE = "RAW - By Code"
SILVER_BY_ID = "SILVER - By ID"
GOLD_BY_KEY = "GOLD - By Product SK"


def extract_raw_keys(raw: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Unpivot each raw row's uncleaned id and code into ``check_type`` and ``key_value``. Null ids count as keys."""
    checks = {
        RAW_BY_ID: {"key_value": F.col("id")},
        RAW_BY_CODE: {"key_value": F.col("code")},
    }
    keys = raw.select(*extra_columns, stack_variants("check_type", checks))
    return keys.filter((F.col("check_type") == RAW_BY_ID) | (F.col("key_value") != ""))


def filter_duplicates(key_counts: DataFrame) -> DataFrame:
    """Keep rows with ``occurrence_count`` above one and add the number of extra occurrences as ``duplicate_count``."""
    occurrences = F.col("occurrence_count")
    return key_counts.filter(occurrences > 1).withColumn(
        "duplicate_count", occurrences - 1
    )


def build_duplicate_report(
    raw: DataFrame, products: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return the duplicate keys from all four checks, ordered by descending duplicate count."""

    def select_keys(df: DataFrame, check_type: str, key_column: str) -> DataFrame:
        return df.select(
            F.lit(check_type).alias("check_type"), F.col(key_column).alias("key_value")
        )

    current_products = dim_product.filter("is_current")
    all_keys = union_all(
        [
            extract_raw_keys(raw),
            select_keys(products, SILVER_BY_ID, "id"),
            select_keys(current_products, GOLD_BY_KEY, "product_sk"),
        ]
    )
    key_counts = all_keys.groupBy("check_type", "key_value").agg(
        F.count("*").alias("occurrence_count")
    )
    return filter_duplicates(key_counts).orderBy(F.desc("duplicate_count"), "key_value")


def duplicate_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids, codes and current product keys that are duplicated within their layer, most frequent first."""
    raw = read_raw(spark, data_dir)
    products = materialize(stage_products(raw).select("id", *TRACKED_COLUMNS))
    merged = merge_products(read_history(spark, data_dir), products, DRY_RUN_TIME)
    return register_view(
        DUPLICATE_REPORT,
        build_duplicate_report(raw, products, build_product_dimension(merged.history)),
    )
