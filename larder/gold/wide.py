"""A wide table with one row per product and its lists as arrays, so consumers can avoid double counting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from larder.functions.keys import surrogate_key
from larder.functions.lists import split_distinct_items
from larder.history.snapshots import read_history
from larder.silver.products import read_staged
from larder.sources.layout import PRODUCT_ID, PRODUCT_SK
from larder.sources.schemas import (
    LIST_ATTRIBUTES,
    LONG,
    NUTRIENTS,
    PRODUCT,
    TEXT,
    TIME,
    column,
)
from larder.sources.table import TableSpec
from larder.sources.warehouse import Warehouse

_ATTRIBUTES = ("code", "product_name", "nutriscore_grade", *NUTRIENTS)

PRODUCT_WIDE = TableSpec(
    "gold",
    "product_wide",
    StructType(
        [
            PRODUCT_ID,
            PRODUCT_SK,
            *(PRODUCT[name] for name in _ATTRIBUTES),
            *(
                column(
                    f"{attr.member_column}s",
                    ArrayType(TEXT),
                    f"Sorted {attr.list_column}",
                )
                for attr in LIST_ATTRIBUTES
            ),
            column("stored_versions", LONG, "Rows of the product in the history"),
            column("first_valid_from", TIME, "Start of its earliest version"),
        ]
    ),
)


def build_wide_products(products: DataFrame, history: DataFrame) -> DataFrame:
    """Return the staged products with sorted member arrays and a summary of their version history."""
    version_stats = history.groupBy("id").agg(
        F.count("*").alias("versions"), F.min("valid_from").alias("first_valid_from")
    )
    return products.join(version_stats, "id", "left").select(
        F.col("id").alias("product_id"),
        surrogate_key("id").alias("product_sk"),
        *_ATTRIBUTES,
        *[
            F.sort_array(split_distinct_items(attr.list_column)).alias(
                f"{attr.member_column}s"
            )
            for attr in LIST_ATTRIBUTES
        ],
        F.coalesce("versions", F.lit(0)).alias("stored_versions"),
        "first_valid_from",
    )


def product_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold wide table, with one row per product and its members in arrays."""
    wide_df = build_wide_products(
        read_staged(spark, data_dir), read_history(spark, data_dir)
    )
    return Warehouse.for_trial(spark).replace(PRODUCT_WIDE, wide_df)
