"""Staging: deduplicate and clean raw records into one row per product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from larder.functions.cleaning import CLEANING_RULES, cleaned, has_value
from larder.operators.rows import latest_per_key
from larder.quality.column_tests import record_tests
from larder.sources.inputs import read_input
from larder.sources.layout import STG_PRODUCTS
from larder.sources.schemas import LOAD_ORDER, PRODUCT_COLUMNS
from larder.sources.warehouse import DRY_RUN_TIME, Warehouse


def filter_candidate_rows(raw: DataFrame) -> DataFrame:
    """Keep raw rows whose product name is non-empty after cleaning, and clean only the id."""
    return raw.filter(has_value("product_name")).withColumn("id", cleaned("id"))


def clean(candidates: DataFrame) -> DataFrame:
    """Clean the output of ``filter_candidate_rows``, leaving the id unchanged to preserve any partitioning on it."""
    return candidates.withColumns(
        {
            name: cleaned(name)
            for name in CLEANING_RULES.keys() & candidates.columns
            if name != "id"
        }
    )


def clean_rows(raw: DataFrame) -> DataFrame:
    """Filter to records that have a product name and clean them, without deduplicating."""
    return clean(filter_candidate_rows(raw))


def get_latest_rows(raw: DataFrame, order_by: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """Return the latest candidate row for each id, as determined by ``order_by``."""
    return latest_per_key(filter_candidate_rows(raw), ["id"], order_by)


def stage_products(raw: DataFrame, order_by: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """Deduplicate to the latest record per id, then clean it.

    Deduplicating first means the expensive text rules run once per product rather than once per raw record.
    """
    return clean(get_latest_rows(raw, order_by))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw product table from ``data_dir``."""
    return read_input(spark, data_dir, "products_raw")


def read_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw product records in ``data_dir``."""
    return clean_rows(read_raw(spark, data_dir))


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the products in ``data_dir``. Only the columns the caller uses are read and cleaned."""
    return stage_products(read_raw(spark, data_dir)).select(
        *PRODUCT_COLUMNS, *LOAD_ORDER
    )


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest cleaned record per id to the silver product table, run its data quality tests and return it."""
    warehouse = Warehouse.for_trial(spark)
    products = warehouse.replace(STG_PRODUCTS, read_staged(spark, data_dir))
    record_tests(warehouse, [STG_PRODUCTS], DRY_RUN_TIME)
    return products.drop("load_no")
