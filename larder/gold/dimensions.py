"""Dimensions built from the snapshot histories, and bridge tables linking products to their list members."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.keys import surrogate_key, version_key
from larder.history.snapshots import trial_member_snapshots, trial_product_snapshot
from larder.operators.snapshot import is_open
from larder.scratch import materialize
from larder.silver.members import explode_members, union_member_tables
from larder.silver.products import read_staged
from larder.sources.layout import BRIDGES, DIM_MEMBERS, DIM_PRODUCT
from larder.sources.schemas import (
    LIST_ATTRIBUTES,
    LIST_COLUMNS,
    TRACKED_COLUMNS,
    ListAttribute,
)
from larder.sources.warehouse import Warehouse


def _validity_columns() -> list[Column | str]:
    return ["valid_from", "valid_to", is_open().alias("is_current")]


def build_product_dimension(history: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product dimension. ``product_sk`` identifies the product, ``product_version_sk`` the version."""
    return history.select(
        surrogate_key("id").alias("product_sk"),
        version_key("id", "valid_from").alias("product_version_sk"),
        F.col("id").alias("product_id"),
        *TRACKED_COLUMNS,
        *_validity_columns(),
    )


def build_member_dimension(history: DataFrame, attr: ListAttribute) -> DataFrame:
    """Build a brand, category or country dimension by adding a surrogate key to every history row."""
    return history.select(
        surrogate_key(attr.member_column).alias(attr.key_column),
        attr.member_column,
        *_validity_columns(),
    )


def build_bridge_table(products: DataFrame, attr: ListAttribute) -> DataFrame:
    """Return distinct product-member pairs. Product ids are unique, so deduplication is per row and needs no shuffle."""
    return explode_members(products, attr, F.col("id").alias("product_id"))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a snapshot and build the gold product dimension, with one row per version."""
    warehouse = Warehouse.for_trial(spark)
    return warehouse.replace(
        DIM_PRODUCT,
        build_product_dimension(trial_product_snapshot(warehouse, data_dir)),
    )


def dim_list_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a snapshot, build the three gold member dimensions and return their union."""
    warehouse = Warehouse.for_trial(spark)
    histories = zip(LIST_ATTRIBUTES, trial_member_snapshots(warehouse, data_dir))
    return union_member_tables(
        warehouse.replace_all(
            {
                DIM_MEMBERS[attr]: build_member_dimension(history, attr)
                for attr, history in histories
            }
        )
    )


def bridge_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold brand, category and country bridge tables and return their union."""
    products = materialize(read_staged(spark, data_dir).select("id", *LIST_COLUMNS))
    bridges = {
        BRIDGES[attr]: build_bridge_table(products, attr) for attr in LIST_ATTRIBUTES
    }
    return union_member_tables(Warehouse.for_trial(spark).replace_all(bridges))
