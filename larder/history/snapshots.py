"""Nightly snapshots of products, brands, categories and countries."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.snapshot import (
    MergeResult,
    is_open,
    merge_snapshot,
    as_open_versions,
    require_unique,
)
from larder.scratch import materialize
from larder.session import run_concurrently
from larder.silver.members import explode_members_by_kind, union_member_tables
from larder.silver.products import read_staged
from larder.sources.inputs import read_input
from larder.sources.layout import SNAP_MEMBERS, SNAP_PRODUCTS, STG_PRODUCTS
from larder.sources.schemas import LIST_ATTRIBUTES, TRACKED_COLUMNS, ListAttribute
from larder.sources.warehouse import DRY_RUN_TIME, Warehouse


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product history written by previous runs from ``data_dir``."""
    return read_input(spark, data_dir, "product_history")


def get_current_members(histories: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct ``kind`` and ``member_name`` of open rows in the brand, category and country histories."""
    return (
        union_member_tables(histories)
        .filter(is_open())
        .select("kind", "member_name")
        .distinct()
    )


def read_current_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``get_current_members`` on the member histories in ``data_dir``."""
    return get_current_members(
        read_input(spark, data_dir, kind.history_name) for kind in LIST_ATTRIBUTES
    )


def merge_products(
    history: DataFrame,
    products: DataFrame,
    run_time: datetime,
    active_ids: DataFrame | None = None,
) -> MergeResult:
    """Merge ``products`` into the SCD Type 2 history, keeping only the product columns that both have."""
    common_columns = [name for name in history.columns if name in products.columns]
    target = history.select("version_id", *common_columns, "valid_from", "valid_to")
    return merge_snapshot(target, products, "id", TRACKED_COLUMNS, run_time, active_ids)


def snapshot_products(
    warehouse: Warehouse,
    products: DataFrame,
    run_time: datetime,
    seed: DataFrame | None = None,
    active_ids: DataFrame | None = None,
) -> DataFrame:
    """Merge staged products into the warehouse's history and return it.

    The first run starts from ``seed``. Later runs upsert only the versions they close or open. If ``active_ids``
    is given, it must include every id in ``products``; versions of all other ids are closed in the same write.
    """
    require_unique(products, "id")
    table = warehouse.table(SNAP_PRODUCTS)
    if seed is None or table.exists():
        table.upsert(
            merge_products(table.read(), products, run_time, active_ids).changes
        )
    else:
        table.replace(merge_products(seed, products, run_time, active_ids).history)
    return table.read()


def snapshot_members(
    warehouse: Warehouse,
    kind: ListAttribute,
    members: DataFrame,
    run_time: datetime,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Insert an open row for each member that has none, and return the history. Rows are never closed."""
    table = warehouse.table(SNAP_MEMBERS[kind])
    use_seed = seed is not None and not table.exists()
    history = seed if use_seed else table.read()
    key = kind.member_column
    new_members = (
        members.select(key)
        .distinct()
        .join(history.filter(is_open()).select(key).distinct(), key, "left_anti")
    )
    new_versions = as_open_versions(
        new_members.withColumn("loaded_at", F.lit(run_time)), run_time
    )
    table.append(history.unionByName(new_versions) if use_seed else new_versions)
    return table.read()


def trial_product_snapshot(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Stage the products in ``data_dir`` and snapshot them, using its product history as the seed."""
    products = warehouse.replace(STG_PRODUCTS, read_staged(warehouse.spark, data_dir))
    return snapshot_products(
        warehouse, products, DRY_RUN_TIME, read_history(warehouse.spark, data_dir)
    )


def trial_member_snapshots(warehouse: Warehouse, data_dir: str) -> list[DataFrame]:
    """Snapshot the brands, categories and countries of the products in ``data_dir``, using its histories as seeds."""
    spark = warehouse.spark
    all_members = materialize(
        explode_members_by_kind(read_staged(spark, data_dir)).distinct()
    )

    def snapshot_kind(kind: ListAttribute) -> DataFrame:
        members = all_members.filter(F.col("kind") == kind.name).withColumnRenamed(
            "member_name", kind.member_column
        )
        return snapshot_members(
            warehouse,
            kind,
            members,
            DRY_RUN_TIME,
            read_input(spark, data_dir, kind.history_name),
        )

    return run_concurrently(
        spark, [partial(snapshot_kind, kind) for kind in LIST_ATTRIBUTES]
    )


def snap_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one nightly snapshot and return the updated product history."""
    return trial_product_snapshot(Warehouse.for_trial(spark), data_dir).drop(
        "version_id"
    )


def snap_list_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one nightly snapshot and return the updated brand, category and country histories."""
    return union_member_tables(
        trial_member_snapshots(Warehouse.for_trial(spark), data_dir)
    )
