"""Explode product brand, category and country lists into one row per member."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.lists import items, split_distinct_items
from larder.operators.rows import stack_variants, union_all
from larder.quality.column_tests import record_tests
from larder.scratch import materialize
from larder.silver.products import read_staged
from larder.sources.layout import STG_MEMBERS
from larder.sources.schemas import LIST_ATTRIBUTES, LIST_COLUMNS, ListAttribute
from larder.sources.warehouse import DRY_RUN_TIME, Warehouse


def explode_members(
    products: DataFrame, kind: ListAttribute, *columns: Column | str
) -> DataFrame:
    """Explode a list attribute into one row per product and distinct member, selecting the member and ``columns``."""
    projected = products.select(
        split_distinct_items(kind.list_column).alias("_members"), *columns
    )
    # explode_outer stops Catalyst from inferring a non-empty array filter, which would evaluate the split twice.
    exploded = projected.select(
        F.explode_outer("_members").alias(kind.member_column), *projected.columns[1:]
    )
    return exploded.filter(F.col(kind.member_column).isNotNull())


def explode_members_by_kind(
    products: DataFrame, *columns: str, kinds: Iterable[ListAttribute] = LIST_ATTRIBUTES
) -> DataFrame:
    """Explode the distinct members of several lists in one pass, returning ``kind``, ``member_name`` and ``columns``."""
    stacked = products.select(
        stack_variants(
            "kind", {kind.name: {"list": F.col(kind.list_column)} for kind in kinds}
        ),
        *columns
    )
    return stacked.select(
        "kind", F.explode(split_distinct_items("list")).alias("member_name"), *columns
    )


def union_member_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the brand, category and country variants of a table, adding ``kind`` and standardizing column names."""
    return union_all(
        table.select(F.lit(kind.name).alias("kind"), "*").withColumnsRenamed(
            {kind.member_column: "member_name", kind.key_column: "member_sk"}
        )
        for kind, table in zip(LIST_ATTRIBUTES, tables, strict=True)
    )


def stage_list_items(
    products: DataFrame, kind: ListAttribute, run_time: datetime
) -> DataFrame:
    """Build the silver table for a list attribute, with one row per item, including duplicates."""
    return products.select(
        F.col("id").alias("product_id"),
        F.col("code").alias("product_code"),
        F.explode(items(kind.list_column)).alias(kind.member_column),
        F.lit(run_time).alias("loaded_at"),
    )


def stg_list_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver brand, category and country tables, run their data quality tests and return their union."""
    warehouse = Warehouse.for_trial(spark)
    products = materialize(
        read_staged(spark, data_dir).select("id", "code", *LIST_COLUMNS)
    )
    tables = warehouse.replace_all(
        {
            STG_MEMBERS[kind]: stage_list_items(products, kind, DRY_RUN_TIME)
            for kind in LIST_ATTRIBUTES
        }
    )
    record_tests(warehouse, STG_MEMBERS.values(), DRY_RUN_TIME)
    return union_member_tables(tables).drop("loaded_at")
