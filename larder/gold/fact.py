"""The nutrition fact table: one row per product, brand, category and country.

Surrogate keys are hashes of the natural keys, so no dimension joins are needed. Each product remains one row
with three arrays until the final step: its first ``fact_id`` is derived from the row counts of preceding products,
and its combinations are exploded and numbered by the task that writes them. No fact row is ever shuffled.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.keys import surrogate_key
from larder.functions.lists import split_distinct_items, slots
from larder.operators.numbering import with_offsets_by_digest
from larder.operators.skew import get_hot_key_threshold
from larder.quality.column_tests import record_tests
from larder.scratch import materialize
from larder.session import get_parallelism
from larder.silver.products import read_staged
from larder.sources.layout import FACT_NUTRITION
from larder.sources.schemas import (
    FACT_MEASURES,
    LIST_ATTRIBUTES,
    LIST_COLUMNS,
    ListAttribute,
)
from larder.sources.warehouse import DRY_RUN_TIME, Warehouse

# Sentinel for a null key when sorting an array; it sorts after every hexadecimal digit.
_NULL_LAST = "~"


def fan_out(attrs: Iterable[ListAttribute] = LIST_ATTRIBUTES) -> Column:
    """Count a staged product's member combinations across ``attrs``. With all three, this is its fact row count."""
    return math.prod(slots(split_distinct_items(attr.list_column)) for attr in attrs)


def prepare_fact_products(products: DataFrame) -> DataFrame:
    """Select the fact table's inputs from staged products, parsing each list into an array of distinct members."""
    return products.select(
        surrogate_key("id").alias("product_sk"),
        *[split_distinct_items(name).alias(name) for name in LIST_COLUMNS],
        *FACT_MEASURES,
        F.col("loaded_at").alias("load_time"),
    )


def prepared_fan_out() -> Column:
    """Return the number of fact rows produced by a row from ``prepare_fact_products``."""
    return math.prod(map(slots, LIST_COLUMNS))


def explode_combinations(
    listed: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Explode the output of ``prepare_fact_products`` into one row per member combination.

    ``combination`` numbers a product's rows from 0 in key order, nulls last. Skewed products, whose fan-out
    is too large for one task, are repartitioned across all tasks. They are detected with an eager count;
    pass ``sized_like`` to run it on that DataFrame instead when ``listed`` is not materialized.
    """
    is_skewed = prepared_fan_out() > get_hot_key_threshold(listed.sparkSession)
    if not (listed if sized_like is None else sized_like).filter(is_skewed).count():
        return _explode_members(listed)
    return _explode_members(listed.filter(~is_skewed)).unionByName(
        _explode_members(listed.filter(is_skewed), deal_out=True)
    )


def _explode_members(listed: DataFrame, deal_out: bool = False) -> DataFrame:
    def sorted_keys(list_column: str) -> Column:
        return F.sort_array(
            F.transform(
                list_column,
                lambda name: F.coalesce(surrogate_key(name), F.lit(_NULL_LAST)),
            )
        )

    df = listed.withColumns(
        {name: sorted_keys(name) for name in LIST_COLUMNS} | {"combination": F.lit(0)}
    )
    for attr in LIST_ATTRIBUTES:
        if deal_out:
            df = df.repartition(
                get_parallelism(df.sparkSession), "product_sk", "combination"
            )
        combination = F.col("combination") * slots(attr.list_column) + F.coalesce(
            "slot", F.lit(0)
        )
        df = (
            df.select("*", F.posexplode_outer(attr.list_column).alias("slot", "key"))
            .withColumns(
                {
                    "combination": combination,
                    attr.key_column: F.nullif("key", F.lit(_NULL_LAST)),
                }
            )
            .drop(attr.list_column, "slot", "key")
        )
    return df


def numbered_facts(listed: DataFrame) -> DataFrame:
    """Build fact rows with consecutive ids from 1, in the order of the four keys.

    ``listed`` must be the materialized output of ``prepare_fact_products``.
    """
    facts = explode_combinations(
        with_offsets_by_digest(listed, "product_sk", prepared_fan_out(), "rows_before"),
        sized_like=listed,
    )
    fact_id = F.col("rows_before") + F.col("combination") + 1
    return facts.withColumn("fact_id", fact_id).select(*FACT_NUTRITION.schema.names)


def fact_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and test the gold fact table, with each product's measures for every member combination."""
    warehouse = Warehouse.for_trial(spark)
    prepared_products = materialize(prepare_fact_products(read_staged(spark, data_dir)))
    facts = warehouse.replace(FACT_NUTRITION, numbered_facts(prepared_products))
    record_tests(warehouse, [FACT_NUTRITION], DRY_RUN_TIME)
    return facts
