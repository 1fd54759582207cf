"""Build the fact table against stale dimensions.

A product or member without a current dimension row gets a null key, and fact rows are then deduplicated
on their four keys. This shows the data lost when a run skips the snapshots.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.keys import surrogate_key
from larder.functions.lists import split_distinct_items
from larder.gold.fact import explode_combinations, prepared_fan_out, numbered_facts
from larder.history.snapshots import read_history, read_current_members
from larder.operators.numbering import number_rows
from larder.operators.rows import count_rows, latest_per_key
from larder.operators.skew import join_lookup
from larder.operators.snapshot import is_open
from larder.quality.column_tests import not_null
from larder.scratch import materialize
from larder.session import run_concurrently
from larder.silver.members import explode_members_by_kind
from larder.silver.products import read_staged
from larder.sources.layout import FACT_NUTRITION
from larder.sources.schemas import (
    FACT_KEYS,
    FACT_MEASURES,
    LIST_ATTRIBUTES,
    LIST_COLUMNS,
    LOAD_ORDER,
    LONG,
    TEXT,
    column,
)
from larder.sources.table import TableSpec
from larder.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

NULL_KEYS = TableSpec(
    "monitoring",
    "fact_null_keys",
    StructType(
        [
            column("column_name", TEXT, "Key of the fact table"),
            column("null_rows", LONG, "Rows without it"),
        ]
    ),
)


def build_facts_with_known_keys(
    products: DataFrame, known_ids: DataFrame, known_members: DataFrame
) -> DataFrame:
    """Build numbered fact rows from materialized ``products``, given the distinct current ids and members."""
    prepared_products = materialize(
        _nullify_unknown_keys(products, known_ids, known_members)
    )
    is_known = F.col("product_sk").isNotNull()
    known_products = prepared_products.filter(is_known)

    # Only unknown products can produce duplicate keys, and their rows sort last. Known products are not exploded early.
    member_keys = FACT_KEYS[1:]
    deduplicated_df = latest_per_key(
        explode_combinations(prepared_products.filter(~is_known)),
        member_keys,
        ["load_time", "load_seq"],
    )
    known_facts, unknown_facts = run_concurrently(
        products.sparkSession,
        [
            partial(numbered_facts, known_products),
            partial(
                number_rows,
                deduplicated_df,
                [F.asc_nulls_last(key) for key in member_keys],
                "fact_id",
            ),
        ],
    )
    id_offset = known_products.agg(
        F.coalesce(F.sum(prepared_fan_out()), F.lit(0))
    ).scalar()
    return known_facts.unionByName(
        unknown_facts.withColumn("fact_id", F.col("fact_id") + id_offset).select(
            *known_facts.columns
        )
    )


def _nullify_unknown_keys(
    products: DataFrame, known_ids: DataFrame, known_members: DataFrame
) -> DataFrame:
    """Null out unknown product keys, and replace the unknown members in each array with a single null."""
    product_members = explode_members_by_kind(products, "id")
    unknown_members = join_lookup(
        product_members,
        known_members,
        ["kind", "member_name"],
        spread_by=["id"],
        how="left_anti",
    )
    unknown_by_product = unknown_members.groupBy("id").agg(
        *[
            F.collect_list(
                F.when(F.col("kind") == attr.name, F.col("member_name"))
            ).alias(attr.name)
            for attr in LIST_ATTRIBUTES
        ]
    )
    parsed_df = products.withColumns(
        {name: split_distinct_items(name) for name in LIST_COLUMNS}
    )
    null_placeholder = F.array(F.lit(None).cast("string"))
    member_arrays = [
        F.when(
            F.size(attr.name) > 0,
            F.concat(F.array_except(attr.list_column, attr.name), null_placeholder),
        )
        .otherwise(F.col(attr.list_column))
        .alias(attr.list_column)
        for attr in LIST_ATTRIBUTES
    ]
    flagged_ids = known_ids.select("id", F.lit(True).alias("is_known"))
    product_sk = F.when(F.col("is_known"), surrogate_key("id")).alias("product_sk")
    joined_df = parsed_df.join(flagged_ids, "id", "left").join(
        unknown_by_product, "id", "left"
    )
    return joined_df.select(
        product_sk,
        *member_arrays,
        *FACT_MEASURES,
        F.col("loaded_at").alias("load_time"),
        "load_seq"
    )


def publish_with_null_counts(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Replace the fact table, and write its null key counts to the log and the monitoring layer."""
    stored_facts = warehouse.replace(FACT_NUTRITION, facts)
    null_counts = count_rows(
        {(key,): not_null(stored_facts, key) for key in FACT_KEYS},
        ["column_name"],
        "null_rows",
    )
    logger.info(
        "Fact rows with a null key: %s",
        dict(warehouse.replace(NULL_KEYS, null_counts).collect()),
    )
    return stored_facts


def fact_on_stored_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table without running the snapshots, setting unknown keys to null."""
    products = materialize(
        read_staged(spark, data_dir).select(
            "id", *LIST_COLUMNS, *FACT_MEASURES, *LOAD_ORDER
        )
    )
    known_ids = read_history(spark, data_dir).filter(is_open()).select("id").distinct()
    facts = build_facts_with_known_keys(
        products, known_ids, read_current_members(spark, data_dir)
    )
    return publish_with_null_counts(Warehouse.for_trial(spark), facts)
