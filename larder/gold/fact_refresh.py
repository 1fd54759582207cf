"""Incrementally refresh the stored fact table, updating only the products in new loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.days import utc_day, utc_midnight
from larder.functions.keys import generate_unused_ids
from larder.gold.fact import explode_combinations, prepare_fact_products, numbered_facts
from larder.scratch import materialize
from larder.silver.products import read_raw, stage_products
from larder.sources.layout import FACT_NUTRITION
from larder.sources.schemas import FACT_KEYS, FACT_MEASURES
from larder.sources.warehouse import Warehouse


def compute_fact_changes(facts: DataFrame, prepared_products: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes that sync ``facts`` with the output of ``prepare_fact_products``.

    Updates keep their ``fact_id`` and inserts get unused ones. A newer ``load_time`` alone is not a change.
    """

    def prepare_join_side(df: DataFrame, alias: str, *extra_columns: str) -> DataFrame:
        values = F.struct(F.struct(*FACT_MEASURES).alias("measures"), "load_time")
        return df.select(
            "product_sk",
            F.struct(*FACT_KEYS[1:]).alias("members"),
            values.alias(alias),
            *extra_columns
        )

    old, new = F.col("old"), F.col("new")
    existing_df = prepare_join_side(
        facts.join(prepared_products, "product_sk", "left_semi"), "old", "fact_id"
    )
    joined_df = existing_df.join(
        prepare_join_side(explode_combinations(prepared_products), "new"),
        ["product_sk", "members"],
        "full",
    )
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        joined_df.filter(~old["measures"].eqNullSafe(new["measures"]))
        .withColumns(
            {
                "shown": F.coalesce(new, old),
                "fact_id": F.coalesce("fact_id", generate_unused_ids(facts, "fact_id")),
            }
        )
        .withColumn("change_type", change_type)
        .select(
            "fact_id",
            "product_sk",
            "members.*",
            "change_type",
            "shown.measures.*",
            "shown.load_time",
        )
    )


def refresh_fact(warehouse: Warehouse, products: DataFrame) -> DataFrame:
    """Merge newly staged products into the warehouse's fact table, and return the applied changes."""
    table = warehouse.table(FACT_NUTRITION)
    changes = materialize(
        compute_fact_changes(table.read(), materialize(prepare_fact_products(products)))
    )
    is_delete = F.col("change_type") == "delete"
    table.upsert(changes.filter(~is_delete), removed=changes.filter(is_delete))
    return changes


def fact_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table inserts, updates and deletes caused by the latest day of loads."""
    raw_df = read_raw(spark, data_dir)
    last_day = raw_df.agg(utc_day(F.max("loaded_at"))).first()[0]
    is_prior_load = F.col("loaded_at") < utc_midnight(F.lit(last_day).cast("date"))
    warehouse = Warehouse.for_trial(spark)
    warehouse.replace(
        FACT_NUTRITION,
        numbered_facts(
            materialize(
                prepare_fact_products(stage_products(raw_df.filter(is_prior_load)))
            )
        ),
    )
    return refresh_fact(
        warehouse, stage_products(raw_df.filter(~is_prior_load))
    ).select(*FACT_KEYS, "change_type", *FACT_MEASURES)
