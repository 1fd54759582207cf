"""Incrementally update the nutrition-by-brand report from a stream of raw rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.reports.brands import BRAND_MEANS, fact_rows_per_brand
from larder.scratch import materialize
from larder.silver.members import explode_members
from larder.sources.inputs import stream_input
from larder.sources.schemas import (
    BRAND,
    DOUBLE,
    INT,
    LIST_COLUMNS,
    LONG,
    NUTRIENTS,
    PRODUCT,
    column,
)
from larder.sources.table import Partitioning, TableSpec
from larder.sources.warehouse import Warehouse
from larder.streaming.products import aggregate_latest_records
from larder.streaming.runner import process_available_batches

# Part of the storage layout: must not change for an existing warehouse.
NUM_BUCKETS = 32


def _hash_bucket(column_name: str) -> Column:
    return F.pmod(F.xxhash64(column_name), F.lit(NUM_BUCKETS)).cast("int")


_PRODUCT_COUNT = column("product_count", LONG, "Products that list the brand")

CONTRIBUTIONS = TableSpec(
    "reports",
    "brand_contributions",
    StructType(
        [
            *(PRODUCT[name] for name in ["id", "brands", *NUTRIENTS]),
            column(
                "rows_per_brand",
                LONG,
                "Fact rows of the product for each of its brands",
            ),
        ]
    ),
    key=("id",),
    partitioning=Partitioning(lambda: _hash_bucket("id")),
)
SUBTOTALS = TableSpec(
    "reports",
    "brand_subtotals",
    StructType(
        [
            BRAND.member,
            column("id_bucket", INT, "Bucket of the products that are summed"),
            _PRODUCT_COUNT,
            column("fact_rows", LONG, "Their fact rows"),
            *(
                column(f"{name}_sum", DOUBLE, "Sum over those rows")
                for name in NUTRIENTS
            ),
            *(
                column(f"{name}_rows", LONG, "Those rows that have a value")
                for name in NUTRIENTS
            ),
        ]
    ),
    key=("brand_name", "id_bucket"),
    partitioning=Partitioning(lambda: _hash_bucket("brand_name")),
)
LIVE_BRAND_NUTRITION = TableSpec(
    "reports",
    "live_brand_nutrition",
    StructType([BRAND.member, _PRODUCT_COUNT, *BRAND_MEANS]),
    key=("brand_name",),
)


def follow_brand_nutrition(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Incrementally update and return the brand nutrition report.

    Each brand has one subtotal per product id bucket. A batch re-aggregates only the buckets containing its
    products, then rolls up the subtotals of their current and previous brands. Subtracting old values from running
    sums would be cheaper, but one extreme or NaN value would permanently corrupt a brand's totals, even after the
    product was corrected.
    """
    contributions_table, subtotals_table, report_table = map(
        warehouse.table, [CONTRIBUTIONS, SUBTOTALS, LIVE_BRAND_NUTRITION]
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = materialize(batch_df, warehouse.spark)
        existing_df = contributions_table.read_beside(updates_df)
        old_and_new_df = existing_df.join(updates_df, "id", "left_semi").unionByName(
            updates_df
        )
        affected_keys_df = materialize(
            _aggregate_subtotals(old_and_new_df).select(*SUBTOTALS.key)
        )
        recomputed_df = _aggregate_subtotals(
            existing_df.join(updates_df, "id", "left_anti").unionByName(updates_df)
        )
        subtotals_table.upsert(
            recomputed_df.join(affected_keys_df, affected_keys_df.columns, "left_semi"),
            removed=affected_keys_df,
        )
        brand_subtotals_df = subtotals_table.read_beside(affected_keys_df).join(
            affected_keys_df, "brand_name", "left_semi"
        )
        report_table.upsert(
            _aggregate_totals(brand_subtotals_df), removed=affected_keys_df
        )
        # Write contributions last so that a retried batch can still find its products' previous brands.
        contributions_table.upsert(updates_df)

    products_df = aggregate_latest_records(raw, *LIST_COLUMNS, *NUTRIENTS).withColumn(
        "rows_per_brand", fact_rows_per_brand()
    )
    process_available_batches(
        warehouse,
        LIVE_BRAND_NUTRITION.name,
        products_df.select(*CONTRIBUTIONS.schema.names),
        process_batch,
    )
    return report_table.read()


def _aggregate_subtotals(contributions_df: DataFrame) -> DataFrame:
    weight = F.col("rows_per_brand")
    exploded_df = explode_members(
        contributions_df,
        BRAND,
        _hash_bucket("id").alias("id_bucket"),
        *NUTRIENTS,
        weight,
    )
    return exploded_df.groupBy(*SUBTOTALS.key).agg(
        F.count("*").alias("product_count"),
        F.sum(weight).alias("fact_rows"),
        *[F.sum(F.col(name) * weight).alias(f"{name}_sum") for name in NUTRIENTS],
        *[
            F.sum(F.when(F.col(name).isNotNull(), weight)).alias(f"{name}_rows")
            for name in NUTRIENTS
        ],
    )


def _aggregate_totals(subtotals_df: DataFrame) -> DataFrame:
    means = [F.sum(f"{name}_sum") / F.sum(f"{name}_rows") for name in NUTRIENTS]
    totals_df = subtotals_df.groupBy("brand_name").agg(
        F.sum("product_count"), F.sum("fact_rows"), *means
    )
    return totals_df.toDF(*LIVE_BRAND_NUTRITION.schema.names)


def stream_brand_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream product changes into a scratch warehouse and return the brand nutrition report."""
    return follow_brand_nutrition(
        Warehouse.for_trial(spark), stream_input(spark, data_dir, "products_raw")
    )
