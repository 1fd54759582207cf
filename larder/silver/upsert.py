"""Incrementally upsert newly landed files into the silver product table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.keys import fingerprint
from larder.ingest.loading import next_load_no
from larder.ingest.records import RECORD_ORDER, get_valid_records, parse_file_records
from larder.scratch import materialize
from larder.silver.products import read_staged, stage_products
from larder.sources.inputs import read_input
from larder.sources.layout import STG_PRODUCTS
from larder.sources.schemas import NUTRIENTS, PRODUCT_COLUMNS, TEXT_COLUMNS
from larder.sources.warehouse import Warehouse


def upsert_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Upsert the latest record per id from ``files``, and return ``id`` and ``action`` for those ids.

    Changes are detected by comparing content hashes, and only new or changed products are written.
    """
    table = warehouse.table(STG_PRODUCTS)
    incoming = stage_products(
        get_valid_records(parse_file_records(files)), RECORD_ORDER
    )
    # Adding 0.0 normalizes -0.0 to 0.0, so both produce the same hash.
    content_hash = fingerprint(
        [*TEXT_COLUMNS, *(F.col(name) + 0.0 for name in NUTRIENTS)]
    )
    stored_hashes = table.read().select("id", content_hash.alias("stored"))
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("stored") == content_hash, "confirmed")
        .otherwise("updated")
    )
    classified = materialize(
        incoming.join(stored_hashes, "id", "left").select(
            *PRODUCT_COLUMNS,
            F.col("landed_at").alias("loaded_at"),
            F.col("record_no").alias("load_seq"),
            F.lit(next_load_no(warehouse)).alias("load_no"),
            action.alias("action"),
        )
    )
    table.upsert(classified.filter(F.col("action") != "confirmed"))
    return classified.select("id", "action")


def upsert_staged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed files into the silver table and return every product with its merge action."""
    warehouse = Warehouse.for_trial(spark)
    warehouse.replace(STG_PRODUCTS, read_staged(spark, data_dir))
    actions = upsert_files(warehouse, read_input(spark, data_dir, "landed_files"))
    products = warehouse.read(STG_PRODUCTS).select(*PRODUCT_COLUMNS)
    return products.join(actions, "id", "left").fillna("untouched", ["action"])
