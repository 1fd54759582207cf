"""Retire products that have been deleted from the catalogue.

A regular crawl covers only some products, so it cannot detect deletions. A sweep lists all ids, but it can
confirm a deletion only if none of its pages are missing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.cleaning import cleaned
from larder.history.snapshots import read_history, snapshot_products
from larder.operators.skew import join_lookup
from larder.operators.snapshot import is_open
from larder.scratch import materialize
from larder.silver.products import read_raw, stage_products
from larder.sources.inputs import read_input
from larder.sources.warehouse import DRY_RUN_TIME, Warehouse


def last_complete_sweep(crawls: DataFrame, pages: DataFrame) -> int | None:
    """Return the start, in epoch microseconds, of the latest sweep whose crawls all finished with no missing pages."""
    page_numbers = pages.select("crawl_id", "page_no").distinct()
    joined = join_lookup(
        page_numbers,
        crawls.select("crawl_id", "page_count"),
        ["crawl_id"],
        spread_by=["page_no"],
    )
    received = (
        joined.filter(F.col("page_no").between(1, F.col("page_count")))
        .groupBy("crawl_id")
        .count()
    )
    is_complete = F.col("finished_at").isNotNull() & (
        F.coalesce("count", F.lit(0)) >= F.col("page_count")
    )
    sweeps = (
        crawls.join(received, "crawl_id", "left")
        .groupBy("sweep_at")
        .agg(F.bool_and(is_complete).alias("is_complete"))
    )
    return sweeps.filter("is_complete").agg(F.unix_micros(F.max("sweep_at"))).first()[0]


def get_active_ids(
    crawls: DataFrame, pages: DataFrame, raw: DataFrame
) -> DataFrame | None:
    """Return the distinct cleaned ids seen in a sweep or raw row since the last complete sweep started.

    Returns None if there is no complete sweep.
    """
    if (sweep_start := last_complete_sweep(crawls, pages)) is None:
        return None
    cutoff = F.timestamp_micros(F.lit(sweep_start))
    recent_crawls = crawls.filter(F.col("sweep_at") >= cutoff).select("crawl_id")
    recent_pages = join_lookup(
        pages, recent_crawls, ["crawl_id"], spread_by=["listing_id"], how="left_semi"
    )
    raw_ids = raw.filter(F.coalesce("crawled_at", "loaded_at") >= cutoff).select("id")
    seen_ids = raw_ids.union(recent_pages.select(F.explode("product_ids")))
    return materialize(seen_ids.withColumn("id", cleaned("id")).distinct())


def read_active_ids(
    spark: SparkSession, data_dir: str, raw: DataFrame
) -> DataFrame | None:
    """Run ``get_active_ids`` on the sweeps in ``data_dir``."""
    return get_active_ids(
        read_input(spark, data_dir, "sweep_crawls"),
        read_input(spark, data_dir, "sweep_pages"),
        raw,
    )


def filter_active_products(
    products: DataFrame, active_ids: DataFrame | None
) -> DataFrame:
    """Filter staged products to ``active_ids``, or return them all if it is None."""
    return (
        products if active_ids is None else products.join(active_ids, "id", "left_semi")
    )


def snapshot_retire_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product history after a snapshot that also retires products missing from a complete sweep."""
    raw = read_raw(spark, data_dir)
    previous_history = read_history(spark, data_dir)
    active_ids = read_active_ids(spark, data_dir, raw)
    products = materialize(filter_active_products(stage_products(raw), active_ids))
    history = snapshot_products(
        Warehouse.for_trial(spark), products, DRY_RUN_TIME, previous_history, active_ids
    )

    open_versions = previous_history.filter(is_open()).select(
        "id", "version_id", F.lit(True).alias("retired")
    )
    retired = open_versions.limit(0)
    if active_ids is not None:
        retired = join_lookup(
            open_versions, active_ids, ["id"], spread_by=["version_id"], how="left_anti"
        )
    return (
        history.join(retired.drop("id"), "version_id", "left")
        .drop("version_id")
        .fillna(False, ["retired"])
    )
