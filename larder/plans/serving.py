"""Serving layer: SQL views over the warehouse tables and standard reports on the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.ingest.landing import FAILED_FETCHES
from larder.ingest.loading import RAW_RECORDS, REJECTED_RECORDS
from larder.ingest.raw_table import read_raw_table
from larder.quality.column_tests import TEST_RESULTS
from larder.quality.duplicates import DUPLICATE_REPORT, build_duplicate_report
from larder.quality.layers import LAYER_COUNTS, count_layers
from larder.quality.relationships import check_relationships, count_key_usage
from larder.reports.brands import compute_brand_means_from_fact
from larder.reports.products import count_by_name_and_grade_from_fact
from larder.sources.layout import (
    BUILT_TABLES,
    DIM_MEMBERS,
    DIM_PRODUCT,
    FACT_NUTRITION,
    STG_PRODUCTS,
)
from larder.sources.schemas import BRAND
from larder.sources.table import TableSpec
from larder.sources.warehouse import Warehouse, register_view

SERVED_TABLES = (FAILED_FETCHES, REJECTED_RECORDS, *BUILT_TABLES, TEST_RESULTS)


def register_views(warehouse: Warehouse) -> None:
    """Register the warehouse's current tables as SQL views in the session, e.g. ``gold_fact_nutrition``."""
    register_view(RAW_RECORDS, read_raw_table(warehouse))
    publish_monitors(warehouse)
    for table in map(warehouse.table, SERVED_TABLES):
        if table.exists():
            register_view(table.spec, table.read())


def publish_monitors(warehouse: Warehouse) -> dict[TableSpec, DataFrame]:
    """Register the duplicate report and layer counts as views over the stored tables, and return them.

    The views are never materialized, so they reflect the latest write regardless of which command made it.
    """
    raw = read_raw_table(warehouse)
    products, fact, dim_product = map(
        warehouse.read, [STG_PRODUCTS, FACT_NUTRITION, DIM_PRODUCT]
    )
    monitors = {
        DUPLICATE_REPORT: build_duplicate_report(raw, products, dim_product),
        LAYER_COUNTS: count_layers(raw, products, fact, dim_product),
    }
    return {spec: register_view(spec, df) for spec, df in monitors.items()}


def nutrition_by_brand(warehouse: Warehouse) -> DataFrame:
    """Return the fact row count and mean energy and sugars per current brand, ordered by energy descending."""
    means = compute_brand_means_from_fact(
        warehouse.read(FACT_NUTRITION), warehouse.read(DIM_MEMBERS[BRAND])
    )
    return means.orderBy(F.desc_nulls_last("avg_energy"), "brand_name")


def products_by_grade(warehouse: Warehouse) -> DataFrame:
    """Count fact rows per current product name and grade, best grade first."""
    return count_by_name_and_grade_from_fact(
        warehouse.read(FACT_NUTRITION), warehouse.read(DIM_PRODUCT)
    )


def relationships(warehouse: Warehouse) -> DataFrame:
    """Count the fact rows with no matching current dimension row, for each foreign key."""
    dimensions = [warehouse.read(spec) for spec in [DIM_PRODUCT, *DIM_MEMBERS.values()]]
    return check_relationships(
        count_key_usage(warehouse.read(FACT_NUTRITION)), dimensions
    )


STORED_REPORTS = {
    report.__name__: report
    for report in [nutrition_by_brand, products_by_grade, relationships]
}
