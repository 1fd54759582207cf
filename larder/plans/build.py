"""Build the silver, snapshot and gold layers from the raw table and run data quality checks on them.

An interrupted build is safe to rerun: silver and gold are fully overwritten, and merging the same staged
products into a snapshot again is a no-op.
"""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.gold.dimensions import (
    build_bridge_table,
    build_member_dimension,
    build_product_dimension,
)
from larder.gold.fact import prepare_fact_products, numbered_facts
from larder.history.retire import filter_active_products, read_active_ids
from larder.history.snapshots import snapshot_members, snapshot_products
from larder.ingest.raw_table import RAW_ORDER, attach_raw_table, read_raw_table
from larder.operators.rows import count_rows
from larder.plans.serving import publish_monitors
from larder.quality.column_tests import all_passed, record_tests
from larder.scratch import materialize, create_scratch_dir
from larder.session import run_concurrently
from larder.silver.members import stage_list_items
from larder.silver.products import stage_products
from larder.sources import layout
from larder.sources.folders import Folder
from larder.sources.inputs import has_input, read_optional_input
from larder.sources.schemas import LIST_ATTRIBUTES, TIME, ListAttribute, column
from larder.sources.table import TableSpec
from larder.sources.warehouse import DRY_RUN_TIME, Warehouse

logger = logging.getLogger(__name__)

LAST_BUILD = TableSpec(
    "monitoring",
    "last_build",
    StructType([column("run_time", TIME, "Of the last build begun")]),
)


class BackdatedRunError(ValueError):
    """Raised when the run time precedes that of a previous build, which would close versions before they opened."""


@dataclass(frozen=True)
class Build:
    """The warehouse, test results and overall test status of a completed build."""

    warehouse: Warehouse
    tests: DataFrame

    @property
    def passed(self) -> bool:
        return all_passed(self.tests)

    def table_sizes(self) -> DataFrame:
        """Return ``layer``, ``table_name`` and ``row_count`` for each of the sixteen built tables."""
        tables = {
            (spec.layer, spec.name): self.warehouse.read(spec)
            for spec in layout.BUILT_TABLES
        }
        return count_rows(tables, ["layer", "table_name"], "row_count")


def require_not_backdated(warehouse: Warehouse, run_time: datetime) -> None:
    """Raise ``BackdatedRunError`` if a build with a later run time has started, even if it was interrupted."""
    last_build = warehouse.table(LAST_BUILD)
    if (
        last_build.exists()
        and not last_build.read().filter(F.col("run_time") > F.lit(run_time)).isEmpty()
    ):
        raise BackdatedRunError(
            f"{warehouse.root} was already built with a run time after {run_time.isoformat()}"
        )


def run_build(
    spark: SparkSession,
    data_dir: str | None,
    warehouse_dir: str,
    run_time: datetime,
    retire_missing: bool = False,
) -> Build:
    """Stage the full raw table, build and test all downstream tables, and publish the monitoring views.

    A ``products_raw`` input in ``data_dir`` is permanently attached to the raw table, and missing history tables are
    seeded from that directory. With ``retire_missing``, products absent from the directory's last complete crawl are
    excluded and their versions closed. Test failures are stored and logged but do not abort the build.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    require_not_backdated(warehouse, run_time)
    if data_dir and not Folder(spark, data_dir).exists():
        raise FileNotFoundError(f"There is no data folder {data_dir}")
    if data_dir and has_input(spark, data_dir, "products_raw"):
        attach_raw_table(warehouse, data_dir)

    raw = read_raw_table(warehouse)
    active_ids = read_active_ids(spark, data_dir, raw) if retire_missing else None
    build_marker = spark.range(1, numPartitions=1).withColumn(
        "run_time", F.lit(run_time)
    )
    staged = filter_active_products(stage_products(raw, RAW_ORDER), active_ids)
    _, products = warehouse.replace_all(
        {LAST_BUILD: build_marker, layout.STG_PRODUCTS: staged}
    )

    def read_seed(name: str) -> DataFrame | None:
        return read_optional_input(spark, data_dir, name) if data_dir else None

    def write_product_tables() -> None:
        history = snapshot_products(
            warehouse, products, run_time, read_seed("product_history"), active_ids
        )
        warehouse.table(layout.DIM_PRODUCT).replace(build_product_dimension(history))

    def write_fact_table() -> None:
        warehouse.table(layout.FACT_NUTRITION).replace(
            numbered_facts(materialize(prepare_fact_products(products)))
        )

    def write_member_tables(attribute: ListAttribute) -> None:
        warehouse.table(layout.STG_MEMBERS[attribute]).replace(
            stage_list_items(products, attribute, run_time)
        )
        bridge = warehouse.replace(
            layout.BRIDGES[attribute], build_bridge_table(products, attribute)
        )
        history = snapshot_members(
            warehouse, attribute, bridge, run_time, read_seed(attribute.history_name)
        )
        warehouse.table(layout.DIM_MEMBERS[attribute]).replace(
            build_member_dimension(history, attribute)
        )

    run_concurrently(
        spark,
        [
            write_product_tables,
            write_fact_table,
            *(partial(write_member_tables, attribute) for attribute in LIST_ATTRIBUTES),
        ],
    )

    checks = [
        partial(record_tests, warehouse, layout.BUILT_TABLES, run_time),
        partial(publish_monitors, warehouse),
    ]
    test_results, _ = run_concurrently(spark, checks)
    logger.info("Built %s", warehouse.root)
    return Build(warehouse, test_results)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and test the sixteen warehouse tables and return their row counts."""
    return run_build(
        spark, data_dir, create_scratch_dir(spark, "warehouse"), DRY_RUN_TIME
    ).table_sizes()


def schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a build and return all uniqueness and not-null test results, including passing tests."""
    return run_build(
        spark, data_dir, create_scratch_dir(spark, "warehouse"), DRY_RUN_TIME
    ).tests.drop("tested_at")
