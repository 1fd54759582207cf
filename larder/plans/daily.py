"""The daily job: land the crawl, load the files, build the warehouse and write the report.

Each step tracks its progress in the warehouse, so an interrupted job is safe to rerun.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.ingest.landing import land_pages
from larder.ingest.loading import load_files, load_folder, load_landed_runs
from larder.plans.build import Build, require_not_backdated, run_build
from larder.reports.brands import BRAND_MEANS, compute_brand_means_from_fact
from larder.scratch import create_scratch_dir
from larder.session import run_concurrently
from larder.sources.inputs import read_optional_input
from larder.sources.layout import DIM_MEMBERS, FACT_NUTRITION
from larder.sources.schemas import BRAND
from larder.sources.table import TableSpec
from larder.sources.warehouse import DRY_RUN_TIME, Warehouse

NUTRITION_BY_BRAND = TableSpec(
    "reports", "nutrition_by_brand", StructType([BRAND.member, *BRAND_MEANS])
)


def run_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    run_time: datetime,
    csv_dirs: Sequence[str] = (),
    retire_missing: bool = False,
) -> Build:
    """Run the full pipeline on the input tables in ``data_dir`` and any CSV directories in ``csv_dirs``.

    Missing input tables are treated as empty. The crawl is loaded last, so its records count as the latest.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    require_not_backdated(warehouse, run_time)
    pages, files = (
        read_optional_input(spark, data_dir, name)
        for name in ["api_pages", "landed_files"]
    )
    run_concurrently(
        spark,
        [
            partial(land_pages, warehouse, pages),
            partial(load_files, warehouse, files, run_time),
        ],
    )
    for csv_dir in csv_dirs:
        load_folder(warehouse, csv_dir, run_time)
    load_landed_runs(warehouse, run_time)

    build_result = run_build(spark, data_dir, warehouse_dir, run_time, retire_missing)
    report = compute_brand_means_from_fact(
        warehouse.read(FACT_NUTRITION), warehouse.read(DIM_MEMBERS[BRAND])
    )
    warehouse.table(NUTRITION_BY_BRAND).replace(report)
    return build_result


def daily_catalogue_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a day's crawl and files into the star schema and return the brand report."""
    return run_daily(
        spark, data_dir, create_scratch_dir(spark, "warehouse"), DRY_RUN_TIME
    ).warehouse.read(NUTRITION_BY_BRAND)
