"""Run warehouse commands step by step: build, load the landed files, and rebuild a day later."""

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.ingest.loading import LoadCounts, load_files
from larder.operators.rows import union_all
from larder.operators.skew import join_lookup
from larder.plans.build import run_build
from larder.plans.serving import publish_monitors
from larder.quality.duplicates import DUPLICATE_REPORT
from larder.quality.layers import LAYER_COUNTS
from larder.scratch import create_scratch_dir
from larder.sources.inputs import read_checked_input
from larder.sources.layout import DIM_PRODUCT, FACT_NUTRITION
from larder.sources.warehouse import DRY_RUN_TIME, Warehouse


def run_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str, run_time: datetime
) -> LoadCounts:
    """Append new ``landed_files`` in ``data_dir`` to the raw table and refresh the monitoring views without a build."""
    warehouse = Warehouse(spark, warehouse_dir)
    counts = load_files(
        warehouse, read_checked_input(spark, data_dir, "landed_files"), run_time
    )
    publish_monitors(warehouse)
    return counts


def _run_trial_steps(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[str, Warehouse]]:
    """Build, load and rebuild in one scratch directory, yielding the step name and reopened warehouse after each."""
    warehouse_dir = create_scratch_dir(spark, "warehouse")
    next_day = DRY_RUN_TIME + timedelta(days=1)
    run_build(spark, data_dir, warehouse_dir, DRY_RUN_TIME)
    yield "built", Warehouse(spark, warehouse_dir)
    run_load(spark, data_dir, warehouse_dir, next_day)
    yield "loaded", Warehouse(spark, warehouse_dir)
    run_build(spark, None, warehouse_dir, next_day)
    yield "rebuilt", Warehouse(spark, warehouse_dir)


def load_then_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension with each product's fact row count after a build, load and rebuild."""
    warehouse = dict(_run_trial_steps(spark, data_dir))["rebuilt"]
    fact_counts = (
        warehouse.read(FACT_NUTRITION)
        .groupBy("product_sk")
        .agg(F.count("*").alias("fact_rows"))
    )
    versions = join_lookup(
        warehouse.read(DIM_PRODUCT),
        fact_counts,
        ["product_sk"],
        spread_by=["product_version_sk"],
    )
    return versions.drop("product_version_sk").fillna(0, ["fact_rows"])


def live_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate report and layer counts after each of the build, load and rebuild steps."""
    metrics = []
    for step, warehouse in _run_trial_steps(spark, data_dir):
        views = publish_monitors(warehouse)
        duplicate_cols = [
            F.lit("duplicates"),
            "check_type",
            "key_value",
            "occurrence_count",
        ]
        layer_cols = [F.lit("layers"), "layer", F.lit(None).cast("string"), "row_count"]
        metrics.append(views[DUPLICATE_REPORT].select(F.lit(step), *duplicate_cols))
        metrics.append(views[LAYER_COUNTS].select(F.lit(step), *layer_cols))
    return union_all(
        df.toDF("moment", "monitor", "label", "key_value", "row_count")
        for df in metrics
    )
