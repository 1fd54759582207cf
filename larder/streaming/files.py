"""Streaming ingestion of landed CSV files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.ingest.loading import RAW_RECORDS, load_files
from larder.sources.inputs import stream_input
from larder.sources.schemas import PRODUCT_COLUMNS
from larder.sources.warehouse import DRY_RUN_TIME, Warehouse
from larder.streaming.runner import process_available_batches


def stream_landed_files(
    warehouse: Warehouse,
    files_df: DataFrame,
    run_time: datetime,
    checkpoint_name: str = "landed_files",
) -> DataFrame:
    """Load a stream of files, checkpointing under ``checkpoint_name``, and return the raw table.

    Each batch runs as a regular bulk load. The load ledger makes replays idempotent and allows bulk and
    streaming loads to alternate on the same warehouse.
    """
    process_available_batches(
        warehouse,
        checkpoint_name,
        files_df,
        lambda batch_df, _: load_files(warehouse, batch_df, run_time),
    )
    return warehouse.read(RAW_RECORDS)


def stream_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each landed file into a scratch warehouse exactly once and return the raw records."""
    files_df = stream_input(spark, data_dir, "landed_files")
    records_df = stream_landed_files(Warehouse.for_trial(spark), files_df, DRY_RUN_TIME)
    return records_df.select("file_path", "record_no", *PRODUCT_COLUMNS, "landed_at")
