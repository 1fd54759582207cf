"""Bulk load landed CSV files into the raw table, processing each file exactly once.

A load writes its valid and rejected records as one numbered batch, then commits by recording its files in the
ledger under that number. If it fails before the commit, the next load reuses the number and supersedes the
partial output.
"""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.ingest.landing import recover_last_run, run_folder
from larder.ingest.ledger import filter_unprocessed
from larder.ingest.records import (
    get_valid_records,
    parse_file_records,
    is_loadable,
    rejected,
)
from larder.scratch import materialize
from larder.session import run_concurrently
from larder.sources.inputs import read_input, read_landing_folder
from larder.sources.schemas import (
    FILE_PATH,
    LANDED_AT,
    LOAD_NO,
    LOADED_AT,
    LONG,
    PRODUCT,
    PRODUCT_COLUMNS,
    TEXT,
    column,
)
from larder.sources.table import TableSpec
from larder.sources.warehouse import DRY_RUN_TIME, Warehouse

logger = logging.getLogger(__name__)

RECORD_NO = column("record_no", LONG, "Number of the record in its file, from 1")

LOADED_RUNS = TableSpec(
    "raw",
    "loaded_runs",
    StructType([column("run", LONG, "Landing run whose files are loaded")]),
)
LOADED_FILES = TableSpec(
    "raw", "loaded_files", StructType([FILE_PATH, LANDED_AT, LOAD_NO, LOADED_AT])
)
RAW_RECORDS = TableSpec(
    "raw",
    "products",
    StructType([FILE_PATH, RECORD_NO, *PRODUCT, LANDED_AT, LOAD_NO, LOADED_AT]),
)
REJECTED_RECORDS = TableSpec(
    "quarantine",
    "rejected_records",
    StructType(
        [
            FILE_PATH,
            RECORD_NO,
            *(column(field.name, TEXT, field.metadata["comment"]) for field in PRODUCT),
            column("bad_column", TEXT, "First amount that is not a decimal number"),
            column("bad_value", TEXT, "Text found in that column"),
            LANDED_AT,
            LOAD_NO,
        ]
    ),
)


@dataclass(frozen=True)
class LoadCounts:
    """File and record counts for a single load."""

    files: int = 0
    loaded: int = 0
    rejected: int = 0


def next_load_no(warehouse: Warehouse) -> int:
    """Return the next load number. Stored records with this number are uncommitted output of a failed load."""
    return warehouse.table(LOADED_FILES).last_batch() + 1


def load_files(
    warehouse: Warehouse, files: DataFrame, run_time: datetime
) -> LoadCounts:
    """Load the files that are not yet in the ledger. Invalid records are quarantined without failing the load."""
    pending_files = _filter_pending_files(warehouse, files)
    records = materialize(parse_file_records(pending_files))
    return store_load(
        warehouse,
        pending_files,
        get_valid_records(records),
        rejected(records),
        run_time,
    )


def store_load(
    warehouse: Warehouse,
    files: DataFrame,
    valid_records: DataFrame,
    rejected_records: DataFrame,
    run_time: datetime,
) -> LoadCounts:
    """Write and commit the next load. Records that already have a ``load_no`` keep it, preserving their order."""
    load_no = next_load_no(warehouse)

    def append_batch(spec: TableSpec, df: DataFrame) -> int:
        batch = (
            df if "load_no" in df.columns else df.withColumn("load_no", F.lit(load_no))
        )
        return (
            warehouse.table(spec)
            .append(batch.withColumn("loaded_at", F.lit(run_time)), load_no)
            .count()
        )

    writes = [
        partial(append_batch, RAW_RECORDS, valid_records),
        partial(append_batch, REJECTED_RECORDS, rejected_records),
    ]
    record_counts = run_concurrently(warehouse.spark, writes)
    counts = LoadCounts(append_batch(LOADED_FILES, files), *record_counts)
    logger.info("Load %d: %s", load_no, counts)
    return counts


def load_folder(warehouse: Warehouse, folder: str, run_time: datetime) -> LoadCounts:
    """Load the new files under ``folder``, using each file's modification time as ``landed_at``.

    Subfolders whose files are all loaded are listed but not read.
    """
    pending_files = _filter_pending_files(
        warehouse, read_landing_folder(warehouse.spark, folder)
    )
    parent_dir = F.regexp_replace("file_path", "/[^/]*$", "")
    pending_dirs = [
        row[0] for row in pending_files.select(parent_dir).distinct().collect()
    ]
    if not pending_dirs:
        return LoadCounts()
    return load_files(
        warehouse, read_landing_folder(warehouse.spark, *pending_dirs), run_time
    )


def load_landed_runs(warehouse: Warehouse, run_time: datetime) -> LoadCounts:
    """Load the pending landing runs without listing the files of runs that are already loaded.

    Every file gets ``run_time`` as its ``landed_at``, so the path alone determines which file is newer.
    """
    ledger = warehouse.table(LOADED_RUNS)
    runs = range(ledger.last_batch() + 1, recover_last_run(warehouse) + 1)
    if not runs:
        return LoadCounts()
    files = read_landing_folder(
        warehouse.spark, *(run_folder(warehouse, run_no) for run_no in runs)
    )
    counts = load_files(
        warehouse, files.withColumn("landed_at", F.lit(run_time)), run_time
    )
    ledger.append(
        warehouse.spark.range(runs.start, runs.stop, numPartitions=1).toDF("run"),
        runs[-1],
    )
    return counts


def _filter_pending_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    return filter_unprocessed(
        files.filter(is_loadable()), warehouse.table(LOADED_FILES), "file_path"
    )


def load_bronze_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV files into the raw table and return one typed row per valid record."""
    warehouse = Warehouse.for_trial(spark)
    load_files(warehouse, read_input(spark, data_dir, "landed_files"), DRY_RUN_TIME)
    return warehouse.read(RAW_RECORDS).select(
        "file_path", "record_no", *PRODUCT_COLUMNS
    )


def load_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected records and return each with the column and value that failed validation."""
    records = parse_file_records(
        read_input(spark, data_dir, "landed_files")
    ).withColumn("load_no", F.lit(1))
    quarantined = Warehouse.for_trial(spark).replace(
        REJECTED_RECORDS, rejected(records)
    )
    return quarantined.select("file_path", "record_no", "id", "bad_column", "bad_value")
