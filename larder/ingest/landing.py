"""Land crawled pages as CSV files, processing each fetch exactly once.

Tasks write and name a run's files in a staging folder that loads do not read. The run then commits its fetches
to the ledger, and only afterwards moves that folder into the landing folder. A run that fails before the commit
leaves nothing loadable and can simply be rerun; one that fails after it is completed by the next run.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.numbers import decimal_value
from larder.ingest.ledger import filter_unprocessed
from larder.ingest.pages import (
    API_PRODUCT,
    distinct_fetches,
    is_good_fetch,
    is_product,
    product_entries,
    product_texts,
)
from larder.scratch import materialize
from larder.session import run_concurrently
from larder.sources.folders import Folder
from larder.sources.inputs import read_input
from larder.sources.schemas import API_PAGES, NUTRIENTS, PRODUCT_COLUMNS
from larder.sources.table import TableSpec
from larder.sources.warehouse import Warehouse

RECORDS_PER_FILE = 10_000

LANDED_FETCHES = TableSpec(
    "bronze", "landed_fetches", StructType([API_PAGES["fetch_id"]])
)
FAILED_FETCHES = TableSpec("quarantine", "failed_fetches", API_PAGES)

CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def landing_folder(warehouse: Warehouse) -> str:
    """Return the path of the warehouse's landing folder for crawled CSV files."""
    return f"{warehouse.root}/bronze/files"


def run_folder(warehouse: Warehouse, run_no: int) -> str:
    """Return the path of the folder that holds a completed run's files."""
    return f"{landing_folder(warehouse)}/{_run_name(run_no)}"


def recover_last_run(warehouse: Warehouse) -> int:
    """Return the last committed run number (0 if none), publishing its files if it failed before doing so."""
    run_no = warehouse.table(LANDED_FETCHES).last_batch()
    _publish(warehouse, run_no)
    return run_no


def land_pages(
    warehouse: Warehouse, pages: DataFrame, records_per_file: int = RECORDS_PER_FILE
) -> DataFrame:
    """Land the unprocessed fetches and return their products as written, with string values."""
    ledger = warehouse.table(LANDED_FETCHES)
    run_no = recover_last_run(warehouse) + 1
    fetches = filter_unprocessed(distinct_fetches(pages), ledger, "fetch_id")
    entries = materialize(_explode_page_entries(fetches))
    products = entries.filter(F.col("product").isNotNull()).select(
        "fetched_at", "fetch_id", "position", *product_texts(F.col("product"))
    )
    if not entries.isEmpty():
        failures = entries.filter(F.col("failure").isNotNull()).select("failure.*")
        staging_dir = f"{warehouse.root}/bronze/attempts/{_run_name(run_no)}/{len(_attempts(warehouse, run_no)) + 1:04d}"
        run_concurrently(
            warehouse.spark,
            [
                partial(_write_files, products, staging_dir, records_per_file),
                partial(warehouse.table(FAILED_FETCHES).append, failures, run_no),
            ],
        )
        ledger.append(entries.filter(F.col("position") == 1), run_no)
        _publish(warehouse, run_no)
    return products


def _explode_page_entries(fetches: DataFrame) -> DataFrame:
    """Explode pages into one row per entry. A failed or empty fetch yields a single row at position 1."""
    validated = fetches.withColumn(
        "failure", F.when(~is_good_fetch(), F.struct(*API_PAGES.names))
    )
    entries = F.posexplode_outer(
        F.when(F.col("failure").isNull(), product_entries())
    ).alias("index", "entry")
    position = F.coalesce(F.col("index") + 1, F.lit(1)).alias("position")
    product = F.when(
        is_product(F.col("entry")), F.from_json("entry", API_PRODUCT)
    ).alias("product")
    return validated.select("*", entries).select(
        "fetch_id", "fetched_at", "failure", position, product
    )


def _write_files(products: DataFrame, path: str, records_per_file: int) -> None:
    """Write products to CSV in crawl order, because the load treats later files and records as newer.

    Files are numbered by partition id, then by sequence within the partition. Each is renamed to its final name
    only once fully written, and a retried task writes the same records under the same name.
    """
    folder = Folder(products.sparkSession, path)
    folder.create()
    fs, folder_path = folder.for_tasks()
    header = ",".join(PRODUCT_COLUMNS)

    # Nested so that it is pickled by value and the executors do not need this package installed.
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        records = (record for batch in batches for record in batch[0].to_pylist())
        for file_no in count(1):
            if not (lines := list(islice(records, records_per_file))):
                return iter([])
            temp_path = f"{folder_path}/.attempt_{task.taskAttemptId()}"
            with fs.open_output_stream(temp_path) as file:
                file.write("\n".join([header, *lines, ""]).encode())
            fs.move(
                temp_path,
                f"{folder_path}/product_part_{task.partitionId():07d}{file_no:06d}.csv",
            )

    ordered = products.orderBy("fetched_at", "fetch_id", "position")
    ordered.select(F.to_csv(F.struct(*PRODUCT_COLUMNS), CSV_OPTIONS)).mapInArrow(
        write_partition, "nothing int"
    ).collect()


def _run_name(run_no: int) -> str:
    return f"run_{run_no:08d}"


def _attempts(warehouse: Warehouse, run_no: int) -> list[str]:
    return sorted(
        Folder(
            warehouse.spark, f"{warehouse.root}/bronze/attempts/{_run_name(run_no)}"
        ).children()
    )


def _publish(warehouse: Warehouse, run_no: int) -> None:
    """Move a committed run's files into the landing folder, unless already published.

    The run's last attempt is the one that was committed.
    """
    bronze = Folder(warehouse.spark, f"{warehouse.root}/bronze")
    run_name = _run_name(run_no)
    if (attempts := _attempts(warehouse, run_no)) and not bronze.contains(
        f"files/{run_name}"
    ):
        Folder(warehouse.spark, landing_folder(warehouse)).create()
        bronze.rename(f"attempts/{run_name}/{attempts[-1]}", f"files/{run_name}")


def crawl_pages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crawled products to CSV files and return them with their source fetch and position."""
    products = land_pages(
        Warehouse.for_trial(spark), read_input(spark, data_dir, "api_pages")
    )
    return products.drop("fetched_at").withColumns(
        {name: decimal_value(F.col(name)) for name in NUTRIENTS}
    )
