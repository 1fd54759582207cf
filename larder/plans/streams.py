"""Run streaming jobs against a persistent warehouse, resuming each from its previous run."""

from datetime import datetime, timezone
from hashlib import sha256

from pyspark.sql import DataFrame

from larder.history.snapshots import get_current_members
from larder.sources.inputs import stream_input, stream_landing_folder
from larder.sources.layout import SNAP_MEMBERS
from larder.sources.warehouse import Warehouse
from larder.streaming.brands import follow_brand_nutrition
from larder.streaming.crawls import follow_health, follow_sessions
from larder.streaming.files import stream_landed_files
from larder.streaming.monitors import follow_duplicates, stream_unknown_members
from larder.streaming.products import follow_products, follow_versions


def _ingest_landed_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    return stream_landed_files(warehouse, files, datetime.now(timezone.utc))


def _track_unknown_members(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    return stream_unknown_members(
        warehouse, raw, get_current_members(map(warehouse.read, SNAP_MEMBERS.values()))
    )


# Stream name -> (handler, source table).
STREAMS = {
    "files": (_ingest_landed_files, "landed_files"),
    "products": (follow_products, "products_raw"),
    "versions": (follow_versions, "products_raw"),
    "brand_nutrition": (follow_brand_nutrition, "products_raw"),
    "unknown_members": (_track_unknown_members, "products_raw"),
    "duplicates": (follow_duplicates, "products_raw"),
    "crawl_health": (follow_health, "api_pages"),
    "crawl_sessions": (follow_sessions, "api_pages"),
}


def run_stream(
    warehouse: Warehouse, name: str, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process new files from the stream's source table into the warehouse and return its output table."""
    handler, source = STREAMS[name]
    return handler(
        warehouse, stream_input(warehouse.spark, data_dir, source, files_per_batch)
    )


def ingest_new_csv_files(warehouse: Warehouse, csv_dir: str) -> DataFrame:
    """Stream new CSV files under the ``csv_dir`` directory into the raw table and return that table."""
    files = stream_landing_folder(warehouse.spark, csv_dir)
    stream_name = f"folder_{sha256(csv_dir.encode()).hexdigest()[:16]}"
    return stream_landed_files(
        warehouse, files, datetime.now(timezone.utc), stream_name
    )
