"""Helpers for building small input tables."""

import csv
import io
import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.sources.schemas import INPUT_SCHEMAS, PRODUCT_COLUMNS

START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)
CSV_HEADER = ",".join(PRODUCT_COLUMNS)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


def make_timestamp(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return ``START_TIME`` plus the given offset."""
    return START_TIME + timedelta(days=days, **timedelta_kwargs)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict] | list[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts; omitted columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_raw_rows(*rows: dict) -> list[dict]:
    """Build raw rows in load order, each defaulting to a unique product id and a placeholder name."""
    return [
        {
            "load_seq": load_seq,
            "id": f"p{load_seq}",
            "product_name": "Thing",
            "loaded_at": START_TIME,
        }
        | row
        for load_seq, row in enumerate(rows, start=1)
    ]


def make_raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a ``products_raw`` DataFrame with the defaults from ``make_raw_rows``."""
    return make_df(spark, INPUT_SCHEMAS["products_raw"], make_raw_rows(*rows))


def make_fetch(fetch_id: int, *products: object, **overrides: object) -> dict:
    """Build an ``api_pages`` row for a successful fetch; the page number defaults to ``fetch_id``."""
    row = {
        "fetch_id": fetch_id,
        "crawl_id": 1,
        "page_no": fetch_id,
        "attempt": 1,
        "http_status": 200,
    }
    return (
        row
        | {
            "fetched_at": make_timestamp(seconds=fetch_id),
            "body": json.dumps({"products": products}),
        }
        | overrides
    )


def make_csv_text(
    records: list[list], line_terminator: str = "\r\n", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    """Serialize product records, with a header row, using Python's CSV writer."""
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        [PRODUCT_COLUMNS, *records]
    )
    return buffer.getvalue()


def make_landed_file(part_number: int, text: str, **overrides: object) -> dict:
    """Build a ``landed_files`` row for a product CSV file."""
    return {
        "file_path": f"bronze/product_part_{part_number}.csv",
        "landed_at": START_TIME,
        "file_text": text,
    } | overrides


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name])), path
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` and return its path; omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)
