"""The unified raw table that all warehouse commands read.

It is the union of the records loaded by the warehouse and any attached raw tables, which hold previously loaded
data. Attached tables are read in place rather than copied, so they must not be moved or deleted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.ingest.loading import RAW_RECORDS
from larder.operators.rows import union_all
from larder.sources.folders import Folder
from larder.sources.inputs import read_checked_input, read_input
from larder.sources.schemas import PRODUCT_COLUMNS, TEXT, column
from larder.sources.table import TableSpec
from larder.sources.warehouse import Warehouse

ATTACHED_TABLES = TableSpec(
    "raw",
    "attached_tables",
    StructType([column("data_dir", TEXT, "Folder that holds a table products_raw")]),
)

# Sort key for raw rows, oldest to newest. The load number takes precedence over timestamps.
RAW_ORDER = ("load_no", "landed_at", "file_path", "load_seq")


def attach_raw_table(warehouse: Warehouse, data_dir: str) -> None:
    """Validate the schema of ``products_raw`` in ``data_dir`` and attach the table, unless already attached."""
    spark = warehouse.spark
    read_checked_input(spark, data_dir, "products_raw")
    if (location := Folder(spark, data_dir).uri()) not in _list_attached_dirs(
        warehouse
    ):
        warehouse.table(ATTACHED_TABLES).append(
            spark.range(1, numPartitions=1).withColumn("data_dir", F.lit(location))
        )


def read_raw_table(warehouse: Warehouse) -> DataFrame:
    """Return the current union of attached and loaded raw records, including the ``RAW_ORDER`` columns."""
    order_defaults = {
        "load_no": F.lit(0),
        "landed_at": F.col("loaded_at"),
        "file_path": F.lit(""),
    }
    attached = [
        read_input(warehouse.spark, data_dir, "products_raw")
        for data_dir in _list_attached_dirs(warehouse)
    ]
    loaded = warehouse.read(RAW_RECORDS).withColumns(
        {"load_seq": F.col("record_no"), "crawled_at": F.lit(None)}
    )
    sources = [*(df.withColumns(order_defaults) for df in attached), loaded]
    return union_all(
        df.select(*PRODUCT_COLUMNS, "crawled_at", "loaded_at", *RAW_ORDER)
        for df in sources
    )


def _list_attached_dirs(warehouse: Warehouse) -> list[str]:
    table = warehouse.table(ATTACHED_TABLES)
    return (
        sorted(row.data_dir for row in table.read().collect()) if table.exists() else []
    )
