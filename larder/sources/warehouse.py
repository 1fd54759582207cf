"""Warehouse storage: a root folder with a subfolder for each layer and table."""

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.scratch import create_scratch_dir
from larder.session import run_concurrently
from larder.sources.folders import Folder
from larder.sources.table import Table, TableSpec

# Dry runs use a fixed timestamp so that their results are comparable across days.
DRY_RUN_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)


def register_view(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Register ``df`` as the temporary view ``LAYER_NAME`` and return it."""
    df.createOrReplaceTempView(f"{spec.layer}_{spec.name}")
    return df


class Warehouse:
    """Provides access to the tables under ``root``, which can be on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).uri()

    @classmethod
    def for_trial(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory, so dry runs do not modify a real one."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Return the ``Table`` for ``spec``."""
        return Table(self.spark, f"{self.root}/{spec.layer}/{spec.name}", spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Return a table's current rows, or an empty DataFrame if it has never been written."""
        return self.table(spec).read()

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Replace a table and return its stored rows."""
        table = self.table(spec)
        table.replace(df)
        return table.read()

    def replace_all(self, tables: Mapping[TableSpec, DataFrame]) -> list[DataFrame]:
        """Replace several tables concurrently and return their stored rows."""
        return run_concurrently(
            self.spark, [partial(self.replace, spec, df) for spec, df in tables.items()]
        )
