"""Uniqueness and not-null tests for the silver and gold tables."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators.rows import count_rows
from larder.sources.layout import (
    DIM_MEMBERS,
    DIM_PRODUCT,
    FACT_NUTRITION,
    STG_MEMBERS,
    STG_PRODUCTS,
)
from larder.sources.schemas import FLAG, LIST_ATTRIBUTES, LONG, TEXT, TIME, column
from larder.sources.table import TableSpec
from larder.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

TEST_KEY = ("table_name", "column_name", "test_name")
TEST_RESULTS = TableSpec(
    "monitoring",
    "test_results",
    StructType(
        [
            column("table_name", TEXT, "Tested table"),
            column("column_name", TEXT, "Tested column"),
            column("test_name", TEXT, "Kind of test"),
            column("failures", LONG, "Repeated values, or rows holding null"),
            column("passed", FLAG, "Whether there were no failures"),
            column("tested_at", TIME, "Run time of the job that ran the test"),
        ]
    ),
)


def unique(rows: DataFrame, name: str) -> DataFrame:
    """Return one failure row for each duplicated non-null value."""
    non_null_rows = rows.filter(F.col(name).isNotNull())
    if rows.schema[name].dataType == LONG and _all_distinct(non_null_rows, name):
        non_null_rows = non_null_rows.limit(0)
    return non_null_rows.groupBy(name).count().filter(F.col("count") > 1)


def _all_distinct(rows: DataFrame, id_col: str) -> bool:
    """Check uniqueness using 64-bit bitmaps, which shrinks the shuffle by a factor of 64 for consecutive IDs."""
    bitmap = F.bit_or(F.expr(f"shiftleft(1L, int(`{id_col}` & 63))"))
    buckets = rows.groupBy(F.shiftright(id_col, 6)).agg(
        (F.count("*") > F.bit_count(bitmap)).alias("has_repeats")
    )
    return buckets.filter("has_repeats").count() == 0


def unique_current(rows: DataFrame, name: str) -> DataFrame:
    """Apply the ``unique`` test to the current rows of a dimension."""
    return unique(rows.filter("is_current"), name)


def not_null(rows: DataFrame, name: str) -> DataFrame:
    """Return one failure row per null value. Parquet statistics let this check skip reading the column."""
    return rows.filter(F.col(name).isNull())


@dataclass(frozen=True)
class ColumnTest:
    """A single-column test. ``failures`` returns one row per failure, and its function name is the test name."""

    table: TableSpec
    column: str
    failures: Callable[[DataFrame, str], DataFrame]

    @property
    def key(self) -> tuple[str, str, str]:
        """The test's values for the ``TEST_KEY`` columns."""
        return self.table.name, self.column, self.failures.__name__


COLUMN_TESTS = (
    ColumnTest(STG_PRODUCTS, "id", unique),
    ColumnTest(STG_PRODUCTS, "id", not_null),
    *(
        ColumnTest(STG_MEMBERS[attribute], attribute.member_column, not_null)
        for attribute in LIST_ATTRIBUTES
    ),
    # All versions of a product share product_sk, so the plain unique test fails once any product has changed.
    ColumnTest(DIM_PRODUCT, "product_sk", unique),
    ColumnTest(DIM_PRODUCT, "product_sk", unique_current),
    ColumnTest(DIM_PRODUCT, "product_sk", not_null),
    *(
        ColumnTest(DIM_MEMBERS[attribute], attribute.key_column, unique)
        for attribute in LIST_ATTRIBUTES
    ),
    ColumnTest(FACT_NUTRITION, "fact_id", unique),
    ColumnTest(FACT_NUTRITION, "fact_id", not_null),
)


def record_tests(
    warehouse: Warehouse, tables: Collection[TableSpec], run_time: datetime
) -> DataFrame:
    """Run the tests for ``tables`` in one job, log any failures, and store and return all results."""
    table_dfs = {
        table: warehouse.read(table)
        for table in {test.table for test in COLUMN_TESTS} & set(tables)
    }
    tests = [test for test in COLUMN_TESTS if test.table in table_dfs]
    failures = {
        test.key: test.failures(table_dfs[test.table], test.column) for test in tests
    }
    failure_counts = count_rows(failures, TEST_KEY, "failures")
    results = failure_counts.withColumns(
        {"passed": F.col("failures") == 0, "tested_at": F.lit(run_time)}
    )
    results = warehouse.table(TEST_RESULTS).append(results)
    for failed_test in (
        results.filter(~F.col("passed")).select(*TEST_KEY, "failures").collect()
    ):
        logger.warning("%s.%s failed the test %s %d times", *failed_test)
    return results


def all_passed(results: DataFrame) -> bool:
    """Return whether every test in ``results`` passed."""
    return results.filter(~F.col("passed")).isEmpty()
