"""Read-only data quality tests against an existing warehouse."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.rows import union_all
from larder.quality.column_tests import COLUMN_TESTS, TEST_KEY, ColumnTest
from larder.scratch import materialize
from larder.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Inspection:
    """Findings (one row per failing value and per passed or missing test) and whether all tests passed."""

    findings: DataFrame
    passed: bool


def inspect_warehouse(spark: SparkSession, warehouse_dir: str) -> Inspection:
    """Run every declared test whose table exists, logging failures and missing tables."""
    warehouse = Warehouse(spark, warehouse_dir)
    failures = materialize(
        union_all(_get_test_failures(warehouse, test) for test in COLUMN_TESTS)
    )
    failure_counts = {
        tuple(key): count
        for *key, count in failures.groupBy(*TEST_KEY).count().collect()
    }
    status_rows = []
    for test in COLUMN_TESTS:
        if test.key in failure_counts:
            logger.warning(
                "%s.%s failed the test %s with %d values",
                *test.key,
                failure_counts[test.key],
            )
        elif warehouse.table(test.table).exists():
            status_rows.append((*test.key, "pass", None, 0))
        else:
            logger.warning("%s is missing, so %s could not take the test %s", *test.key)
            status_rows.append((*test.key, "missing", None, None))
    pass_count = sum(status == "pass" for *_, status, _, _ in status_rows)
    return Inspection(
        failures.union(spark.createDataFrame(status_rows, failures.schema)),
        pass_count == len(COLUMN_TESTS),
    )


def _get_test_failures(warehouse: Warehouse, test: ColumnTest) -> DataFrame:
    failures = test.failures(warehouse.read(test.table), test.column)
    value_counts = (
        failures
        if "count" in failures.columns
        else failures.groupBy(test.column).count()
    )
    return value_counts.select(
        *[F.lit(value).alias(name) for name, value in zip(TEST_KEY, test.key)],
        F.lit("fail").alias("status"),
        F.col(test.column).cast("string").alias("bad_value"),
        F.col("count").alias("row_count"),
    )
