"""Monitor a stream of raw rows for duplicate keys and unknown list members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.days import utc_day
from larder.history.snapshots import read_current_members
from larder.quality.duplicates import (
    DUPLICATE_REPORT,
    extract_raw_keys,
    filter_duplicates,
)
from larder.silver.members import explode_members_by_kind
from larder.silver.products import clean_rows
from larder.sources.inputs import stream_input
from larder.sources.schemas import LOAD_DAY, LOAD_ORDER, LONG, TEXT, TIME, column
from larder.sources.table import Partitioning, TableSpec
from larder.sources.warehouse import Warehouse
from larder.streaming.runner import (
    process_available_batches,
    append_and_read_partitions,
)

DAILY_DUPLICATES = TableSpec(
    "monitoring",
    "daily_duplicates",
    StructType([LOAD_DAY, *DUPLICATE_REPORT.schema]),
    key=("load_day", "check_type", "key_value"),
)
KEY_COUNTS = TableSpec(
    "monitoring",
    "key_counts_by_batch",
    DAILY_DUPLICATES.schema[:-1],
    partitioning=Partitioning(lambda: F.col("load_day")),
)
UNKNOWN_MEMBERS = TableSpec(
    "monitoring",
    "unknown_members",
    StructType(
        [
            column("kind", TEXT, "brand, category or country"),
            column(
                "member_name", TEXT, "Cleaned name without an open row in its history"
            ),
            column("first_seen", TIME, "Load time of the earliest row that lists it"),
            column("first_product_id", TEXT, "Product of that row"),
            column("row_count", LONG, "Rows that list it"),
        ]
    ),
    key=("kind", "member_name"),
)


def follow_duplicates(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Update and return the report of ids and codes loaded more than once on the same day."""
    log_table = warehouse.table(KEY_COUNTS)
    report_table = warehouse.table(DAILY_DUPLICATES)
    key_columns = DAILY_DUPLICATES.key

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_counts_df = batch_df.groupBy(*key_columns).agg(
            F.count("*").alias("occurrence_count")
        )
        logged_counts_df = append_and_read_partitions(
            log_table, batch_counts_df, batch_number
        )
        report_table.upsert(
            filter_duplicates(
                logged_counts_df.groupBy(*key_columns).agg(
                    F.sum("occurrence_count").alias("occurrence_count")
                )
            )
        )

    process_available_batches(
        warehouse,
        DAILY_DUPLICATES.name,
        extract_raw_keys(raw, utc_day("loaded_at").alias("load_day")),
        process_batch,
    )
    return report_table.read()


def stream_unknown_members(
    warehouse: Warehouse, raw: DataFrame, known_df: DataFrame
) -> DataFrame:
    """Update and return the list members whose kind and name are not in ``known_df``.

    All occurrences are aggregated before the anti join, so the streaming state does not depend on when a member
    became known, and even a hot key reaches the join as a single row. Members that are now known are deleted.
    """
    key_columns = list(UNKNOWN_MEMBERS.key)
    first_occurrence = F.min(F.struct(*LOAD_ORDER, "id"))
    aggregations = [
        first_occurrence["loaded_at"].alias("first_seen"),
        first_occurrence["id"].alias("first_product_id"),
        F.count("*").alias("row_count"),
    ]
    members_df = explode_members_by_kind(clean_rows(raw), "id", *LOAD_ORDER)
    table = warehouse.table(UNKNOWN_MEMBERS)
    member_stats_df = members_df.groupBy(key_columns).agg(*aggregations)
    process_available_batches(
        warehouse,
        UNKNOWN_MEMBERS.name,
        member_stats_df,
        lambda batch_df, _: table.upsert(
            batch_df.join(known_df, key_columns, "left_anti")
        ),
    )
    resolved_df = table.read().join(known_df, key_columns, "left_semi")
    if not resolved_df.isEmpty():
        table.upsert(resolved_df.limit(0), removed=resolved_df)
    return table.read()


def stream_duplicate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw rows and return the ids and codes loaded more than once on the same day."""
    return follow_duplicates(
        Warehouse.for_trial(spark), stream_input(spark, data_dir, "products_raw")
    )


def stream_new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw rows and return the brands, categories and countries with no current snapshot record."""
    raw_df = stream_input(spark, data_dir, "products_raw")
    return stream_unknown_members(
        Warehouse.for_trial(spark), raw_df, read_current_members(spark, data_dir)
    )
