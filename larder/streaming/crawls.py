"""Monitor crawl health and sessions from a stream of API responses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.days import (
    MICROS_PER_MINUTE,
    micros_between,
    period_start,
    utc_day,
)
from larder.ingest.pages import (
    HTTP_TOO_MANY_REQUESTS,
    has_ok_status,
    is_good_fetch,
    is_product,
    product_entries,
)
from larder.sources.inputs import stream_input
from larder.sources.schemas import API_PAGES, CRAWL_ID, DAY, INT, LONG, TIME, column
from larder.sources.table import Partitioning, Table, TableSpec
from larder.sources.warehouse import Warehouse
from larder.streaming.runner import (
    process_available_batches,
    append_and_read_partitions,
)

HEALTH_WINDOW_MINUTES = 5
SESSION_GAP_MINUTES = 30

_FETCH_LOG_FIELDS = [
    *(API_PAGES[name] for name in ["fetch_id", "fetched_at", "http_status"]),
    column("fetch_day", DAY, "UTC day of the request"),
]
_DAILY_PARTITIONING = Partitioning(lambda: F.col("fetch_day"))
_FETCH_COUNT = column("fetches", LONG, "Distinct fetches")
_ACTIVITY_FIELDS = [
    column("started_at", TIME, "Time of the first fetch"),
    column("ended_at", TIME, "Time of the last fetch"),
    _FETCH_COUNT,
    column("failed_fetches", LONG, "Fetches without status 200"),
    column("first_page", INT, "Least page asked for"),
    column("last_page", INT, "Greatest page asked for"),
]

FETCH_OUTCOMES = TableSpec(
    "monitoring",
    "fetch_outcomes",
    StructType(
        [
            *_FETCH_LOG_FIELDS,
            API_PAGES["attempt"],
            column("products", INT, "Products brought; null if it failed"),
        ]
    ),
    partitioning=_DAILY_PARTITIONING,
)
FETCHED_PAGES = TableSpec(
    "monitoring",
    "fetched_pages",
    StructType([*_FETCH_LOG_FIELDS, CRAWL_ID, API_PAGES["page_no"]]),
    partitioning=_DAILY_PARTITIONING,
)
CRAWL_HEALTH = TableSpec(
    "monitoring",
    "crawl_health",
    StructType(
        [
            column("window_start", TIME, "Start of the five minutes"),
            _FETCH_COUNT,
            column("good_fetches", LONG, "Status 200 with a complete JSON object"),
            column("rate_limited", LONG, "Status 429"),
            column("no_response", LONG, "No status at all"),
            column("other_failures", LONG, "All other fetches"),
            column("retries", LONG, "Fetches that were not a first attempt"),
            column("products", LONG, "Products that the good fetches brought"),
        ]
    ),
    key=("window_start",),
)
CRAWL_SLOTS = TableSpec(
    "monitoring",
    "crawl_slots",
    StructType(
        [CRAWL_ID, column("slot", TIME, "Start of the half hour"), *_ACTIVITY_FIELDS]
    ),
    key=("crawl_id", "slot"),
)
CRAWL_SESSIONS = TableSpec(
    "monitoring",
    "crawl_sessions",
    StructType([CRAWL_ID, *_ACTIVITY_FIELDS]),
    key=("crawl_id", "started_at"),
)


def follow_health(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Update and return fetch outcome counts per five-minute window. Response bodies are parsed before any shuffle."""
    log_table = warehouse.table(FETCH_OUTCOMES)
    health_table = warehouse.table(CRAWL_HEALTH)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        health_table.upsert(
            _aggregate_health_windows(
                _log_and_deduplicate_fetches(log_table, batch_df, batch_number)
            )
        )

    product_count = F.coalesce(
        F.array_size(F.filter(product_entries(), is_product)), F.lit(0)
    )
    outcomes_df = pages.withColumn(
        "products", F.when(is_good_fetch(), product_count)
    ).drop("body")
    process_available_batches(warehouse, CRAWL_HEALTH.name, outcomes_df, process_batch)
    return health_table.read()


def follow_sessions(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Update and return each crawl's sessions of continuous activity.

    Fetches are pre-aggregated into slots the length of the session gap, so a slot never spans two sessions. A crawl
    has one slot per half hour regardless of fetch volume, and its sessions are rebuilt whenever a slot changes.
    """
    log_table, slots_table, sessions_table = map(
        warehouse.table, [FETCHED_PAGES, CRAWL_SLOTS, CRAWL_SESSIONS]
    )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        slots_table.upsert(
            _aggregate_slots(
                _log_and_deduplicate_fetches(log_table, batch_df, batch_number)
            )
        )
        affected_crawls_df = (
            log_table.read_batch(batch_number).select("crawl_id").distinct()
        )
        sessions_df = _sessionize(
            slots_table.read().join(affected_crawls_df, "crawl_id", "left_semi")
        )
        sessions_table.upsert(
            sessions_df,
            removed=sessions_table.read().join(
                affected_crawls_df, "crawl_id", "left_semi"
            ),
        )

    process_available_batches(
        warehouse, CRAWL_SESSIONS.name, pages.drop("body"), process_batch
    )
    return sessions_table.read()


def _log_and_deduplicate_fetches(
    log_table: Table, batch_df: DataFrame, batch_number: int
) -> DataFrame:
    """Log a batch and return the deduplicated fetches of the affected days.

    Duplicates share a timestamp, so they always fall in the same daily partition.
    """
    fetches_df = batch_df.withColumn("fetch_day", utc_day("fetched_at")).select(
        *log_table.spec.schema.names
    )
    return append_and_read_partitions(
        log_table, fetches_df.distinct(), batch_number
    ).distinct()


def _aggregate_health_windows(fetches_df: DataFrame) -> DataFrame:
    status = F.col("http_status")
    outcome_counts = {
        "good_fetches": F.count("products"),
        "rate_limited": F.count_if(status == HTTP_TOO_MANY_REQUESTS),
        "no_response": F.count_if(status.isNull()),
    }
    return fetches_df.groupBy(
        period_start("fetched_at", HEALTH_WINDOW_MINUTES).alias("window_start")
    ).agg(
        F.count("*").alias("fetches"),
        *[count.alias(name) for name, count in outcome_counts.items()],
        (F.count("*") - sum(outcome_counts.values())).alias("other_failures"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.coalesce(F.sum("products"), F.lit(0)).alias("products"),
    )


def _aggregate_slots(fetches_df: DataFrame) -> DataFrame:
    return fetches_df.groupBy(
        "crawl_id", period_start("fetched_at", SESSION_GAP_MINUTES).alias("slot")
    ).agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.count("*").alias("fetches"),
        F.count_if(~has_ok_status()).alias("failed_fetches"),
        F.min("page_no").alias("first_page"),
        F.max("page_no").alias("last_page"),
    )


def _sessionize(slots_df: DataFrame) -> DataFrame:
    crawl_window = Window.partitionBy("crawl_id").orderBy("slot")
    gap_micros = micros_between(F.lag("ended_at").over(crawl_window), "started_at")
    return (
        slots_df.withColumn(
            "is_restart", gap_micros > SESSION_GAP_MINUTES * MICROS_PER_MINUTE
        )
        .withColumn("session", F.count_if("is_restart").over(crawl_window))
        .groupBy("crawl_id", "session")
        .agg(
            *[F.min(name).alias(name) for name in ["started_at", "first_page"]],
            *[F.max(name).alias(name) for name in ["ended_at", "last_page"]],
            *[F.sum(name).alias(name) for name in ["fetches", "failed_fetches"]],
        )
    )


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses and count successful, rate-limited and failed fetches per five-minute window."""
    return follow_health(
        Warehouse.for_trial(spark), stream_input(spark, data_dir, "api_pages")
    )


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses and sessionize each crawl, splitting on inactivity gaps of over 30 minutes."""
    return follow_sessions(
        Warehouse.for_trial(spark), stream_input(spark, data_dir, "api_pages")
    )
