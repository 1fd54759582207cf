"""Incrementally update silver products and their version history from a stream of raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.days import utc_day
from larder.operators.skew import join_lookup
from larder.operators.snapshot import build_version_history, is_open
from larder.scratch import materialize
from larder.silver.products import filter_candidate_rows, clean
from larder.sources.inputs import stream_input
from larder.sources.layout import STG_PRODUCTS
from larder.sources.schemas import (
    LOAD_ORDER,
    LOAD_SEQ,
    LONG,
    PRODUCT,
    PRODUCT_COLUMNS,
    TRACKED_COLUMNS,
    VALID_FROM,
    VALID_TO,
    column,
)
from larder.sources.table import NO_LABEL, Partitioning, Table, TableSpec
from larder.sources.warehouse import Warehouse
from larder.streaming.runner import process_available_batches

_TRACKED_FIELDS = [PRODUCT[name] for name in TRACKED_COLUMNS]

SIGHTINGS = TableSpec(
    "silver",
    "product_sightings",
    StructType(
        [
            PRODUCT["id"],
            column(
                "sightings",
                LONG,
                "Named raw rows with this id that the stream has seen",
            ),
        ]
    ),
    key=("id",),
)
OBSERVATIONS = TableSpec(
    "snapshots",
    "product_observations",
    StructType([PRODUCT["id"], VALID_FROM, LOAD_SEQ, *_TRACKED_FIELDS]),
    partitioning=Partitioning(lambda: F.unix_date(utc_day("valid_from"))),
)
CRAWL_TIME_HISTORY = TableSpec(
    "snapshots",
    "products_by_crawl_time",
    StructType([PRODUCT["id"], VALID_FROM, VALID_TO, *_TRACKED_FIELDS]),
    key=("id", "valid_from"),
    partitioning=Partitioning(lambda: F.unix_date(utc_day("valid_to"))),
)


def aggregate_latest_records(raw: DataFrame, *columns: str) -> DataFrame:
    """Aggregate the stream to the cleaned ``columns`` of each id's latest row and its row count (``sightings``)."""
    latest_record = F.max(F.struct(*LOAD_ORDER, *columns)).alias("newest")
    aggregated_df = (
        filter_candidate_rows(raw)
        .groupBy("id")
        .agg(latest_record, F.count("*").alias("sightings"))
    )
    return clean(aggregated_df.select("id", "newest.*", "sightings"))


def follow_products(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Update the silver product table and return it with each id's streamed row count (``sightings``).

    A late-arriving older row only increments the count. Batch builds write to the same table, so a row is upserted
    only if it is newer than the stored one. Records from the warehouse's own loads always take precedence.
    """
    products_table = warehouse.table(STG_PRODUCTS)
    counts_table = warehouse.table(SIGHTINGS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = materialize(
            batch_df.withColumn("load_no", F.lit(0).cast("long")), warehouse.spark
        )
        ordering_key = F.struct("load_no", *LOAD_ORDER)
        joined_df = updates_df.join(
            products_table.read().select("id", ordering_key.alias("stored")),
            "id",
            "left",
        )
        products_table.upsert(
            joined_df.filter(F.isnull("stored") | (ordering_key > F.col("stored")))
        )
        counts_table.upsert(updates_df)

    process_available_batches(
        warehouse,
        STG_PRODUCTS.name,
        aggregate_latest_records(raw, *PRODUCT_COLUMNS[1:]),
        process_batch,
    )
    return (
        products_table.read()
        .drop("load_no")
        .join(counts_table.read(), "id", "left")
        .fillna(0, ["sightings"])
    )


def follow_versions(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Update and return the SCD Type 2 product history, versioned by crawl time.

    A late-arriving row can split a version, so all observations are retained, including those with no changes.
    They are stored in a table because per-key state would grow too large for a hot id.
    """
    observations_table = warehouse.table(OBSERVATIONS)
    versions_table = warehouse.table(CRAWL_TIME_HISTORY)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        new_observations_df = observations_table.append(clean(batch_df), batch_number)
        if versions_table.exists():
            versions_table.upsert(
                *_rebuild_versions(
                    versions_table, observations_table, new_observations_df
                )
            )
        else:
            versions_table.replace(_build_versions(observations_table.read()))

    timestamped_df = filter_candidate_rows(raw).withColumn(
        "valid_from", F.coalesce("crawled_at", "loaded_at")
    )
    process_available_batches(
        warehouse,
        CRAWL_TIME_HISTORY.name,
        timestamped_df.select(*OBSERVATIONS.schema.names),
        process_batch,
    )
    return versions_table.read()


def _build_versions(observations_df: DataFrame) -> DataFrame:
    return build_version_history(observations_df, "id", TRACKED_COLUMNS, "load_seq")


def _rebuild_versions(
    versions_table: Table, observations_table: Table, new_observations_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the versions to upsert and to delete after ``new_observations_df`` has been appended.

    Each id's history is rebuilt from its earliest new observation, using the preceding version as a baseline in
    place of older data. This avoids reading observations or closed versions from before the batch's first day.
    """
    valid_from = F.col("valid_from")
    rebuild_from = F.col("earliest")
    affected_ids_df = materialize(
        new_observations_df.groupBy("id").agg(F.min(valid_from).alias("earliest"))
    )
    first_day = affected_ids_df.agg(F.min(F.unix_date(utc_day(rebuild_from)))).first()[
        0
    ]

    def is_affected_partition(day: str) -> bool:
        return first_day is not None and (day == NO_LABEL or int(day) >= first_day)

    def read_affected_rows(table: Table) -> DataFrame:
        return join_lookup(
            table.read(is_affected_partition),
            affected_ids_df,
            ["id"],
            spread_by=["valid_from"],
            how="inner",
        )

    existing_df = materialize(
        read_affected_rows(versions_table).filter(
            is_open() | (F.col("valid_to") >= rebuild_from)
        )
    )
    baseline_df = (
        existing_df.filter(valid_from < rebuild_from)
        .drop("valid_to")
        .withColumn("load_seq", F.lit(0))
    )
    observations_df = (
        read_affected_rows(observations_table)
        .filter(valid_from >= rebuild_from)
        .unionByName(baseline_df)
    )
    return _build_versions(materialize(observations_df)), existing_df.filter(
        valid_from >= rebuild_from
    )


def stream_staged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw rows and return the silver product table. The result is independent of arrival order."""
    return follow_products(
        Warehouse.for_trial(spark), stream_input(spark, data_dir, "products_raw")
    )


def stream_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw rows and return product versions by crawl time, corrected for late-arriving rows."""
    return follow_versions(
        Warehouse.for_trial(spark), stream_input(spark, data_dir, "products_raw")
    )
