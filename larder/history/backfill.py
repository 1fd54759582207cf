"""Backfill the history that nightly snapshots would have produced, in one pass over the raw table.

Crawl records are first deduplicated to one per id and day with a map-side aggregation. After that even the
hottest id has at most one row per calendar day, so windows partitioned by id need no skew handling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.days import utc_day, utc_midnight
from larder.functions.keys import fingerprint
from larder.operators.rows import latest_per_key
from larder.operators.skew import join_lookup
from larder.scratch import materialize
from larder.silver.products import filter_candidate_rows, clean, read_cleaned, read_raw
from larder.sources.schemas import (
    INT,
    LOAD_ORDER,
    PRODUCT,
    TRACKED_COLUMNS,
    VALID_FROM,
    VALID_TO,
    column,
)
from larder.sources.table import TableSpec
from larder.sources.warehouse import Warehouse

REBUILT_HISTORY = TableSpec(
    "snapshots",
    "snap_products_rebuilt",
    StructType(
        [
            *PRODUCT,
            column("version_no", INT, "Number of the version within its id"),
            VALID_FROM,
            VALID_TO,
        ]
    ),
)


def _get_latest_daily_records(crawl_records: DataFrame) -> DataFrame:
    """Return the latest record per id and load day, with the following UTC midnight as ``valid_from``."""
    dated_df = crawl_records.withColumn(
        "valid_from", utc_midnight(F.date_add(utc_day("loaded_at"), 1))
    )
    return latest_per_key(dated_df, ["id", "valid_from"], LOAD_ORDER)


def _version_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy("valid_from")


def _changes(daily_records: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    state = F.struct(*tracked_columns)
    flagged_df = daily_records.withColumn(
        "is_same", F.lag(state).over(_version_window()).eqNullSafe(state)
    )
    return flagged_df.filter(~F.col("is_same")).drop("is_same")


def _build_versions(
    daily_records: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    return _changes(daily_records, tracked_columns).withColumns(
        {
            "version_no": F.row_number().over(_version_window()),
            "valid_to": F.lead("valid_from").over(_version_window()),
        }
    )


def rebuild_history(raw_df: DataFrame) -> DataFrame:
    """Rebuild the product versions as if a snapshot had run at the end of every load day.

    A row whose raw tracked values equal the previous row's cannot start a version, so it is dropped before cleaning.
    """
    changed_df = _changes(
        _get_latest_daily_records(filter_candidate_rows(raw_df)), TRACKED_COLUMNS
    )
    return _build_versions(clean(changed_df), TRACKED_COLUMNS)


def join_as_of_crawl_time(crawl_records: DataFrame) -> DataFrame:
    """Join each cleaned crawl record to the rebuilt version that was valid at its crawl time, if any.

    Versions start only at midnight, so the as-of match is computed once per id and crawl day, then
    attached to the records with an equi-join on those two keys.
    """
    projected_df = materialize(
        crawl_records.select(
            "id",
            *LOAD_ORDER,
            "nutriscore_grade",
            fingerprint(TRACKED_COLUMNS).alias("state"),
            utc_day("crawled_at").alias("day"),
        )
    )
    version = F.struct("version_no", "valid_from", "nutriscore_grade", "state")
    version_starts = _build_versions(
        _get_latest_daily_records(projected_df), ["state"]
    ).select("id", utc_day("valid_from").alias("day"), version.alias("known"))
    crawl_days = projected_df.select("id", "day").dropna().distinct()
    as_of_window = Window.partitionBy("id").orderBy("day")
    versions_by_day = (
        version_starts.unionByName(crawl_days, allowMissingColumns=True)
        .withColumns(
            {
                "is_crawl_day": F.isnull("known"),
                "known": F.last("known", ignorenulls=True).over(as_of_window),
            }
        )
        .filter(F.col("is_crawl_day") & F.col("known").isNotNull())
    )
    known_version = F.col("known")
    return join_lookup(
        projected_df, versions_by_day, ["id", "day"], spread_by=["load_seq"]
    ).select(
        "load_seq",
        "id",
        F.col("nutriscore_grade").alias("seen_grade"),
        known_version["version_no"].alias("version_no"),
        known_version["valid_from"].alias("valid_from"),
        known_version["nutriscore_grade"].alias("known_grade"),
        (known_version["state"] != F.col("state")).alias("differs"),
    )


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the product history from raw loads alone, covering days on which no snapshot ran."""
    return Warehouse.for_trial(spark).replace(
        REBUILT_HISTORY, rebuild_history(read_raw(spark, data_dir))
    )


def sightings_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each crawl record to the product version valid at its crawl time, and flag differences."""
    return join_as_of_crawl_time(read_cleaned(spark, data_dir))
