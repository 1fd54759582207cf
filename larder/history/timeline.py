"""Point-in-time queries over the product history."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.days import month_start, utc_month
from larder.history.snapshots import read_history
from larder.operators.rows import latest_per_key
from larder.operators.snapshot import is_valid_at
from larder.sources.schemas import TRACKED_COLUMNS, VERSION_ORDER

DEFAULT_AS_OF_TIME = datetime(2025, 7, 1, 2, tzinfo=timezone.utc)


def grade_or_none() -> Column:
    """Return the nutrition grade, replacing null with 'none'."""
    return F.coalesce("nutriscore_grade", F.lit("none"))


def get_versions_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """Return each id's version at ``moment``. If faulty runs left overlapping versions, use the latest to start."""
    return latest_per_key(
        history.filter(is_valid_at(F.lit(moment))), ["id"], VERSION_ORDER
    )


def monthly_grade_distribution(history: DataFrame) -> DataFrame:
    """Count products per grade at the start of each month, through the first month after the last change.

    Each version is shuffled as a single month range and only then exploded into months. Versions are
    deduplicated per id and range, so the number of possible ranges bounds the rows a hot key sends to one task.
    """

    def ceil_to_month(timestamp_col: str) -> Column:
        return utc_month(F.timestamp_micros(F.unix_micros(timestamp_col) - 1)) + 1

    min_month, max_month = (
        history.agg(utc_month(agg_fn("valid_from")) + 1).scalar()
        for agg_fn in (F.min, F.max)
    )
    month_ranges = history.select(
        "id",
        *VERSION_ORDER,
        grade_or_none().alias("grade"),
        F.greatest(ceil_to_month("valid_from"), min_month).alias("first"),
        F.least(ceil_to_month("valid_to") - 1, max_month).alias("last"),
    ).filter(F.col("first") <= F.col("last"))
    deduplicated = latest_per_key(
        month_ranges, ["id", "first", "last"], VERSION_ORDER
    ).repartition("id")
    monthly = deduplicated.withColumn("month", F.explode(F.sequence("first", "last")))
    counts = (
        latest_per_key(monthly, ["id", "month"], VERSION_ORDER)
        .groupBy("month", "grade")
        .count()
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy("month"))
    distribution = counts.select(month_start(F.col("month")), "grade", "count", share)
    return distribution.toDF("month_start", "grade", "products", "share")


def products_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return the version of each product that was valid at ``moment``."""
    versions = get_versions_as_of(read_history(spark, data_dir), moment)
    return versions.select(
        "id", "version_id", *TRACKED_COLUMNS, "valid_from", "valid_to"
    )


def grade_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly product counts per grade, to show whether the catalogue is getting healthier."""
    return monthly_grade_distribution(read_history(spark, data_dir))
