"""Daily load monitoring metrics.

Each monitor first aggregates to a few counts per day. Subsequent window functions run on those
aggregates, so their size is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.cleaning import has_value
from larder.functions.days import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    micros_between,
    utc_day,
)
from larder.history.snapshots import read_history
from larder.operators.calendar import fill_missing_dates
from larder.operators.rows import stack_variants
from larder.silver.products import filter_candidate_rows, read_raw
from larder.sources.schemas import LOAD_ORDER, PRODUCT_COLUMNS

DAYS_PER_WEEK = 7
MONITORED_COLUMNS = PRODUCT_COLUMNS[2:]


def _load_day() -> Column:
    return utc_day("loaded_at").alias("load_day")


def compute_daily_completeness(raw: DataFrame) -> DataFrame:
    """Compute the row count and missing-value rate per day and column, and the same for the preceding seven days."""
    daily_counts = raw.groupBy(_load_day()).agg(
        F.count("*").alias("row_count"),
        *[F.count_if(~has_value(name)).alias(name) for name in MONITORED_COLUMNS],
    )
    missing_by_column = stack_variants(
        "column_name",
        {name: {"missing_rows": F.col(name)} for name in MONITORED_COLUMNS},
    )
    prior_week_window = (
        Window.partitionBy("column_name")
        .orderBy("load_day")
        .rowsBetween(-DAYS_PER_WEEK, -1)
    )
    prior_rows = F.coalesce(F.sum("row_count").over(prior_week_window), F.lit(0))
    return (
        fill_missing_dates(daily_counts, "load_day")
        .select("load_day", "row_count", missing_by_column)
        .select(
            "load_day",
            "column_name",
            "row_count",
            "missing_rows",
            F.try_divide("missing_rows", "row_count").alias("missing_share"),
            prior_rows.alias("prior_rows"),
            F.try_divide(
                F.sum("missing_rows").over(prior_week_window), prior_rows
            ).alias("prior_share"),
        )
    )


def compute_daily_lateness(raw: DataFrame) -> DataFrame:
    """Compute crawl-to-load latency of staging candidates per load day, and count rows staged over a newer crawl."""
    candidates = filter_candidate_rows(raw)
    delay_micros = micros_between("crawled_at", "loaded_at")
    daily_delays = candidates.groupBy(_load_day()).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("crawled_at")).alias("undated_rows"),
        F.count_if(delay_micros > MICROS_PER_DAY).alias("late_rows"),
        (F.max(delay_micros) / MICROS_PER_SECOND).alias("max_delay_seconds"),
    )
    latest_records = candidates.groupBy("id").agg(
        F.max(F.struct(*LOAD_ORDER, "crawled_at")).alias("winner"),
        F.max("crawled_at").alias("freshest"),
    )
    stale_records = latest_records.select("winner.*", "freshest").filter(
        F.col("crawled_at") < F.col("freshest")
    )
    stale_by_day = stale_records.groupBy(_load_day()).agg(
        F.count("*").alias("stale_winners")
    )
    return daily_delays.join(stale_by_day, "load_day", "left").fillna(
        0, ["stale_winners"]
    )


def compute_daily_growth(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Count distinct products per load day: seen, new, cumulative and over a rolling seven days.

    The rolling distinct count is computed as a sum: each observation contributes only to the days in
    its seven-day window that the product's previous observation does not already cover.
    """
    # History rows are added as observations with a null load_day, so they sort first.
    observations = filter_candidate_rows(raw).select("id", _load_day())
    product_days = (
        observations.unionByName(history.select("id"), allowMissingColumns=True)
        .filter(F.col("id") != "")
        .distinct()
    )
    previous = F.lag(F.struct("load_day")).over(
        Window.partitionBy("id").orderBy("load_day")
    )
    gap_days = F.least(
        F.datediff("load_day", previous["load_day"]), F.lit(DAYS_PER_WEEK)
    )
    daily_counts = (
        product_days.select(
            "load_day", previous.isNull().alias("is_first"), gap_days.alias("gap")
        )
        .groupBy("load_day")
        .agg(
            F.count("*").alias("seen_products"),
            F.count_if("is_first").alias("new_products"),
            *[
                F.count_if(F.col("gap") >= DAYS_PER_WEEK - offset).alias(
                    f"adds_{offset}"
                )
                for offset in range(DAYS_PER_WEEK)
            ],
        )
    )
    date_window = Window.orderBy("load_day")
    week_products = sum(
        F.lag(f"adds_{offset}", offset, 0).over(date_window)
        for offset in range(DAYS_PER_WEEK)
    )
    return (
        fill_missing_dates(daily_counts, "load_day")
        .withColumn("known_products", F.sum("new_products").over(date_window))
        .filter(F.col("load_day").isNotNull())
        .select(
            "load_day",
            "seen_products",
            "new_products",
            "known_products",
            week_products.alias("week_products"),
        )
    )


def load_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's daily completeness with the preceding week to help detect bad crawls."""
    return compute_daily_completeness(read_raw(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily crawl-to-load latency and how many products were overwritten by stale, late-arriving rows."""
    return compute_daily_lateness(read_raw(spark, data_dir))


def catalogue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily seen, new and cumulative product counts, with a rolling seven-day distinct count."""
    return compute_daily_growth(
        read_raw(spark, data_dir), read_history(spark, data_dir)
    )
