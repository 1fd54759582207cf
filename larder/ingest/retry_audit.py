"""Audit whether the crawler's retries follow its exponential backoff policy, and how often they succeed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.days import MICROS_PER_SECOND, micros_between
from larder.ingest.pages import HTTP_TOO_MANY_REQUESTS, is_good_fetch
from larder.operators.ordered import ScanSpec, scan_groups
from larder.scratch import materialize
from larder.sources.inputs import read_input

# Initial backoff in seconds for each kind of failure; it doubles with each further attempt.
FIRST_WAIT_SECONDS = {"rate_limited": 10, "no_response": 15, "other_failure": 5}


def audit_retries(pages: DataFrame) -> DataFrame:
    """Aggregate retry counts, wait times and successes by failure kind and failed attempt number.

    A page's next fetch counts as a retry only if it has the next attempt number; a restart resets that to 1.
    """
    status = F.col("http_status")
    failure_kind = (
        F.when(status.isNull(), "no_response")
        .when(status == HTTP_TOO_MANY_REQUESTS, "rate_limited")
        .when(~is_good_fetch(), "other_failure")
    )
    page_key = ["crawl_id", "page_no"]
    order_by = ["fetched_at", "fetch_id"]
    fetches = materialize(
        pages.select(
            *page_key, *order_by, "attempt", failure_kind.alias("failure")
        ).distinct()
    )

    prev = F.col("before")
    is_retry = prev["failure"].isNotNull() & (
        F.col("attempt").cast("long") - prev["attempt"] == 1
    )
    retries = scan_groups(
        fetches,
        page_key,
        order_by,
        ScanSpec(
            previous={"before": F.struct("failure", "attempt", "fetched_at")},
            keep=is_retry,
        ),
    )
    initial_wait = F.coalesce(
        *[
            F.when(prev["failure"] == kind, wait)
            for kind, wait in FIRST_WAIT_SECONDS.items()
        ]
    )
    expected_wait = initial_wait * F.pow(F.lit(2.0), prev["attempt"] - 1.0)
    actual_wait = micros_between(prev["fetched_at"], "fetched_at") / MICROS_PER_SECOND
    return retries.groupBy(
        prev["failure"].alias("failure_kind"),
        prev["attempt"].alias("failed_attempt"),
        expected_wait.alias("due_seconds"),
    ).agg(
        F.count("*").alias("retries"),
        F.count_if(actual_wait < expected_wait).alias("early_retries"),
        F.count_if(F.isnull("failure")).alias("successes"),
        F.avg(actual_wait).alias("avg_wait_seconds"),
    )


def crawl_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the crawler's retries against its backoff policy and count how many succeed."""
    return audit_retries(read_input(spark, data_dir, "api_pages"))
