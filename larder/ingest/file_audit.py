"""Inventory and load audit for the files in the landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.ingest.records import parse_file_records, is_loadable
from larder.operators.skew import join_lookup
from larder.scratch import materialize
from larder.sources.inputs import read_input
from larder.sources.schemas import PRODUCT_COLUMNS


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's size, MD5, loadable flag and, for duplicates, the earliest file with the same content.

    Duplicates are detected by SHA-256 because MD5 collisions can be crafted. File contents are never shuffled.
    """
    file_metadata = materialize(
        files.select(
            "file_path",
            F.octet_length("file_text").cast("long").alias("size_bytes"),
            F.md5("file_text").alias("checksum"),
            "landed_at",
            is_loadable().alias("is_loadable"),
            F.sha2("file_text", 256).alias("content"),
        )
    )
    earliest_path = F.min_by("file_path", F.struct("landed_at", "file_path"))
    originals = file_metadata.groupBy("content").agg(earliest_path.alias("original"))
    copy_of = F.nullif("original", "file_path").alias("copy_of")
    joined = join_lookup(file_metadata, originals, ["content"], spread_by=["file_path"])
    return joined.select(
        "file_path", "size_bytes", "checksum", "landed_at", "is_loadable", copy_of
    )


def audit_load(files: DataFrame) -> DataFrame:
    """Count parsed, loaded and rejected records per loadable file, plus those with too few or too many fields."""
    is_rejected = F.col("bad_column").isNotNull()
    field_count = F.col("field_count")
    counts = (
        parse_file_records(files, keep_empty_files=True)
        .groupBy("file_path")
        .agg(
            F.count("record_no").alias("records_parsed"),
            (F.count("record_no") - F.count_if(is_rejected)).alias("records_loaded"),
            F.count_if(is_rejected).alias("records_rejected"),
            F.count_if(field_count.between(1, len(PRODUCT_COLUMNS) - 1)).alias(
                "short_records"
            ),
            F.count_if(field_count > len(PRODUCT_COLUMNS)).alias("long_records"),
            F.min(F.when(is_rejected, F.col("record_no"))).alias("first_rejected"),
        )
    )
    status = (
        F.when(F.col("records_rejected") == 0, "LOADED")
        .when(F.col("records_loaded") == 0, "LOAD_FAILED")
        .otherwise("PARTIALLY_LOADED")
    )
    return counts.select("file_path", status.alias("status"), *counts.columns[1:])


def list_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files, to catch unexpected files and duplicate uploads before a load."""
    return describe_files(read_input(spark, data_dir, "landed_files"))


def load_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loadable file's record counts and status, to find the files that need attention."""
    return audit_load(read_input(spark, data_dir, "landed_files"))
