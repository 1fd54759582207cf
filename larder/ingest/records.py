"""Select the loadable landed files and parse them into typed product records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import csv_text
from larder.functions.numbers import decimal_value
from larder.operators.rows import evaluate_once
from larder.operators.skew import get_hot_key_threshold
from larder.sources.schemas import NUTRIENTS, PRODUCT_COLUMNS

# Field values parsed as null, whether quoted or not.
NULL_MARKERS = ("", "NULL")

# Sort key for file records, oldest to newest.
RECORD_ORDER = ("landed_at", "file_path", "record_no")


def is_loadable() -> Column:
    """Check whether ``file_path`` matches the naming pattern of a completed product file."""
    path = F.col("file_path")
    return path.contains("product_part_") & path.endswith(".csv")


def parse_file_records(files: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Parse the loadable files into one row per record, with the ten product columns as strings.

    ``bad_column`` names the first nutrient column with a non-numeric value, and ``field_count`` is the number of
    fields in the record. With ``keep_empty_files``, a file without records yields a row with a null ``record_no``.
    """
    raw_records = _split_raw_records(files.filter(is_loadable()), keep_empty_files)
    tokenized = raw_records.withColumn(
        "fields", evaluate_once(csv_text.split_fields("record"))
    )
    field_values = [
        csv_text.field_value("fields", index).alias(name)
        for index, name in enumerate(PRODUCT_COLUMNS)
    ]
    records = tokenized.select(
        "file_path",
        (F.col("index") + 1).cast("long").alias("record_no"),
        *field_values,
        "landed_at",
        F.size("fields").alias("field_count"),
    ).withColumns(
        {
            name: F.when(~F.col(name).isin(*NULL_MARKERS), F.col(name))
            for name in PRODUCT_COLUMNS
        }
    )
    bad_columns = [
        F.when(F.col(name).isNotNull() & decimal_value(F.col(name)).isNull(), name)
        for name in NUTRIENTS
    ]
    return records.withColumn("bad_column", F.coalesce(*bad_columns))


def _split_raw_records(files: DataFrame, keep_empty_files: bool) -> DataFrame:
    """Split files into unparsed records in a single scan.

    The task that reads a large file only finds record boundaries; repartitioning spreads the parsing across tasks.
    """
    explode = F.posexplode_outer if keep_empty_files else F.posexplode
    records = files.select(
        "file_path",
        "landed_at",
        explode(csv_text.split_records("file_text")).alias("index", "record"),
    )
    return records.repartition(
        "file_path", F.floor(F.col("index") / get_hot_key_threshold(files.sparkSession))
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation, with nutrient columns cast to double."""
    valid_records = records.filter(F.col("bad_column").isNull()).drop(
        "bad_column", "field_count"
    )
    return valid_records.withColumns(
        {name: F.col(name).try_cast("double") for name in NUTRIENTS}
    )


def rejected(records: DataFrame) -> DataFrame:
    """Return the records that failed validation, with the invalid value as ``bad_value``."""
    bad_value = F.coalesce(
        *[F.when(F.col("bad_column") == name, F.col(name)) for name in NUTRIENTS]
    )
    return records.filter(F.col("bad_column").isNotNull()).withColumn(
        "bad_value", bad_value
    )
