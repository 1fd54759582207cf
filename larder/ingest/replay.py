"""Reprocess quarantined records whose amounts can be parsed unambiguously, such as ``12,5 g``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import decimal_value
from larder.ingest.loading import (
    LOADED_FILES,
    RAW_RECORDS,
    REJECTED_RECORDS,
    load_files,
    next_load_no,
    store_load,
)
from larder.scratch import materialize
from larder.sources.inputs import create_empty_df, read_input
from larder.sources.schemas import NUTRIENTS, PRODUCT_COLUMNS
from larder.sources.warehouse import DRY_RUN_TIME, Warehouse

UNITS = {"energy_100g": "kcal", "sugars_100g": "g"}
RECORD_KEY = ["file_path", "record_no"]

_MISSING_VALUE_PATTERN = r"(?i)\A(?:n/a|-)\z"

# A comma followed by three digits is ambiguous: it could be a thousands separator.
_DECIMAL_COMMA = r"(?<=\d),(?=\d{1,2}(?!\d))"


def parse_corrected_amount(name: str) -> Column:
    """Parse a string column as an amount, allowing a unit suffix or decimal comma. Returns null if unparseable."""
    without_unit = F.regexp_replace(F.trim(name), rf"(?i){UNITS[name]}\z", "")
    return decimal_value(F.regexp_replace(without_unit, _DECIMAL_COMMA, "."))


def is_parseable(name: str) -> Column:
    """Check whether a string column holds null, a missing-value marker or a parseable amount."""
    return (
        F.isnull(name)
        | F.trim(name).rlike(_MISSING_VALUE_PATTERN)
        | parse_corrected_amount(name).isNotNull()
    )


def replay_rejected_records(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Move parseable records from quarantine to the raw table, and return every record checked with its ``outcome``.

    Recovered records are written as a load with no files, but keep their original load number so that they never
    supersede newer rows. The quarantine is overwritten last, and a rerun skips records already in the raw table.
    """
    quarantine = warehouse.table(REJECTED_RECORDS)
    records = quarantine.read().filter(F.col("load_no") < next_load_no(warehouse))
    is_recoverable = is_parseable("energy_100g") & is_parseable("sugars_100g")
    outcome = F.when(is_recoverable, "recovered").otherwise("quarantined")
    reparsed = materialize(
        records.withColumns(
            {
                "outcome": outcome,
                **{name: parse_corrected_amount(name) for name in NUTRIENTS},
            }
        )
    )

    recovered = reparsed.filter(F.col("outcome") == "recovered")
    if not recovered.isEmpty():
        to_insert = recovered.join(warehouse.read(RAW_RECORDS), RECORD_KEY, "left_anti")
        store_load(
            warehouse,
            create_empty_df(warehouse.spark, LOADED_FILES.schema),
            to_insert,
            records.limit(0),
            run_time,
        )
        quarantine.replace(records.filter(~is_recoverable))
    return reparsed.select(*RECORD_KEY, *PRODUCT_COLUMNS, "outcome")


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files, replay the rejected records and return each of them with its outcome."""
    warehouse = Warehouse.for_trial(spark)
    load_files(warehouse, read_input(spark, data_dir, "landed_files"), DRY_RUN_TIME)
    return replay_rejected_records(warehouse, DRY_RUN_TIME)
