"""Golden records: the most complete record for each product, merged from all its raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.cleaning import has_value
from larder.silver.products import filter_candidate_rows, clean, read_raw
from larder.sources.schemas import LOAD_ORDER, PRODUCT_COLUMNS

ATTRIBUTES = PRODUCT_COLUMNS[1:]


def build_golden_records(raw: DataFrame) -> DataFrame:
    """Build one record per id from the latest non-missing value of each column.

    Rows without an id are unrelated and are dropped. Uses a single aggregation and cleans only the selected
    values. ``filled_columns`` counts the values filled from records older than the latest.
    """
    latest_values = [
        F.max(
            F.when(has_value(name), F.struct(*LOAD_ORDER, F.col(name).alias("value")))
        ).alias(name)
        for name in ATTRIBUTES
    ]
    merged = (
        filter_candidate_rows(raw)
        .filter(F.col("id") != "")
        .groupBy("id")
        .agg(*latest_values, F.count("*").alias("sightings"))
    )
    # Every candidate row has a product name, so product_name always comes from the latest record.
    load_seqs = [
        F.col(name)["load_seq"] for name in ATTRIBUTES if name != "product_name"
    ]
    filled_count = sum(
        F.when(load_seq != F.col("product_name")["load_seq"], 1).otherwise(0)
        for load_seq in load_seqs
    )
    values = [F.col(name)["value"].alias(name) for name in ATTRIBUTES]
    return clean(
        merged.select("id", *values, "sightings", filled_count.alias("filled_columns"))
    )


def product_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest record, with missing values filled from earlier records."""
    return build_golden_records(read_raw(spark, data_dir))
