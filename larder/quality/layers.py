"""Row counts per layer, used as a sanity check after a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.gold.fact import fan_out
from larder.history.snapshots import read_history
from larder.operators.rows import count_rows
from larder.operators.snapshot import with_matching_versions
from larder.scratch import materialize
from larder.silver.products import read_raw, read_staged
from larder.sources.schemas import LONG, TEXT, TRACKED_COLUMNS, column
from larder.sources.table import TableSpec

LAYER_COUNTS = TableSpec(
    "monitoring",
    "layer_counts",
    StructType(
        [
            column("layer", TEXT, "The counted table"),
            column("row_count", LONG, "Its number of rows"),
        ]
    ),
)

# The labels of the counted tables, from raw to gold.
LAYERS = ("RAW", "SILVER - Products", "GOLD - Fact", "GOLD - Dim Product")


def count_layers(
    raw: DataFrame, products: DataFrame, fact: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return ``layer`` and ``row_count`` per table. Inputs with a ``row_count`` column are treated as pre-aggregated."""
    tables = zip(LAYERS, [raw, products, fact, dim_product])
    return count_rows({(layer,): df for layer, df in tables}, ["layer"], "row_count")


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each layer's expected row count after a run, without building the gold tables."""
    history = read_history(spark, data_dir)
    staged = read_staged(spark, data_dir).withColumn("fact_rows", fan_out())
    totals = materialize(
        with_matching_versions(staged, history, "id", TRACKED_COLUMNS).agg(
            F.count("*").alias("products"),
            F.sum("fact_rows").alias("facts"),
            F.count_if(F.col("confirmed") == 0).alias("new_versions"),
        )
    )
    product_count, fact_count, new_version_count = (
        totals.select(F.col(name).alias("row_count")) for name in totals.columns
    )
    return count_layers(
        read_raw(spark, data_dir),
        product_count,
        fact_count,
        new_version_count.union(history.select(F.lit(1))),
    )
