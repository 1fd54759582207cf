"""Country reports: Nutri-Score grade distribution, product overlap and approximate distinct product counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from larder.functions.cleaning import GOOD_GRADES, GRADES
from larder.functions.days import utc_day
from larder.functions.lists import split_distinct_items
from larder.operators.ordered import ScanSpec, scan_groups
from larder.operators.rows import stack_variants
from larder.operators.skew import join_lookup
from larder.operators.together import (
    count_distinct_lists,
    count_cooccurrences,
    count_rows_per_member,
)
from larder.scratch import materialize
from larder.silver.members import explode_members
from larder.silver.products import read_cleaned, read_staged
from larder.sources.schemas import COUNTRY, LOAD_DAY, LONG, column
from larder.sources.table import TableSpec
from larder.sources.warehouse import Warehouse

# Each HyperLogLog sketch has 2 ** SKETCH_BITS registers, for a standard error of about 1.1%.
SKETCH_BITS = 13

DAILY_SKETCHES = TableSpec(
    "monitoring",
    "daily_product_sketches",
    StructType(
        [
            COUNTRY.member,
            LOAD_DAY,
            column("row_count", LONG, "Sightings that list the country"),
            column("products", BinaryType(), "HyperLogLog sketch of their ids"),
        ]
    ),
    key=("country_code", "load_day"),
)


def compute_grade_distribution(products: DataFrame) -> DataFrame:
    """Count products per country and grade, and rank countries by their share of good grades."""
    grade = F.col("nutriscore_grade")
    share = F.col("good_grade_share")
    distribution = materialize(
        explode_members(products, COUNTRY, grade)
        .groupBy("country_code")
        .agg(
            *[
                F.count_if(grade == letter).alias(f"grade_{letter.lower()}")
                for letter in GRADES
            ],
            F.count_if(grade.isNull()).alias("ungraded"),
            F.avg(grade.isin(*GOOD_GRADES).cast("int")).alias("good_grade_share"),
        )
    )
    # Country names are free text with unbounded cardinality, so avoid ranking them in an unpartitioned window.
    share_counts = distribution.filter(share.isNotNull()).groupBy(share).count()
    scan_spec = ScanSpec(
        running={"up_to": F.col("count")}, totals={"ranked": F.col("count")}
    )
    ranks = scan_groups(
        share_counts, [], ["good_grade_share"], scan_spec, sized_like=distribution
    ).select(
        share, (F.col("ranked") - F.col("up_to") + 1).cast("int").alias("share_rank")
    )
    return join_lookup(
        distribution, ranks, ["good_grade_share"], spread_by=["country_code"]
    ).select(*distribution.columns, "share_rank")


def compute_product_overlap(products: DataFrame) -> DataFrame:
    """Compute the shared product count and Jaccard index for each pair of co-occurring countries."""
    list_counts = materialize(
        count_distinct_lists(products, split_distinct_items("countries"))
    )
    pairs = count_cooccurrences(list_counts).toDF(
        "country_a", "country_b", "shared_products"
    )
    for side in "ab":
        pairs = pairs.join(
            count_rows_per_member(list_counts).toDF(
                f"country_{side}", f"products_{side}"
            ),
            f"country_{side}",
        )
    shared_count = F.col("shared_products")
    jaccard = shared_count / (F.col("products_a") + F.col("products_b") - shared_count)
    return pairs.select(
        "country_a",
        "country_b",
        shared_count,
        "products_a",
        "products_b",
        jaccard.alias("overlap"),
    )


def store_daily_sketches(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert a row count and HyperLogLog sketch per country and day, and return the full sketch table.

    ``records`` must be cleaned and cover complete days, because matching rows are overwritten.
    """
    country_records = explode_members(
        records.filter(F.col("id") != ""),
        COUNTRY,
        "id",
        utc_day("loaded_at").alias("load_day"),
    )
    table = warehouse.table(DAILY_SKETCHES)
    table.upsert(
        country_records.groupBy(*DAILY_SKETCHES.key).agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("id", SKETCH_BITS).alias("products"),
        )
    )
    return table.read()


def estimate_products_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into row counts and approximate distinct products per country by day, week and overall."""
    day = F.col("load_day")
    period_starts = {
        "day": day,
        "week": F.date_sub(day, F.weekday(day)),
        "all": F.lit(None).cast("date"),
    }
    grains = stack_variants(
        "grain",
        {grain: {"period_start": start} for grain, start in period_starts.items()},
    )
    periods = sketches.select("*", grains)
    merged_sketch = F.hll_union_agg("products")
    # A self-union forces the estimate to use only the registers, making it independent of input order.
    estimate = F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch))
    return periods.groupBy("country_code", "grain", "period_start").agg(
        F.sum("row_count").alias("row_count"), estimate.alias("approx_products")
    )


def grade_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their share of products graded A or B."""
    return compute_grade_distribution(read_staged(spark, data_dir))


def country_assortment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report assortment similarity between countries as the Jaccard index of their product sets."""
    return compute_product_overlap(read_staged(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products per country by day, week and overall from stored daily sketches."""
    return estimate_products_by_period(
        store_daily_sketches(Warehouse.for_trial(spark), read_cleaned(spark, data_dir))
    )
