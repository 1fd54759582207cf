"""Brand name matching: display names, typo merging and brand families."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.cleaning import TEXT_RULES
from larder.functions.lists import items, split_distinct_items
from larder.operators.graph import connected_components
from larder.operators.rows import evaluate_once
from larder.operators.skew import join_lookup
from larder.operators.together import (
    count_distinct_lists,
    count_rows_per_group,
    count_cooccurrences,
    count_rows_per_member,
)
from larder.scratch import materialize
from larder.silver.members import explode_members
from larder.silver.products import read_raw, read_staged
from larder.sources.schemas import BRAND

# Shorter names differ by one character too often by chance.
MIN_TYPO_LENGTH = 6

# A name is treated as a typo of a name one edit away that has at least this many times as many products.
TYPO_RATIO = 3

# Two brands are linked when they co-occur on at least this many products.
MIN_LINK_PRODUCTS = 2


def get_display_names(raw_df: DataFrame) -> DataFrame:
    """Return each cleaned brand's most frequent raw spelling, with mention and spelling counts.

    Spellings are aggregated first so that each is cleaned only once.
    """
    spelling_counts = (
        raw_df.select(F.explode(items("brands")).alias("spelling"))
        .groupBy("spelling")
        .count()
    )
    return (
        spelling_counts.withColumn(
            "brand_name", evaluate_once(TEXT_RULES["brands"].clean(F.col("spelling")))
        )
        .filter(F.col("brand_name") != "")
        .groupBy("brand_name")
        .agg(
            F.min_by("spelling", F.struct(-F.col("count"), "spelling")).alias(
                "display_name"
            ),
            F.max("count").alias("display_mentions"),
            F.sum("count").alias("mentions"),
            F.count("*").alias("spellings"),
        )
    )


def count_products_per_brand(products: DataFrame) -> DataFrame:
    """Return a materialized DataFrame with the ``products`` count for each ``brand_name``."""
    return materialize(
        explode_members(products, BRAND)
        .groupBy("brand_name")
        .agg(F.count("*").alias("products"))
    )


def find_typo_pairs(
    name_counts: DataFrame, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Return the pairs of names with a Levenshtein distance of 1, along with their counts.

    Each name gets one blocking key per position where a wildcard can replace a character or be inserted.
    Names are compared only within a block, whose size is bounded by the size of the alphabet.
    """
    name = F.col("brand_name")
    position = F.col("place")
    length = F.length("brand_name")
    blocking_keys = (
        name_counts.toDF("brand_name", "products")
        .filter(length >= min_length)
        .withColumn("width", F.explode(F.lit([0, 1])))
        .withColumn("place", F.explode(F.sequence(F.lit(0), length - F.col("width"))))
        .select(
            F.xxhash64(
                position,
                F.left(name, position),
                F.substr(name, position + F.col("width") + 1),
            ).alias("hole"),
            F.struct((-F.col("products")).alias("rank"), name).alias("brand"),
        )
    )
    main, variant = F.col("main"), F.col("variant")
    return (
        blocking_keys.toDF("hole", "main")
        .join(blocking_keys.toDF("hole", "variant").hint("merge"), "hole")
        .filter(
            (main < variant)
            & (F.levenshtein(main["brand_name"], variant["brand_name"], 1) == 1)
        )
        .select(
            main["brand_name"].alias("main_name"),
            variant["brand_name"].alias("variant_name"),
            (-main["rank"]).alias("main_products"),
            (-variant["rank"]).alias("variant_products"),
        )
        .distinct()
    )


def build_merge_map(brand_counts: DataFrame) -> DataFrame:
    """Map each brand from ``count_products_per_brand`` to its canonical name, or to itself if it is not a typo.

    A typo links only to its most frequent match, so a typo close to two real brands does not merge them.
    """
    pairs = find_typo_pairs(brand_counts).filter(
        F.col("main_products") >= TYPO_RATIO * F.col("variant_products")
    )
    best_match = F.min_by("main_name", F.struct(-F.col("main_products"), "main_name"))
    edges = pairs.groupBy(F.col("variant_name").alias("source")).agg(
        best_match.alias("target")
    )
    clustered = brand_counts.join(
        connected_components(edges).toDF("brand_name", "group"), "brand_name", "left"
    )
    brands = clustered.withColumn("group", F.coalesce("group", "brand_name"))
    canonical_names = brands.groupBy("group").agg(
        F.max_by("brand_name", "products").alias("merged_name"),
        F.count("*").alias("merged_spellings"),
    )
    return join_lookup(
        brands, canonical_names, ["group"], spread_by=["brand_name"]
    ).drop("group")


def build_brand_families(products: DataFrame) -> DataFrame:
    """Cluster co-occurring brands and return each one's family name, brand count and distinct product count."""
    list_counts = materialize(
        count_distinct_lists(products, split_distinct_items("brands"))
    )
    edges = (
        count_cooccurrences(list_counts)
        .filter(F.col("row_count") >= MIN_LINK_PRODUCTS)
        .toDF("source", "target", "row_count")
    )
    clustered = count_rows_per_member(list_counts).join(
        connected_components(edges).toDF("member", "family"), "member", "left"
    )
    brands = materialize(clustered.withColumn("family", F.coalesce("family", "member")))

    families = brands.groupBy("family").agg(
        F.min_by("member", F.struct(-F.col("row_count"), "member")).alias(
            "family_name"
        ),
        F.count("*").alias("family_brands"),
    )
    product_counts = count_rows_per_group(
        list_counts, brands.select("member", "family")
    ).toDF("family", "family_products")
    enriched = join_lookup(
        brands,
        families.join(product_counts, "family"),
        ["family"],
        spread_by=["member"],
    )
    return enriched.select(
        F.col("member").alias("brand_name"),
        "family_name",
        "family_brands",
        "family_products",
    )


def brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent raw spelling of each cleaned brand as its display name."""
    return get_display_names(read_raw(spark, data_dir))


def brand_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of brand names one edit apart, with the more frequent name first."""
    return find_typo_pairs(count_products_per_brand(read_staged(spark, data_dir)))


def brand_merge_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each misspelled brand to its canonical name, resolving typos transitively. Others map to themselves."""
    return build_merge_map(count_products_per_brand(read_staged(spark, data_dir)))


def brand_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group brands that co-occur on products into families, each named after its largest brand."""
    return build_brand_families(read_staged(spark, data_dir))
