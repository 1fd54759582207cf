"""Barcode-based matching of duplicate products that have different ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.cleaning import GRADES
from larder.operators.graph import connected_components
from larder.operators.skew import join_lookup
from larder.scratch import materialize
from larder.silver.products import read_cleaned, read_staged
from larder.sources.schemas import LOAD_ORDER


def find_shared_barcodes(products: DataFrame) -> DataFrame:
    """Return the barcodes shared by multiple staged products.

    Each row has the product count, the distinct name and grade counts, and the id of the latest product.
    """
    grade_bit = F.coalesce(
        *[
            F.when(F.col("nutriscore_grade") == grade, 2**bit)
            for bit, grade in enumerate(GRADES)
        ]
    )
    by_name = (
        products.filter(F.col("code") != "")
        .groupBy("code", "product_name")
        .agg(
            F.count("*").alias("products"),
            F.bit_or(grade_bit).alias("grades"),
            F.max(F.struct(*LOAD_ORDER, "id")).alias("newest"),
        )
    )
    by_code = by_name.groupBy("code").agg(
        F.sum("products").alias("product_count"),
        F.count("*").alias("name_count"),
        F.coalesce(F.bit_count(F.bit_or("grades")), F.lit(0))
        .cast("long")
        .alias("grade_count"),
        F.max("newest")["id"].alias("newest_id"),
    )
    return by_code.filter(F.col("product_count") > 1)


def cluster_ids_by_barcode(products: DataFrame) -> DataFrame:
    """Cluster product ids by shared barcode and return each id with its cluster's smallest id and size.

    Each id is linked only to the smallest id with the same barcode rather than pairwise, so there are fewer
    edges than rows, and the many ids with no shared barcode are excluded from the graph.
    """
    is_valid_code = F.col("code").rlike("[^0]")
    id_code_pairs = materialize(
        products.filter(F.col("id") != "")
        .select("id", F.when(is_valid_code, F.col("code")).alias("code"))
        .distinct()
    )
    valid_pairs = id_code_pairs.filter(F.col("code").isNotNull())
    shared_codes = (
        valid_pairs.groupBy("code")
        .agg(F.min("id").alias("target"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = join_lookup(
        valid_pairs, shared_codes, ["code"], spread_by=["id"], how="inner"
    ).filter(F.col("id") != F.col("target"))
    components = connected_components(edges.withColumnRenamed("id", "source"))

    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("size")
    )
    clustered_ids = join_lookup(
        components, clusters, ["component"], spread_by=["node"]
    ).withColumnRenamed("node", "id")
    all_ids = id_code_pairs.select("id").distinct().join(clustered_ids, "id", "left")
    return all_ids.select(
        "id",
        F.coalesce("cluster_id", "id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def barcode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return barcodes used by more than one staged product, which deduplicating by id cannot detect."""
    return find_shared_barcodes(read_staged(spark, data_dir))


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the same cluster id to all product ids connected by shared barcodes."""
    return cluster_ids_by_barcode(read_cleaned(spark, data_dir))
