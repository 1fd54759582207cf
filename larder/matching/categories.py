"""Infer the category hierarchy from category lists ordered from general to specific."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.lists import split_distinct_items
from larder.operators.graph import shortest_paths
from larder.operators.rows import evaluate_once
from larder.silver.products import read_staged

MIN_VOTES = 2


def infer_parent_edges(products: DataFrame) -> DataFrame:
    """Infer parent (``source``) to child (``target``) edges by majority vote on the order of adjacent categories."""
    category_lists = products.select(
        evaluate_once(split_distinct_items("categories")).alias("names")
    )
    exploded = category_lists.select(
        "names", F.posexplode("names").alias("place", "after")
    ).filter(F.col("place") > 0)
    previous = F.element_at("names", F.col("place"))
    current = F.col("after")
    votes = exploded.groupBy(
        F.least(previous, current).alias("low"),
        F.greatest(previous, current).alias("high"),
    ).agg(
        F.count_if(previous < current).alias("rising"),
        F.count_if(previous > current).alias("falling"),
    )
    low, high, asc_votes, desc_votes = map(F.col, votes.columns)
    return votes.filter(
        (asc_votes != desc_votes) & (F.greatest(asc_votes, desc_votes) >= MIN_VOTES)
    ).select(
        F.when(asc_votes > desc_votes, low).otherwise(high).alias("source"),
        F.when(asc_votes > desc_votes, high).otherwise(low).alias("target"),
    )


def find_ancestors(products: DataFrame) -> DataFrame:
    """Return every (category, ancestor) pair with its shortest-path distance."""
    paths = shortest_paths(infer_parent_edges(products))
    return paths.select(
        F.col("target").alias("category_name"),
        F.col("source").alias("ancestor_name"),
        "distance",
    )


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closure table of the category hierarchy inferred from list order."""
    return find_ancestors(read_staged(spark, data_dir))
