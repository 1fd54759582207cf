"""Frequency counts for list members: per member, per group and per co-occurring pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.keys import fingerprint
from larder.operators.skew import join_lookup
from larder.session import get_parallelism

PAIRS_PER_STRIPE = 20_000


def count_distinct_lists(df: DataFrame, members: Column | str) -> DataFrame:
    """Return each distinct sorted ``members`` array with its ``row_count``. Arrays must not contain duplicates."""
    return df.groupBy(F.sort_array(members).alias("members")).agg(
        F.count("*").alias("row_count")
    )


def count_rows_per_member(list_counts: DataFrame) -> DataFrame:
    """Count the rows containing each ``member``, given the output of ``count_distinct_lists``."""
    exploded = list_counts.select(F.explode("members").alias("member"), "row_count")
    return exploded.groupBy("member").agg(F.sum("row_count").alias("row_count"))


def count_rows_per_group(list_counts: DataFrame, member_groups: DataFrame) -> DataFrame:
    """Count rows per ``group``, given materialized ``count_distinct_lists`` output and (member, group) pairs."""
    exploded = list_counts.withColumn(
        "list", fingerprint([F.to_json("members")])
    ).withColumn("member", F.explode("members"))
    joined = join_lookup(
        exploded,
        member_groups.toDF("member", "group"),
        ["member"],
        spread_by=["list"],
        how="inner",
    )
    deduplicated = joined.select("group", "list", "row_count").distinct()
    return deduplicated.groupBy("group").agg(F.sum("row_count").alias("row_count"))


def count_cooccurrences(list_counts: DataFrame) -> DataFrame:
    """Count the rows containing each member pair ``first`` < ``second``, given ``count_distinct_lists`` output.

    Pairs are generated within each row's list, never across rows, and are partially aggregated before the
    shuffle. Very long lists are split into stripes, each taking every n-th member as ``first``,
    to spread the work across tasks.
    """
    size, position = F.size("members"), F.col("place")
    num_stripes = F.least(
        F.ceil(size.cast("long") * size / (2 * PAIRS_PER_STRIPE)).cast("int"), size - 1
    )
    return (
        list_counts.withColumn(
            "stripe", F.explode(F.when(size > 1, F.sequence(F.lit(1), num_stripes)))
        )
        .repartition(get_parallelism(list_counts.sparkSession), "members", "stripe")
        .withColumn("place", F.explode(F.sequence("stripe", size - 1, num_stripes)))
        .withColumn("first", F.element_at("members", position))
        .select(
            "first",
            F.explode(F.slice("members", position + 1, size)).alias("second"),
            "row_count",
        )
        .groupBy("first", "second")
        .agg(F.sum("row_count").alias("row_count"))
    )
