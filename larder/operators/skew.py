"""Hot key detection and salted joins that spread skewed keys across tasks."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from larder.session import get_parallelism

HOT_KEY_CONF_KEY = "spark.larder.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 50_000

# Maximum number of keys treated as hot. Any key beyond this cap holds less than 1/10,000 of the rows
# and takes the regular path, which is equally exact.
MAX_HOT_KEYS = 10_000

# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
SALT_BUCKETS_PER_TASK = 8


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_CONF_KEY, str(DEFAULT_HOT_KEY_THRESHOLD)))


@dataclass(frozen=True)
class HotKeys:
    """A predicate matching hot rows, plus salt bucket counts for each row's key and for all hot rows combined."""

    matches: Column
    key_pieces: Column
    pieces: int


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> HotKeys | None:
    """Find keys with more than ``limit`` rows, reading only the key columns. Return None if there are none.

    Keys are identified by hash. A collision marks a regular key as hot, which is harmless.
    """
    limit = limit or get_hot_key_threshold(df.sparkSession)
    top_keys = (
        _count_rows_per_key(df, keys, "rows")
        .filter(F.col("rows") > limit)
        .orderBy(F.desc("rows"))
        .take(MAX_HOT_KEYS)
    )
    return _build_hot_keys(top_keys, keys, limit, get_parallelism(df.sparkSession))


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys) or '0'})"


def _count_rows_per_key(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    return df.groupBy(F.expr(_key_hash(keys)).alias("hash")).agg(
        F.count("*").alias(count_col)
    )


def _build_hot_keys(
    top_keys: list[Row], keys: Sequence[str], limit: int, num_tasks: int
) -> HotKeys | None:
    """Build ``HotKeys`` from each hot key's ``hash`` and ``rows``. Input must be sorted by ``rows`` descending."""
    if not top_keys:
        return None

    def matches_any(key_counts: Iterable[Row]) -> Column:
        return F.expr(
            f"{_key_hash(keys)} IN ({', '.join(f'{key.hash}L' for key in key_counts)})"
        )

    def get_bucket_count(row_count: int) -> int:
        return SALT_BUCKETS_PER_TASK * min(
            num_tasks, 2 ** math.ceil(math.log2(row_count / limit))
        )

    # Bucket counts grow in powers of two, so a few set lookups determine the count for any key.
    tiers = [
        F.when(matches_any(tier), buckets)
        for buckets, tier in groupby(top_keys, lambda key: get_bucket_count(key.rows))
    ]
    return HotKeys(
        matches_any(top_keys),
        F.coalesce(*tiers, F.lit(1)),
        get_bucket_count(sum(key.rows for key in top_keys)),
    )


def salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the ``hot_keys`` of ``df`` to spread them across tasks.

    Each hot row is assigned a salt bucket by hashing its ``spread_by`` columns, and matching rows in
    ``other`` are replicated to every bucket. Hashing keeps the salt deterministic across stage retries.
    """
    if hot_keys is None:
        return df.join(other, list(keys), how)
    salt = F.pmod(F.hash(*spread_by), hot_keys.key_pieces)
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot_keys.key_pieces - 1))
    )
    return (
        df.withColumn("_salt", salt)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def pair_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting keys according to their output row count.

    Adaptive query execution (AQE) detects skew from input bytes, so it misses these keys. For each hot key, the larger
    side is salted and the smaller is replicated. Both DataFrames are read twice, and their join key types must match.
    """
    spark = left.sparkSession
    limit = get_hot_key_threshold(left.sparkSession)
    key_counts = _count_rows_per_key(left, keys, "left").join(
        _count_rows_per_key(right, keys, "right").hint("merge"), "hash"
    )
    output_counts = key_counts.withColumn(
        "rows", F.col("left").cast("double") * F.col("right")
    )
    top_keys = (
        output_counts.filter(F.col("rows") > limit)
        .orderBy(F.desc("rows"))
        .take(MAX_HOT_KEYS)
    )
    sides, salt_cols = [left, right], []
    for i in (0, 1):
        if hot_keys := _build_hot_keys(
            [key for key in top_keys if (key.right > key.left) == i],
            keys,
            limit,
            get_parallelism(spark),
        ):
            salt_cols.append(f"_salt_{i}")
            sides[i] = sides[i].withColumn(
                salt_cols[-1], F.pmod(F.hash(*sides[i].columns), hot_keys.key_pieces)
            )
            sides[1 - i] = sides[1 - i].withColumn(
                salt_cols[-1], F.explode(F.sequence(F.lit(0), hot_keys.key_pieces - 1))
            )
    # An explicit partition count prevents AQE from coalescing the small salted partitions.
    left, right = (
        (
            side.repartition(get_parallelism(spark), *keys, *salt_cols)
            if salt_cols
            else side
        )
        for side in sides
    )
    return left.join(right.hint("merge"), [*keys, *salt_cols]).drop(*salt_cols)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, broadcasting it if small and salting hot keys otherwise.

    AQE alone is not enough: it does not optimize a skewed join when one side comes directly
    from an aggregation on the join key. The key columns must have the same types on both sides.
    """
    if fits_broadcast(lookup):
        return df.join(lookup, list(keys), how)
    return salted_join(df, lookup, keys, how, spread_by, find_hot_keys(df, keys))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will auto-broadcast the DataFrame, based on the size of its underlying files."""
    limit = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= limit


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame without triggering a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
