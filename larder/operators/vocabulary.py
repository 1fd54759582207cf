"""Dictionary encoding of word sets as integer codes, which are much cheaper to shuffle, pair and compare."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.skew import join_lookup
from larder.scratch import materialize

# A code stores the word's frequency class in the bits from this offset up, and a unique ID in the lower bits.
FREQUENCY_SHIFT = 53
CLASSES_PER_DOUBLING = 8


def build_vocabulary(df: DataFrame, words_col: str, min_rows: int = 1) -> DataFrame:
    """Return each ``word`` in at least ``min_rows`` rows with its ``row_count`` and a unique ``code``, lower for rare words."""
    counts = (
        df.select(F.explode(words_col).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("row_count"))
    )
    frequency_class = F.floor(CLASSES_PER_DOUBLING * F.log2("row_count"))
    code = (
        F.shiftleft(frequency_class, FREQUENCY_SHIFT) + F.monotonically_increasing_id()
    )
    return materialize(
        counts.filter(F.col("row_count") >= min_rows).withColumn("code", code)
    )


def encode(
    df: DataFrame, key_cols: Sequence[str], words_col: str, vocabulary: DataFrame
) -> DataFrame:
    """Return the key and ascending ``codes`` of each row containing a vocabulary word. The key must be unique."""
    exploded = df.select(*key_cols, F.explode(words_col).alias("word"))
    encoded = join_lookup(
        exploded,
        vocabulary.select("word", "code"),
        ["word"],
        spread_by=key_cols,
        how="inner",
    )
    return encoded.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list("code")).alias("codes")
    )
