"""Gapless global row numbering without a single-partition sort.

The table is split into consecutive ranges. Each range is numbered independently and offset by the total
size of the preceding ranges. Only the range sizes are collected to the driver, and their number scales
with the shuffle partition count, not the data volume.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.scratch import materialize
from larder.session import get_parallelism

RANGES_PER_TASK = 16
PREFIX_DIGITS = 8

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
ROW_INDEX_BITS = 33


def number_rows(rows: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add column ``name`` with the 1-based row number according to ``order``."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # Range boundaries are randomly sampled, so materialize the partitioning before it is read twice.
    indexed = materialize(sorted_df.withColumn(name, F.monotonically_increasing_id()))
    offset = _range_start_offset(
        indexed, F.shiftright(name, ROW_INDEX_BITS).cast("int"), F.lit(1)
    )
    return indexed.withColumn(name, offset + F.col(name) % 2**ROW_INDEX_BITS + 1)


def with_cumulative_offsets(
    rows: DataFrame, order: Sequence[str], weight: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the sum of ``weight`` over all preceding rows in ascending ``order``."""
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    return _with_range_offsets(partitioned, order, weight, name)


def with_offsets_by_digest(
    rows: DataFrame, digest_col: str, weight: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the sum of ``weight`` over all rows with a smaller hex digest in ``digest_col``.

    Distinct digests are uniformly distributed by prefix, so assigning ranges needs no sampling or extra
    materialization. The input is read twice; pass a stored table or a materialized DataFrame.
    """
    num_ranges = RANGES_PER_TASK * get_parallelism(rows.sparkSession)
    prefix = F.conv(F.substring(digest_col, 1, PREFIX_DIGITS), 16, 10).cast("long")
    ranged_df = rows.withColumn(
        "_range", F.shiftright(prefix * num_ranges, 4 * PREFIX_DIGITS).cast("int")
    )
    return _with_range_offsets(ranged_df, [digest_col], weight, name)


def _with_range_offsets(
    ranged_df: DataFrame, order: Sequence[str], weight: Column, name: str
) -> DataFrame:
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = _range_start_offset(ranged_df, F.col("_range"), weight)
    return ranged_df.withColumn(
        name, offset + F.sum(weight).over(running_window) - weight
    ).drop("_range")


def _range_start_offset(rows: DataFrame, range_id: Column, weight: Column) -> Column:
    """Return the total weight of all ranges preceding each row's range."""
    range_totals = dict(rows.groupBy(range_id).agg(F.sum(weight)).collect())
    offsets = accumulate(
        (range_totals.get(i, 0) for i in range(max(range_totals, default=0))), initial=0
    )
    # Send the offsets to the JVM in a single call as one string; Catalyst folds it into a constant array.
    return F.get(
        F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<long>"), range_id
    )
