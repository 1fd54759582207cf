"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in the memory of one task. Here the values
are counted first, and a cumulative sum of the counts locates the requested positions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.ordered import ScanSpec, scan_groups
from larder.scratch import materialize


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    position_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return ``value_count`` and one column per entry in ``position_fns`` for each group with a non-null value.

    Each function maps the group's value count to a 1-based position among its values, sorted in
    ascending order.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_times"))
    )
    frequency = F.col("_times")
    running_count = F.col("_through")
    group_size = F.col("_size")
    cumulative_df = scan_groups(
        materialize(counts),
        keys,
        [value_col],
        ScanSpec(running={"_through": frequency}, totals={"_size": frequency}),
    )
    agg_exprs = [
        F.max(
            F.when(
                position_fn(group_size).between(
                    running_count - frequency + 1, running_count
                ),
                F.col(value_col),
            )
        ).alias(name)
        for name, position_fn in position_fns.items()
    ]
    return cumulative_df.groupBy(*keys).agg(
        F.max(group_size).alias("value_count"), *agg_exprs
    )
