"""Lag, lead and running totals over ordered groups of any size.

A window function sorts a whole group in one task. Here non-skewed groups use a regular window, while
hot groups are range-partitioned, scanned in parallel and then combined across partition boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.skew import find_hot_keys
from larder.scratch import materialize


@dataclass(frozen=True)
class ScanSpec:
    """Window columns to add, as mappings from output column name to input expression.

    ``previous`` and ``following`` give the nearest non-null value strictly before and after the row;
    wrap a value in a struct to get the adjacent row's value even if it is null. ``running`` sums up to
    and including the row, and ``totals`` sums over the whole group; their inputs must not be null.
    ``keep`` is a row filter applied after the columns are computed.
    """

    previous: Mapping[str, Column] = field(default_factory=dict)
    following: Mapping[str, Column] = field(default_factory=dict)
    running: Mapping[str, Column] = field(default_factory=dict)
    totals: Mapping[str, Column] = field(default_factory=dict)
    keep: Column | str = "true"

    @property
    def values(self) -> dict[str, Column]:
        return {**self.previous, **self.following, **self.running, **self.totals}


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *scans: ScanSpec,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``scans`` in sequence to each group of ``keys``, sorted in ascending ``order``.

    ``order`` must be unique within a group. With no keys, all rows form one group. The input is read
    more than once, so pass a stored table or a materialized DataFrame. Alternatively, pass a stored
    DataFrame with similar group sizes as ``sized_like`` to use for hot key detection.
    """
    hot_keys = find_hot_keys(df if sized_like is None else sized_like, keys)
    non_skewed = df if hot_keys is None else df.filter(~hot_keys.matches)
    for scan in scans:
        non_skewed = _apply_window_functions(
            non_skewed.withColumns(scan.values), keys, order, scan
        ).filter(scan.keep)
    if hot_keys is None:
        return non_skewed

    partitioned = df.filter(hot_keys.matches).repartitionByRange(
        hot_keys.pieces, *keys, *order
    )
    sliced = partitioned.withColumn("_slice", F.spark_partition_id())
    for scan in scans:
        # Range boundaries are randomly sampled, so materialize the partitioning before it is read twice.
        sliced = _scan_slices(
            materialize(sliced.withColumns(scan.values)), keys, order, scan
        ).filter(scan.keep)
    return non_skewed.unionByName(sliced.drop("_slice"))


def _apply_window_functions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], scan: ScanSpec
) -> DataFrame:
    """Replace each value column of ``scan`` with the result of its window function."""
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            name: F.expr(f"lag(`{name}`) IGNORE NULLS").over(window)
            for name in scan.previous
        }
        | {
            name: F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)
            for name in scan.following
        }
        | {name: F.sum(name).over(running_window) for name in scan.running}
        | {name: F.sum(name).over(unbounded_window) for name in scan.totals}
    )


def _scan_slices(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str], scan: ScanSpec
) -> DataFrame:
    """Scan each slice independently, then merge in the aggregates of the other slices in its group."""

    def sort_key_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct(*order))

    summaries = sliced.groupBy(*keys, "_slice").agg(
        *[
            F.max_by(name, sort_key_if_not_null(name)).alias(name)
            for name in scan.previous
        ],
        *[
            F.min_by(name, sort_key_if_not_null(name)).alias(name)
            for name in scan.following
        ],
        *[F.sum(name).alias(name) for name in [*scan.running, *scan.totals]],
    )
    summaries = summaries.withColumn("_own", F.struct("_slice", *scan.running))
    slice_key = F.struct(*keys, "_slice").alias("_part")
    cross_slice_df = _apply_window_functions(summaries, keys, ["_slice"], scan).select(
        slice_key, F.struct("_own", *scan.values).alias("_all")
    )
    joined = _apply_window_functions(
        sliced.select("*", slice_key), ["_part"], order, scan
    ).join(cross_slice_df, "_part")
    cross_slice_values = F.col("_all")
    return joined.withColumns(
        {
            name: F.coalesce(name, cross_slice_values[name])
            for name in [*scan.previous, *scan.following]
        }
        | {
            name: F.col(name)
            + cross_slice_values[name]
            - cross_slice_values["_own"][name]
            for name in scan.running
        }
        | {name: cross_slice_values[name] for name in scan.totals}
    ).drop("_part", "_all")
