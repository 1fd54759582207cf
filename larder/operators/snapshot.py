"""Type 2 slowly changing dimensions (SCD2): history tables with ``valid_from`` and ``valid_to`` columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.keys import fingerprint, generate_unused_ids
from larder.operators.ordered import ScanSpec, scan_groups
from larder.operators.skew import join_lookup


class DuplicateKeyError(ValueError):
    """Raised when a snapshot's input has multiple rows for the same key, making the merge ambiguous."""


def is_open() -> Column:
    """Return whether a version is still valid."""
    return F.col("valid_to").isNull()


def is_valid_at(timestamp: Column) -> Column:
    """Return whether a version was valid at ``timestamp``; ``valid_to`` is exclusive."""
    return (F.col("valid_from") <= timestamp) & (
        is_open() | (F.col("valid_to") > timestamp)
    )


def as_open_versions(df: DataFrame, run_time: datetime) -> DataFrame:
    """Convert rows to open versions that are valid from ``run_time``."""
    return df.withColumns(
        {"valid_from": F.lit(run_time), "valid_to": F.lit(None).cast("timestamp")}
    )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise ``DuplicateKeyError`` if ``key`` contains duplicate values."""
    duplicate = df.groupBy(key).count().filter(F.col("count") > 1).first()
    if duplicate:
        raise DuplicateKeyError(
            f"{key} {duplicate[key]!r} occurs {duplicate['count']} times in the incoming rows"
        )


def with_matching_versions(
    incoming: DataFrame, history: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Add ``confirmed``, the count of matching open versions. Matches stay open; zero means a new version is needed."""
    row_hash = fingerprint(tracked_cols).alias("_state")
    counts = (
        history.filter(is_open())
        .groupBy(key, row_hash)
        .agg(F.count("*").alias("confirmed"))
    )
    return (
        incoming.select("*", row_hash)
        .join(counts, [key, "_state"], "left")
        .drop("_state")
        .fillna(0, ["confirmed"])
    )


@dataclass(frozen=True)
class MergeResult:
    """The full history after a snapshot merge, and the subset of versions that the merge closed or opened."""

    history: DataFrame
    changes: DataFrame


def merge_snapshot(
    history: DataFrame,
    incoming: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    run_time: datetime,
    active_keys: DataFrame | None = None,
) -> MergeResult:
    """Close open versions that differ from ``incoming``, and insert a version for each new or changed key.

    ``incoming`` has one row per key and the columns of ``history`` except ``version_id`` and the validity
    columns. Closed versions are excluded from joins, and the lookup side of each join carries only
    a fingerprint of the tracked columns. New versions get unused, larger ``version_id`` values.

    ``active_keys``, if given, lists each key that still exists once, including incoming keys. All others are closed.
    """
    row_hash = fingerprint(tracked_cols)
    current = history.filter(is_open())
    incoming_hashes = incoming.select(key, row_hash.alias("_incoming"))
    should_close = F.col("_incoming") != row_hash
    if active_keys is not None:
        incoming_hashes = active_keys.select(key, F.lit(True).alias("_present")).join(
            incoming_hashes, key, "left"
        )
        should_close |= F.isnull("_present")
    joined = join_lookup(current, incoming_hashes, [key], spread_by=["version_id"])
    updated = joined.withColumn("valid_to", F.when(should_close, F.lit(run_time))).drop(
        "_incoming", "_present"
    )

    unmatched = with_matching_versions(incoming, history, key, tracked_cols).filter(
        F.col("confirmed") == 0
    )
    new_versions = as_open_versions(unmatched, run_time).withColumn(
        "version_id", generate_unused_ids(history, "version_id")
    )
    new_versions = new_versions.select(*history.columns)
    return MergeResult(
        history=history.filter(~is_open())
        .unionByName(updated)
        .unionByName(new_versions),
        changes=updated.filter(~is_open()).unionByName(new_versions),
    )


def build_version_history(
    observations: DataFrame, key: str, tracked_cols: Sequence[str], tiebreak_col: str
) -> DataFrame:
    """Build a contiguous version history per key from observations timestamped by ``valid_from``.

    Among observations with the same timestamp, the one with the highest ``tiebreak_col`` is kept. It opens a version
    if it is the key's first or differs from the previous one in a tracked column. ``valid_to`` is set to the
    start of the next version. The input must be a stored or materialized DataFrame.
    """
    valid_from = F.col("valid_from")
    state = F.struct(*tracked_cols)
    dedup_scan = ScanSpec(
        following={"_next": valid_from}, keep=~F.col("_next").eqNullSafe(valid_from)
    )
    change_scan = ScanSpec(
        previous={"_before": state}, keep=~F.col("_before").eqNullSafe(state)
    )
    valid_to_scan = ScanSpec(following={"valid_to": valid_from})
    versions = scan_groups(
        observations,
        [key],
        ["valid_from", tiebreak_col],
        dedup_scan,
        change_scan,
        valid_to_scan,
    )
    return versions.drop("_next", "_before")
