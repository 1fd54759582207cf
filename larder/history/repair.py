"""Detect and repair product history anomalies caused by concurrent or failed runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.keys import fingerprint
from larder.history.snapshots import read_history
from larder.operators.ordered import ScanSpec, scan_groups
from larder.operators.snapshot import build_version_history, is_open
from larder.sources.layout import SNAP_PRODUCTS
from larder.sources.schemas import TRACKED_COLUMNS, VERSION_ORDER
from larder.sources.warehouse import Warehouse


def find_history_anomalies(history: DataFrame) -> DataFrame:
    """Compare each version with the previous and next one, returning one row per version and anomaly."""
    row_hash, valid_from, valid_to, next_valid_from = map(
        F.col, ["state", "valid_from", "valid_to", "next_from"]
    )
    versions = history.select(
        "id", *VERSION_ORDER, "valid_to", fingerprint(TRACKED_COLUMNS).alias("state")
    )
    lag_lead_spec = ScanSpec(
        previous={"state_before": row_hash}, following={"next_from": valid_from}
    )
    checks = {
        "empty_interval": valid_to <= valid_from,
        "overlap": next_valid_from.isNotNull()
        & (is_open() | (valid_to > next_valid_from)),
        "gap": valid_to < next_valid_from,
        "no_change": row_hash == F.col("state_before"),
        "last_closed": next_valid_from.isNull() & ~is_open(),
    }
    anomaly = F.explode(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    compared = scan_groups(versions, ["id"], VERSION_ORDER, lag_lead_spec)
    return compared.select("version_id", anomaly.alias("fault"), "id").filter(
        F.col("fault").isNotNull()
    )


def repair_history(
    warehouse: Warehouse, source_history: DataFrame | None = None
) -> DataFrame:
    """Overwrite the product history with contiguous validity intervals and no redundant versions.

    Rebuilds from ``source_history`` if given, otherwise from the warehouse's own history.
    """
    history = (
        warehouse.read(SNAP_PRODUCTS) if source_history is None else source_history
    )
    return warehouse.replace(
        SNAP_PRODUCTS,
        build_version_history(history, "id", TRACKED_COLUMNS, "version_id"),
    )


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored versions that fail an integrity check, each with the name of the failed check."""
    return find_history_anomalies(read_history(spark, data_dir))


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history with duplicate and redundant versions removed and intervals made contiguous."""
    repaired = repair_history(Warehouse.for_trial(spark), read_history(spark, data_dir))
    return repaired.select(
        "version_id", "id", *TRACKED_COLUMNS, "valid_from", "valid_to"
    )
