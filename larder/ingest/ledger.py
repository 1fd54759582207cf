"""Incremental processing based on a ledger table of processed keys."""

from pyspark.sql import DataFrame

from larder.scratch import materialize
from larder.sources.table import Table


def filter_unprocessed(df: DataFrame, ledger: Table, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in the ledger.

    The ledger grows without bound, while each day adds few keys. The anti join therefore runs on the keys alone
    and is materialized, so Spark can broadcast the result when it is small and avoid shuffling the wide rows.
    """
    if not ledger.exists():
        return df
    new_keys = materialize(
        df.select(key).distinct().join(ledger.read(), key, "left_anti")
    )
    return df.join(new_keys, key, "left_semi")
