"""Run a streaming query until it has processed all available data.

These streams use no watermark because late-arriving rows must never be dropped. State bounded by the
catalogue size is kept in Spark's RocksDB state store. State that would grow over time is kept in a log
table instead, from which each batch reads only the affected daily partitions.
"""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame

from larder.scratch import short_lived
from larder.session import overridden, get_parallelism
from larder.sources.table import Table
from larder.sources.warehouse import Warehouse

# Defaults, used unless the session configures these settings explicitly.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = Lock()


def process_available_batches(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
) -> None:
    """Call ``batch_handler`` with each available batch of new or updated rows and its 1-based number, then stop.

    Progress and state are checkpointed in the warehouse under ``checkpoint_name``. An interrupted batch is
    replayed with the same number, so the handler must be idempotent. Its scratch data is deleted when it returns.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived():
            batch_handler(batch_df, batch_id + 1)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/streams/{checkpoint_name}")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    spark = warehouse.spark
    settings = {
        key: spark.conf.get(key, default)
        for key, default in STATE_STORE_SETTINGS.items()
    }
    # A streaming query copies the session config at startup, so the overrides are only needed during start().
    with _QUERY_START_LOCK, overridden(
        spark, settings | {"spark.sql.shuffle.partitions": str(get_parallelism(spark))}
    ):
        query = writer.start()
    query.awaitTermination()


def append_and_read_partitions(
    log_table: Table, batch_df: DataFrame, batch_number: int
) -> DataFrame:
    """Append a batch to a log table partitioned by day and return all rows in the affected partitions."""
    appended_df = log_table.append(batch_df, batch_number)
    return appended_df if batch_number == 1 else log_table.read_beside(appended_df)
