"""Tests for table storage and scratch directories."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder import scratch
from larder.sources.folders import Folder
from larder.sources.schemas import LONG, TEXT, column
from larder.sources.table import MAX_DELTA_WRITES, TableSpec
from tests.building import make_df
from tests.comparing import to_sorted_rows

STOCK = TableSpec(
    "silver",
    "stock",
    StructType([column("item", TEXT, "What"), column("amount", LONG, "How many")]),
)
KEYED_STOCK = replace(STOCK, key=("item",))


def make_stock_df(spark, *rows):
    return make_df(spark, "item string, amount long", list(rows))


def test_table_starts_empty_and_write_preserves_column_comments(spark, warehouse):
    table = warehouse.table(STOCK)
    assert not table.exists() and table.read().isEmpty()
    assert table.append(make_stock_df(spark, ("a", 1), ("b", 2))).count() == 2
    assert spark.read.parquet(*table.read().inputFiles()).schema["amount"].metadata == {
        "comment": "How many"
    }


def test_failed_overwrite_leaves_table_intact(spark, warehouse):
    table = warehouse.table(STOCK)
    table.replace(make_stock_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="task died"):
        table.replace(
            table.read().withColumn("amount", F.raise_error("task died").cast("long"))
        )
    before_df = table.read()
    table.replace(before_df.withColumn("amount", F.col("amount") + 1))
    assert (to_sorted_rows(before_df), to_sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert Path(table.superseded_folders()[0]).name == "00000001-full"


def test_retried_batch_supersedes_first_attempt(spark, warehouse):
    table = warehouse.table(STOCK)
    for batch_id, amount in [(1, 1), (2, 2), (2, 3)]:
        table.append(make_stock_df(spark, ("a", amount)), batch_id)
    assert to_sorted_rows(table.read()) == [("a", 1), ("a", 3)]
    assert to_sorted_rows(table.read_batch(table.last_batch())) == [("a", 3)]


def test_read_checks_success_markers_only_for_latest_and_failed_batches(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(STOCK)
    table.append(make_stock_df(spark, ("a", 0)))
    Folder(spark, f"{table.path}/00000002-batch9-after1").create()
    for amount in range(1, 4):
        table.append(make_stock_df(spark, ("a", amount)))

    checked, contains = [], Folder.contains
    monkeypatch.setattr(
        Folder,
        "contains",
        lambda folder, name: checked.append(name) or contains(folder, name),
    )
    assert to_sorted_rows(table.read()) == [("a", amount) for amount in range(4)]
    assert checked == [
        "00000005-batch4-after4/_SUCCESS",
        "00000002-batch9-after1/_SUCCESS",
    ]


def test_directories_without_predecessor_suffix_are_checked_individually(
    spark, warehouse
):
    table = warehouse.table(STOCK)
    make_stock_df(spark, ("a", 1)).write.parquet(f"{table.path}/00000001-batch1")
    writer = make_stock_df(spark, ("b", 2)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(f"{table.path}/00000002-batch2")
    make_stock_df(spark, ("c", 3)).write.parquet(f"{table.path}/00000003-batch3")
    table.append(make_stock_df(spark, ("d", 4)))
    assert to_sorted_rows(table.read()) == [("a", 1), ("c", 3), ("d", 4)]


def test_upsert_updates_inserts_and_deletes_rows(spark, warehouse):
    table = warehouse.table(KEYED_STOCK)
    table.upsert(make_stock_df(spark, ("a", 1), ("b", 1), ("c", 1), (None, 1)))
    table.upsert(
        make_stock_df(spark, ("a", 2), ("d", 2), (None, 2)),
        removed=make_stock_df(spark, ("a", 0), ("b", 0)),
    )
    assert to_sorted_rows(table.read()) == [("a", 2), ("c", 1), ("d", 2), (None, 2)]


def test_upserts_are_compacted_after_max_delta_writes(spark, warehouse):
    table = warehouse.table(KEYED_STOCK)
    for amount in range(MAX_DELTA_WRITES + 2):
        table.upsert(make_stock_df(spark, ("a", amount)))
    assert to_sorted_rows(table.read()) == [("a", MAX_DELTA_WRITES + 1)]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 1


def test_rename_never_overwrites(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    with pytest.raises(OSError):
        Folder(spark, str(tmp_path)).rename("a", "b")
    assert (tmp_path / "b").read_text() == "b"


def test_materialize_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_DIR_CONF_KEY, str(tmp_path))
    materialized_df = scratch.materialize(session.range(5))
    assert materialized_df.count() == 5 and all(
        str(tmp_path) in path for path in materialized_df.inputFiles()
    )


def test_scratch_cleanup_deletes_only_data_materialized_in_scope(spark):
    before_df = scratch.materialize(spark.range(1))
    with scratch.short_lived():
        temp_df = scratch.materialize(spark.range(1))
    after_df = scratch.materialize(spark.range(1))
    assert [
        Folder(spark, df.inputFiles()[0]).exists()
        for df in (before_df, temp_df, after_df)
    ] == [True, False, True]


def test_missing_checkpoint_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(spark)
