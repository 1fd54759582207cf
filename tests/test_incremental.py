"""Test that incremental jobs update stored tables correctly and are idempotent."""

import pytest
from pyspark.sql import functions as F

from larder.gold.fact import prepare_fact_products, numbered_facts
from larder.gold.fact_refresh import refresh_fact
from larder.gold.stale_fact import NULL_KEYS, publish_with_null_counts
from larder.history.repair import find_history_anomalies, repair_history
from larder.history.snapshots import read_history, snapshot_members, snapshot_products
from larder.operators.snapshot import DuplicateKeyError
from larder.quality.column_tests import all_passed, record_tests
from larder.quality.inspection import inspect_warehouse
from larder.silver.products import read_raw, read_staged, stage_products
from larder.silver.upsert import upsert_files
from larder.sources.inputs import read_input
from larder.sources.layout import FACT_NUTRITION, SNAP_PRODUCTS, STG_PRODUCTS
from larder.sources.schemas import BRAND
from tests.building import START_TIME, make_timestamp, make_df, make_raw_df
from tests.comparing import assert_results_equal, to_sorted_rows, run_named_statement


def test_snapshots_version_only_tracked_changes(spark, warehouse):
    first_batch = make_raw_df(
        spark, {"id": "graded"}, {"id": "rebranded", "brands": "old"}, {"id": "missing"}
    )
    updates = [
        {"id": "graded", "nutriscore_grade": "a"},
        {"id": "rebranded", "brands": "new"},
    ]
    second_batch = make_raw_df(spark, *updates, {"id": "new"})
    for day, raw_df in enumerate([first_batch, second_batch, second_batch]):
        history = snapshot_products(
            warehouse, stage_products(raw_df), make_timestamp(day)
        )
    assert to_sorted_rows(
        history.select("id", "valid_from", "valid_to", "nutriscore_grade", "brands")
    ) == [
        ("graded", make_timestamp(0), make_timestamp(1), None, ""),
        ("graded", make_timestamp(1), None, "A", ""),
        ("missing", make_timestamp(0), None, None, ""),
        ("new", make_timestamp(1), None, None, ""),
        ("rebranded", make_timestamp(0), None, None, "old"),
    ]
    assert history.select("version_id").distinct().count() == 5


def test_snapshot_rejects_duplicate_ids(spark, warehouse):
    with pytest.raises(DuplicateKeyError, match="'a' occurs 2 times"):
        snapshot_products(
            warehouse, make_raw_df(spark, {"id": "a"}, {"id": "a"}), START_TIME
        )
    assert not warehouse.table(SNAP_PRODUCTS).exists()


def test_member_snapshots_are_append_only(spark, warehouse):
    for day, names in enumerate(["aab", "bc", "bc"]):
        history = snapshot_members(
            warehouse,
            BRAND,
            make_df(spark, "brand_name string", list(zip(names))),
            make_timestamp(day),
        )
    assert to_sorted_rows(history.drop("loaded_at")) == [
        ("a", make_timestamp(0), None),
        ("b", make_timestamp(0), None),
        ("c", make_timestamp(1), None),
    ]


def test_history_repair_removes_anomalies_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    repaired_df = repair_history(warehouse, read_history(spark, awkward_dir))
    assert find_history_anomalies(repaired_df).isEmpty()
    assert_results_equal(repair_history(warehouse), repaired_df)


def test_upsert_files_is_idempotent(spark, warehouse, awkward_dir):
    files = read_input(spark, awkward_dir, "landed_files")
    warehouse.replace(STG_PRODUCTS, read_staged(spark, awkward_dir))
    upsert_files(warehouse, files)
    after_first_upsert = warehouse.read(STG_PRODUCTS)
    assert {row.action for row in upsert_files(warehouse, files).collect()} == {
        "confirmed"
    }
    assert_results_equal(warehouse.read(STG_PRODUCTS), after_first_upsert)


def test_incremental_fact_refresh_matches_full_rebuild(spark, warehouse, awkward_dir):
    raw_df = read_raw(spark, awkward_dir)
    before_cutoff = F.col("loaded_at") < make_timestamp(10)
    warehouse.replace(
        FACT_NUTRITION,
        numbered_facts(
            prepare_fact_products(stage_products(raw_df.filter(before_cutoff)))
        ),
    )
    assert not refresh_fact(
        warehouse, stage_products(raw_df.filter(~before_cutoff))
    ).isEmpty()
    assert refresh_fact(
        warehouse, stage_products(raw_df.filter(~before_cutoff))
    ).isEmpty()
    ignored_cols = ["fact_id", "load_time"]
    assert_results_equal(
        warehouse.read(FACT_NUTRITION).drop(*ignored_cols),
        run_named_statement("fact_nutrition", awkward_dir).drop(ignored_cols),
    )
    assert all_passed(record_tests(warehouse, [FACT_NUTRITION], START_TIME))


def test_null_keys_and_invalid_fact_ids_are_reported(spark, warehouse):
    ids = [None, None, -1, -1, 0, 63, 64, 64, 64, 127, 2**40, 2**40]
    rows = [
        {"fact_id": fact_id, "product_sk": "p", "brand_sk": "b" if fact_id else None}
        for fact_id in ids
    ]
    publish_with_null_counts(warehouse, make_df(spark, FACT_NUTRITION.schema, rows))
    null_counts = dict(warehouse.read(NULL_KEYS).collect())
    assert null_counts == {
        "product_sk": 0,
        "brand_sk": 3,
        "category_sk": 12,
        "country_sk": 12,
    }
    results = record_tests(warehouse, [FACT_NUTRITION], START_TIME)
    assert to_sorted_rows(results.select("test_name", "failures")) == [
        ("not_null", 2),
        ("unique", 3),
    ]
    assert not all_passed(results)

    inspection = inspect_warehouse(spark, warehouse.root)
    assert (
        not inspection.passed
        and inspection.findings.filter("status = 'missing'").count() == 11
    )
    violations = inspection.findings.filter("status = 'fail'").select(
        "bad_value", "row_count"
    )
    assert dict(violations.collect()) == {None: 2, "-1": 2, "64": 3, str(2**40): 2}
