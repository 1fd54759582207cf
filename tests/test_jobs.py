"""End-to-end job tests against a persistent warehouse, using the Python API and the CLI."""

import pyarrow.parquet as pq
import pytest

from larder.cli import main
from larder.ingest.loading import RAW_RECORDS
from larder.plans.build import run_build
from larder.plans.daily import NUTRITION_BY_BRAND, run_daily
from larder.plans.serving import (
    nutrition_by_brand,
    products_by_grade,
    register_views,
    relationships,
)
from larder.silver.products import read_raw
from larder.sources.layout import DIM_PRODUCT, SNAP_PRODUCTS, STG_PRODUCTS
from larder.sources.schemas import SchemaMismatchError
from larder.sources.warehouse import DRY_RUN_TIME, Warehouse
from tests.building import (
    SimulatedJobFailure,
    make_timestamp,
    make_csv_text,
    make_fetch,
    make_landed_file,
    make_raw_rows,
    write_rows,
    write_tables,
)
from tests.comparing import assert_results_equal, to_sorted_rows, run_named_statement


def read_layer_counts_in_new_session(warehouse: Warehouse) -> dict[str, int]:
    session = warehouse.spark.newSession()
    register_views(Warehouse(session, warehouse.root))
    return dict(session.table("monitoring_layer_counts").collect())


def test_build_recovers_from_failure_and_serves_reports(
    spark, warehouse, awkward_dir, stop_at
):
    stop_at(SNAP_PRODUCTS, after_writing=True)
    with pytest.raises(SimulatedJobFailure):
        run_build(spark, awkward_dir, warehouse.root, DRY_RUN_TIME)
    build = run_build(spark, awkward_dir, warehouse.root, make_timestamp(400))

    assert not build.passed
    assert_results_equal(
        build.table_sizes(), run_named_statement("warehouse_build", awkward_dir)
    )
    assert_results_equal(
        warehouse.read(DIM_PRODUCT), run_named_statement("dim_product", awkward_dir)
    )
    assert_results_equal(
        spark.table("monitoring_duplicate_check_report"),
        run_named_statement("duplicate_check_report", awkward_dir),
    )
    assert_results_equal(
        spark.table("monitoring_layer_counts"),
        run_named_statement("layer_counts", awkward_dir),
    )
    assert_results_equal(
        nutrition_by_brand(warehouse).drop("fact_rows"),
        run_named_statement("report_nutrition_by_brand", awkward_dir),
    )
    assert_results_equal(
        products_by_grade(warehouse),
        run_named_statement("report_products_by_grade", awkward_dir),
    )
    assert [row.passed for row in relationships(warehouse).collect()] == [True] * 4


def test_daily_job_recovers_from_failure(spark, warehouse, awkward_dir, stop_at):
    stop_at(DIM_PRODUCT)
    with pytest.raises(SimulatedJobFailure):
        run_daily(spark, awkward_dir, warehouse.root, DRY_RUN_TIME)
    records = warehouse.read(RAW_RECORDS)
    history = warehouse.read(SNAP_PRODUCTS)
    run_daily(spark, awkward_dir, warehouse.root, make_timestamp(400))

    assert_results_equal(warehouse.read(RAW_RECORDS), records)
    assert_results_equal(warehouse.read(SNAP_PRODUCTS), history)
    assert_results_equal(
        warehouse.read(NUTRITION_BY_BRAND),
        run_named_statement("daily_catalogue_run", awkward_dir),
    )
    assert (
        read_layer_counts_in_new_session(warehouse)["RAW"]
        == read_raw(spark, awkward_dir).count() + records.count()
    )
    assert not spark.table("monitoring_duplicate_check_report").isEmpty()


def test_build_rejects_raw_table_with_schema_mismatch(spark, warehouse, tmp_path):
    data_dir = write_tables(tmp_path, products_raw=make_raw_rows({}))
    path = tmp_path / "products_raw.parquet"
    pq.write_table(pq.read_table(path).drop("brands"), path)
    with pytest.raises(
        SchemaMismatchError, match="brands should be string but is missing"
    ):
        run_build(spark, data_dir, warehouse.root, DRY_RUN_TIME)


def test_cli_runs_daily_job_on_consecutive_days(spark, warehouse, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    daily_args = [
        "daily",
        "--data",
        str(data_dir),
        "--warehouse",
        warehouse.root,
        "--strict",
        "--run-time",
    ]
    write_rows(
        data_dir / "api_pages.parquet",
        "api_pages",
        [make_fetch(1, {"id": "1", "product_name": "Jam"})],
    )
    assert main([*daily_args, "2025-03-02"]) == 0

    # Both product versions share a surrogate key, which --strict reports as a failure.
    write_rows(
        data_dir / "landed_files.parquet",
        "landed_files",
        [make_landed_file(1, make_csv_text([["1", "", "Fig jam"]]))],
    )
    assert main([*daily_args, "2025-03-03"]) == 1

    statement = """SELECT product_name, valid_from, is_current
                   FROM gold_dim_product JOIN gold_fact_nutrition USING (product_sk)"""
    assert (
        main(["sql", "--warehouse", warehouse.root, "--out", output_dir, statement])
        == 0
    )
    assert to_sorted_rows(spark.read.parquet(output_dir)) == [
        ("Fig jam", make_timestamp(2), True),
        ("Jam", make_timestamp(1), False),
    ]


def test_cli_commands_run_in_sequence_on_shared_warehouse(
    spark, warehouse, tmp_path, caplog
):
    def run_cli(*args: str) -> int:
        return main([*args, "--warehouse", warehouse.root])

    def read_product_names() -> dict[str, str]:
        return dict(warehouse.read(STG_PRODUCTS).select("id", "product_name").collect())

    existing_rows = make_raw_rows(
        {"id": "1", "product_name": "Old", "loaded_at": make_timestamp(99)},
        {"id": "4", "product_name": "Oil"},
    )
    pages = [
        make_fetch(
            1, {"id": "1", "product_name": "New"}, {"id": "2", "product_name": "Tea"}
        )
    ]
    data_dir = write_tables(
        tmp_path / "data", products_raw=existing_rows, api_pages=pages
    )
    assert run_cli("test") == 1 and "stg_products is missing" in caplog.text
    assert (
        run_cli("daily", "--data", data_dir, "--run-time", "2025-03-02")
        == run_cli("test")
        == 0
    )
    assert (
        run_cli("build", "--data", data_dir, "--run-time", "2025-03-03")
        == run_cli("follow", "products", "--data", data_dir)
        == 0
    )
    assert read_product_names() == {"1": "New", "2": "Tea", "4": "Oil"}

    (tmp_path / "csv").mkdir()
    records = [["2", "", "Chai"], ["3", "", "Fig", *[""] * 5, "1,5"]]
    (tmp_path / "csv" / "product_part_1.csv").write_text(make_csv_text(records))
    assert run_cli("load", str(tmp_path / "csv")) == run_cli("replay-quarantine") == 0
    assert list(
        map(read_layer_counts_in_new_session(warehouse).get, ["RAW", "GOLD - Fact"])
    ) == [6, 3]
    assert (
        run_cli("build", "--run-time", "2025-03-02")
        == run_cli("daily", "--data", data_dir, "--run-time", "2025-03-02")
        == 2
    )
    assert run_cli("build", "--run-time", "2025-03-04") == 0
    assert list(
        map(read_layer_counts_in_new_session(warehouse).get, ["RAW", "GOLD - Fact"])
    ) == [6, 4]
    assert to_sorted_rows(
        warehouse.read(DIM_PRODUCT).select(
            "product_id", "product_name", "valid_from", "valid_to"
        )
    ) == [
        ("1", "New", make_timestamp(1), None),
        ("2", "Chai", make_timestamp(3), None),
        ("2", "Tea", make_timestamp(1), make_timestamp(3)),
        ("3", "Fig", make_timestamp(3), None),
        ("4", "Oil", make_timestamp(1), None),
    ]

    assert "dim_product.product_sk failed the test unique 1 times" in caplog.text
    files_before = sorted((tmp_path / "warehouse").rglob("*"))
    assert (
        run_cli("test") == 1
        and "dim_product.product_sk failed the test unique with 1 values" in caplog.text
    )
    assert sorted((tmp_path / "warehouse").rglob("*")) == files_before


def test_retired_product_is_removed_from_gold_and_can_be_reactivated(
    spark, warehouse, tmp_path
):
    def build_with_sweep(day: int, *product_ids: str) -> None:
        crawls = [
            {
                "crawl_id": 1,
                "sweep_at": make_timestamp(day),
                "page_count": 1,
                "finished_at": make_timestamp(day),
            }
        ]
        pages = [
            {"listing_id": 1, "crawl_id": 1, "page_no": 1, "product_ids": product_ids}
        ]
        data_dir = write_tables(
            tmp_path / "data",
            products_raw=make_raw_rows({}, {}),
            sweep_crawls=crawls,
            sweep_pages=pages,
        )
        run_build(
            spark, data_dir, warehouse.root, make_timestamp(day), retire_missing=True
        )

    build_with_sweep(1, "p1", "p2")
    build_with_sweep(2, " p1 ")
    assert read_layer_counts_in_new_session(warehouse)["GOLD - Fact"] == 1
    build_with_sweep(3, "p1", "p2")
    assert to_sorted_rows(
        warehouse.read(SNAP_PRODUCTS).select("id", "valid_from", "valid_to")
    ) == [
        ("p1", make_timestamp(1), None),
        ("p2", make_timestamp(1), make_timestamp(2)),
        ("p2", make_timestamp(3), None),
    ]
