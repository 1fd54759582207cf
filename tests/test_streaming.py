"""Tests that each stream produces the same table regardless of batch boundaries, input order and restarts."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from larder.ingest.loading import LOADED_FILES, load_folder
from larder.plans.streams import STREAMS, ingest_new_csv_files, run_stream
from larder.session import overridden
from larder.sources.inputs import read_input
from larder.sources.layout import SNAP_MEMBERS, STG_PRODUCTS
from larder.sources.schemas import BRAND
from larder.sources.table import Table
from larder.streaming.brands import CONTRIBUTIONS, SUBTOTALS
from larder.streaming.crawls import CRAWL_HEALTH, CRAWL_SLOTS
from larder.streaming.monitors import KEY_COUNTS, UNKNOWN_MEMBERS
from larder.streaming.products import CRAWL_TIME_HISTORY, OBSERVATIONS
from larder.streaming.runner import STATE_STORE_SETTINGS
from tests.awkward import generate_edge_case_tables
from tests.building import (
    START_TIME,
    make_timestamp,
    make_csv_text,
    make_fetch,
    make_df,
    make_raw_rows,
    write_rows,
    write_tables,
)
from tests.comparing import assert_results_equal, to_sorted_rows, run_named_statement


def add_input_file(data_dir: Path, table_name: str, rows: list[dict]) -> str:
    """Append rows to an input table as a new Parquet file and return the data directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    write_rows(
        table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table_name, rows
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("stream", "statement", "stopped_table", "after_writing"),
    [
        ("files", "stream_bronze_load", LOADED_FILES, False),
        ("products", "stream_staged_products", STG_PRODUCTS, True),
        ("versions", "stream_product_history", CRAWL_TIME_HISTORY, True),
        ("brand_nutrition", "stream_brand_nutrition", CONTRIBUTIONS, False),
        ("unknown_members", "stream_new_members", UNKNOWN_MEMBERS, True),
        ("duplicates", "stream_duplicate_monitor", KEY_COUNTS, True),
        ("crawl_health", "stream_crawl_health", CRAWL_HEALTH, True),
        ("crawl_sessions", "stream_crawl_sessions", CRAWL_SLOTS, True),
    ],
)
def test_stream_matches_sql_after_out_of_order_batches_and_replay(
    spark,
    warehouse,
    tmp_path,
    awkward_dir,
    stop_at,
    stream,
    statement,
    stopped_table,
    after_writing,
):
    source_table = STREAMS[stream][1]
    rows = generate_edge_case_tables()[source_table]
    Random(2).shuffle(rows)
    if stream == "unknown_members":
        for dimension, spec in SNAP_MEMBERS.items():
            warehouse.replace(
                spec, read_input(spark, awkward_dir, dimension.history_name)
            )

    data_dir = add_input_file(tmp_path, source_table, rows[0::3])
    run_stream(warehouse, stream, data_dir)
    add_input_file(tmp_path, source_table, rows[1::3])
    add_input_file(tmp_path, source_table, rows[2::3])
    stop_at(stopped_table, after_writing)
    with pytest.raises(StreamingQueryException, match="stopped at"):
        run_stream(warehouse, stream, data_dir, files_per_batch=1)

    result_df = run_stream(warehouse, stream, data_dir, files_per_batch=1)
    assert_results_equal(
        result_df.drop("load_no", "loaded_at") if stream == "files" else result_df,
        run_named_statement(statement, awkward_dir),
    )
    assert set(run_stream(warehouse, stream, data_dir).inputFiles()) == set(
        result_df.inputFiles()
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_interleaved_bulk_and_streaming_loads_ingest_each_file_once(
    warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    for day in "abc":
        (landing_dir / day).mkdir(parents=True)
        (landing_dir / day / "product_part_1.csv").write_text(make_csv_text([[day]]))
        if day == "b":
            load_folder(warehouse, str(landing_dir), START_TIME)
        records_df = ingest_new_csv_files(warehouse, str(landing_dir))
    assert to_sorted_rows(records_df.select("id")) == [("a",), ("b",), ("c",)]


def test_late_rows_split_backdate_and_merge_versions(warehouse, tmp_path):
    events = [
        ("Jam", 2),
        ("Jam", 6),
        ("Tea", 8),
        ("Jam", 9),
        ("Jam", 1),
        ("Fig", 4),
        ("Jam", 8),
    ]
    rows = make_raw_rows(
        *(
            {"id": "1", "product_name": name, "crawled_at": make_timestamp(day)}
            for name, day in events
        )
    )
    for batch in [rows[:4], rows[4:]]:
        versions_df = run_stream(
            warehouse, "versions", add_input_file(tmp_path, "products_raw", batch)
        )
    assert to_sorted_rows(
        versions_df.select("valid_from", "valid_to", "product_name")
    ) == [
        (make_timestamp(1), make_timestamp(4), "Jam"),
        (make_timestamp(4), make_timestamp(6), "Fig"),
        (make_timestamp(6), None, "Jam"),
    ]


def test_product_update_retracts_previous_brand_contributions(warehouse, tmp_path):
    rows = make_raw_rows(
        {"id": "1", "brands": "kept, left", "energy_100g": float("nan")},
        {"id": "2", "brands": "kept", "energy_100g": 1.0, "countries": "x, y, z"},
        {"id": "1", "brands": "kept", "energy_100g": 5.0},
    )
    for batch in [rows[:2], rows[2:]]:
        report_df = run_stream(
            warehouse,
            "brand_nutrition",
            add_input_file(tmp_path, "products_raw", batch),
        )
    assert to_sorted_rows(report_df) == [("kept", 2, 4, 2.0, None)]


def test_late_fetch_merges_two_sessions(warehouse, tmp_path):
    first, late, last = (
        make_fetch(number, fetched_at=make_timestamp(minutes=30 * number))
        for number in (1, 2, 3)
    )
    assert (
        run_stream(
            warehouse,
            "crawl_sessions",
            add_input_file(tmp_path, "api_pages", [first, last]),
        ).count()
        == 2
    )
    sessions_df = run_stream(
        warehouse,
        "crawl_sessions",
        add_input_file(tmp_path, "api_pages", [late, first]),
    )
    assert to_sorted_rows(sessions_df) == [
        (1, make_timestamp(minutes=30), make_timestamp(minutes=90), 3, 0, 1, 3)
    ]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_unknown_members_reflect_dimension_history_changes(
    spark, warehouse, tmp_path, broadcast_limit
):
    def run_with_history(valid_to, *rows: dict) -> list[tuple]:
        warehouse.replace(
            SNAP_MEMBERS[BRAND],
            make_df(spark, BRAND.history, [("k", START_TIME, START_TIME, valid_to)]),
        )
        return to_sorted_rows(
            run_stream(
                warehouse,
                "unknown_members",
                add_input_file(tmp_path, "products_raw", list(rows)),
            )
        )

    first, second = make_raw_rows({"brands": "k"}, {"brands": "k"})
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert run_with_history(None, first) == []
        assert run_with_history(make_timestamp(1), second) == [
            ("brand", "k", START_TIME, "p1", 2)
        ]
        assert run_with_history(None) == []


@pytest.mark.parametrize(
    ("stream", "statement", "tables"),
    [
        ("versions", "stream_product_history", [OBSERVATIONS, CRAWL_TIME_HISTORY]),
        ("brand_nutrition", "stream_brand_nutrition", [CONTRIBUTIONS, SUBTOTALS]),
    ],
)
def test_small_late_batch_prunes_most_table_files(
    warehouse, tmp_path, monkeypatch, stream, statement, tables
):
    def make_event(product_id: int, day: float) -> dict:
        return {
            "id": str(product_id),
            "product_name": f"Jam {day}",
            "brands": f"b{product_id}",
            "crawled_at": make_timestamp(day),
        }

    *initial_rows, late_row = make_raw_rows(
        *(make_event(product_id, day) for day in range(30) for product_id in range(40)),
        make_event(7, 27.5),
    )
    for batch in [initial_rows[:-4], initial_rows[-4:-2], initial_rows[-2:]]:
        add_input_file(tmp_path, "products_raw", batch)
    run_stream(warehouse, stream, str(tmp_path), files_per_batch=1)

    recorded_reads, original_read = [], Table.read

    def spy_read(table: Table, *args):
        recorded_reads.append((table.spec, original_read(table, *args).inputFiles()))
        return original_read(table, *args)

    monkeypatch.setattr(Table, "read", spy_read)
    result_df = run_stream(
        warehouse,
        stream,
        add_input_file(tmp_path, "products_raw", [late_row | {"energy_100g": 5.0}]),
    )
    *batch_reads, _ = recorded_reads
    assert {spec for spec, _ in batch_reads} == set(tables)
    assert all(
        len(files) < len(original_read(warehouse.table(spec)).inputFiles()) / 3
        for spec, files in batch_reads
    )
    full_data_dir = write_tables(
        tmp_path / "whole",
        products_raw=[*initial_rows, late_row | {"energy_100g": 5.0}],
    )
    assert_results_equal(result_df, run_named_statement(statement, full_data_dir))
