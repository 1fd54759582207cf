"""Test the files and tables written by landing and loading, including recovery from job failures."""

import csv
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from larder.ingest import loading
from larder.ingest.landing import (
    FAILED_FETCHES,
    LANDED_FETCHES,
    land_pages,
    landing_folder,
)
from larder.ingest.loading import (
    LOADED_FILES,
    RAW_RECORDS,
    REJECTED_RECORDS,
    LoadCounts,
    load_files,
    load_folder,
)
from larder.ingest.records import parse_file_records
from larder.ingest.replay import replay_rejected_records
from larder.sources.folders import Folder
from larder.sources.schemas import API_PAGES, LANDED_FILES, PRODUCT_COLUMNS
from tests.building import (
    START_TIME,
    SimulatedJobFailure,
    make_csv_text,
    make_fetch,
    make_df,
    make_landed_file,
)
from tests.comparing import to_sorted_rows


def make_pages_df(spark, *fetch_ids):
    return make_df(
        spark,
        API_PAGES,
        [
            make_fetch(n, *({"id": f"{n}.{index}"} for index in range(3)))
            for n in fetch_ids
        ],
    )


def list_landed_paths(warehouse) -> list[Path]:
    return sorted(
        Path(landing_folder(warehouse).removeprefix("file:")).glob("*/product_part_*")
    )


def read_csv(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file)
    assert tuple(header) == PRODUCT_COLUMNS
    return records


def read_landed_ids(warehouse) -> list[str]:
    return [
        record[0] for path in list_landed_paths(warehouse) for record in read_csv(path)
    ]


def test_landing_and_loading_preserve_special_characters(spark, warehouse):
    names = [
        "a,b",
        'say "hi"',
        '"',
        " padded ",
        "two\nlines",
        "cr\r",
        "\r\n",
        "back\\slash",
        "#1",
        "Phở 🍜",
        "\ufeffx",
    ]
    products = [
        {"id": name, "product_name": name, "nutriments": {"sugars_100g": 1.5}}
        for name in names
    ]
    invalid_product = {
        "code": 12,
        "nutriments": {"energy_100g": "traces", "sugars_100g": "cr\r"},
    }
    land_pages(
        warehouse,
        make_df(spark, API_PAGES, [make_fetch(1, *products, {}, invalid_product)]),
    )
    expected = [[name, "", name, *[""] * 6, "1.5"] for name in names]
    records = [
        record for path in list_landed_paths(warehouse) for record in read_csv(path)
    ]
    assert records == [*expected, [""] * 10, ["", "12", *[""] * 6, "traces", "cr\r"]]

    counts = load_folder(warehouse, landing_folder(warehouse), START_TIME)
    assert (counts.loaded, counts.rejected) == (len(names) + 1, 1)
    assert {row.product_name for row in warehouse.read(RAW_RECORDS).collect()} == {
        *names,
        None,
    }


@pytest.mark.usefixtures("as_if_huge")
def test_files_are_capped_numbered_and_in_crawl_order(spark, warehouse):
    land_pages(warehouse, make_pages_df(spark, *range(9, 0, -1)), records_per_file=2)
    paths = list_landed_paths(warehouse)
    assert all(
        re.fullmatch(r"product_part_\d+\.csv", path.name) and len(read_csv(path)) <= 2
        for path in paths
    )
    assert read_landed_ids(warehouse) == [
        f"{n}.{index}" for n in range(1, 10) for index in range(3)
    ]


def test_incremental_landing_appends_only_new_fetches(spark, warehouse):
    failed_df = make_df(
        spark,
        API_PAGES,
        [make_fetch(7, {"id": "x"}, http_status=429), make_fetch(8, body="<html>")],
    )
    land_pages(warehouse, make_pages_df(spark, 1, 1).union(failed_df))
    initial_contents = {
        path: path.read_bytes() for path in list_landed_paths(warehouse)
    }
    assert (
        land_pages(warehouse, make_pages_df(spark, 1, 2).union(failed_df)).count() == 3
    )
    assert land_pages(warehouse, make_pages_df(spark, 2)).isEmpty()
    assert all(
        path.read_bytes() == content for path, content in initial_contents.items()
    )
    assert read_landed_ids(warehouse) == ["1.0", "1.1", "1.2", "2.0", "2.1", "2.2"]
    assert to_sorted_rows(
        warehouse.read(FAILED_FETCHES).select("fetch_id", "http_status")
    ) == [(7, 429), (8, 200)]


@pytest.mark.parametrize("after_writing", [False, True])
def test_landing_recovers_from_failure_without_data_loss_or_duplicates(
    spark, warehouse, stop_at, after_writing
):
    stop_at(LANDED_FETCHES, after_writing)
    with pytest.raises(SimulatedJobFailure):
        land_pages(warehouse, make_pages_df(spark, 1))
    assert read_landed_ids(warehouse) == []
    land_pages(warehouse, make_pages_df(spark, 1, 2))
    assert read_landed_ids(warehouse) == ["1.0", "1.1", "1.2", "2.0", "2.1", "2.2"]


def test_files_load_exactly_once_across_failures_and_reruns(spark, warehouse, stop_at):
    text = make_csv_text([["a"], ["b", *[""] * 7, "traces"]])
    one_file, both_files = (
        make_df(
            spark,
            LANDED_FILES,
            [make_landed_file(number, text) for number in range(count)],
        )
        for count in (1, 2)
    )
    stop_at(LOADED_FILES)
    with pytest.raises(SimulatedJobFailure):
        load_files(warehouse, one_file, START_TIME)
    assert load_files(warehouse, one_file, START_TIME) == LoadCounts(
        files=1, loaded=1, rejected=1
    )
    assert load_files(warehouse, both_files, START_TIME) == LoadCounts(
        files=1, loaded=1, rejected=1
    )
    assert load_files(warehouse, both_files, START_TIME) == LoadCounts()
    assert to_sorted_rows(
        warehouse.read(RAW_RECORDS).select("id", "record_no", "load_no")
    ) == [("a", 1, 1), ("a", 1, 2)]
    assert (
        to_sorted_rows(
            warehouse.read(REJECTED_RECORDS).select("id", "record_no", "bad_value")
        )
        == [("b", 2, "traces")] * 2
    )


def test_load_folder_discovers_new_files_in_paths_with_special_characters(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    assert load_folder(warehouse, str(landing_dir), START_TIME) == LoadCounts()
    for folder in ["day 1 [50%]", "day=2"]:
        (landing_dir / folder).mkdir(parents=True)
        for name in ["product_part_1.csv", "product_part_2.csv.tmp"]:
            (landing_dir / folder / name).write_text(make_csv_text([[folder]]))
        assert load_folder(warehouse, str(landing_dir), START_TIME) == LoadCounts(
            files=1, loaded=1
        )
    assert load_folder(warehouse, str(landing_dir), START_TIME) == LoadCounts()


def test_each_run_directory_is_renamed_once_and_listed_once(
    spark, warehouse, monkeypatch
):
    rename_calls = []
    listed_paths = []
    original_rename = Folder.rename
    original_read = loading.read_landing_folder
    monkeypatch.setattr(
        Folder,
        "rename",
        lambda folder, *names: rename_calls.append(names)
        or original_rename(folder, *names),
    )
    monkeypatch.setattr(
        loading,
        "read_landing_folder",
        lambda _, *paths: listed_paths.extend(paths) or original_read(spark, *paths),
    )
    for day in (1, 2):
        land_pages(warehouse, make_pages_df(spark, day), records_per_file=1)
        assert loading.load_landed_runs(warehouse, START_TIME) == LoadCounts(
            files=3, loaded=3
        )
    assert loading.load_landed_runs(warehouse, START_TIME) == LoadCounts()
    assert len(rename_calls) == 2 and [Path(path).name for path in listed_paths] == [
        "run_00000001",
        "run_00000002",
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_large_file_records_are_distributed_across_partitions(spark):
    files = make_df(
        spark,
        LANDED_FILES,
        [make_landed_file(1, make_csv_text([[number] for number in range(100)]))],
    )
    assert (
        parse_file_records(files).select(F.spark_partition_id()).distinct().count() == 2
    )


@pytest.mark.parametrize("after_writing", [False, True])
def test_records_are_stored_exactly_once_after_load_and_replay_failures(
    spark, warehouse, stop_at, after_writing
):
    text = make_csv_text(
        [
            [product_id, *[""] * 7, energy]
            for product_id, energy in [("a", "1"), ("b", "2,5 kcal"), ("c", "traces")]
        ]
    )
    one_file, both_files = (
        make_df(
            spark,
            LANDED_FILES,
            [make_landed_file(number, text) for number in range(count)],
        )
        for count in (1, 2)
    )
    load_files(warehouse, one_file, START_TIME)
    stop_at(LOADED_FILES)
    with pytest.raises(SimulatedJobFailure):
        load_files(warehouse, both_files, START_TIME)
    stop_at(LOADED_FILES, after_writing)
    with pytest.raises(SimulatedJobFailure):
        replay_rejected_records(warehouse, START_TIME)
    load_files(warehouse, both_files, START_TIME)
    replay_rejected_records(warehouse, START_TIME)

    raw_df = warehouse.read(RAW_RECORDS)
    quarantine_df = warehouse.read(REJECTED_RECORDS)
    assert (
        to_sorted_rows(raw_df.select("id", "energy_100g"))
        == [("a", 1.0)] * 2 + [("b", 2.5)] * 2
    )
    assert raw_df.select("file_path", "load_no").distinct().count() == 2
    assert (
        to_sorted_rows(quarantine_df.select("id", "energy_100g"))
        == [("c", "traces")] * 2
    )
    assert (
        to_sorted_rows(replay_rejected_records(warehouse, START_TIME).select("outcome"))
        == [("quarantined",)] * 2
    )
    assert set(warehouse.read(RAW_RECORDS).inputFiles()) == set(raw_df.inputFiles())
