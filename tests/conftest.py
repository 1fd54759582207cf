"""Shared fixtures for the Spark session, data directories and session configuration."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from larder.session import create_session, overridden
from larder.sources.table import Table, TableSpec
from larder.sources.warehouse import Warehouse
from tests.awkward import LARGE_DATA_SETTINGS, generate_edge_case_tables
from tests.building import SimulatedJobFailure, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Return a function that injects a job failure just before or just after the next write to a table."""
    pending_failures: dict[TableSpec, bool] = {}
    original_write = Table._write

    def write_or_fail(table: Table, *args) -> DataFrame:
        if table.spec not in pending_failures:
            return original_write(table, *args)
        if pending_failures.pop(table.spec):
            original_write(table, *args)
        raise SimulatedJobFailure(f"stopped at {table.spec.name}")

    monkeypatch.setattr(Table, "_write", write_or_fail)
    return lambda spec, after_writing=False: pending_failures.update(
        {spec: after_writing}
    )
