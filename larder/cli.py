"""Command-line interface for scheduled jobs on a persistent warehouse and for ad hoc queries."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from larder.history.repair import repair_history
from larder.ingest.raw_table import read_raw_table
from larder.ingest.replay import replay_rejected_records
from larder.matching.countries import COUNTRY_ALIASES, build_country_aliases
from larder.plans.build import BackdatedRunError, Build, run_build
from larder.plans.daily import run_daily
from larder.plans.serving import STORED_REPORTS, register_views
from larder.plans.streams import STREAMS, ingest_new_csv_files, run_stream
from larder.quality.inspection import Inspection, inspect_warehouse
from larder.queries import QUERIES_BY_AREA, QUERIES
from larder.session import create_session
from larder.sources.warehouse import Warehouse

logger = logging.getLogger("larder")

MAX_DISPLAY_ROWS = 50

# Exit status for a run rejected before it starts; failed tests exit with 1.
EXIT_USAGE_ERROR = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _print_queries()
        return 0
    if getattr(options, "retire_missing", False) and not options.data:
        parser.error("--retire-missing needs the sweeps in --data")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result = options.run(create_session(), options)
    except BackdatedRunError as error:
        logger.error("%s", error)
        return EXIT_USAGE_ERROR
    if isinstance(result, Build):
        result.tests.drop("tested_at").orderBy(
            "passed", "table_name", "test_name"
        ).show(truncate=False)
        return int(options.strict and not result.passed)
    output_df, passed = (
        (result.findings, result.passed)
        if isinstance(result, Inspection)
        else (result, True)
    )
    if options.out:
        output_df.write.parquet(options.out)
    else:
        output_df.show(MAX_DISPLAY_ROWS)
    return int(not passed)


def _build_parser() -> argparse.ArgumentParser:
    data, warehouse, job, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    job.add_argument(
        "--run-time",
        type=_moment,
        default=datetime.now(timezone.utc),
        help="ISO time, UTC unless stated",
    )
    job.add_argument(
        "--strict", action="store_true", help="exit with status 1 if a table test fails"
    )
    job.add_argument(
        "--retire-missing",
        action="store_true",
        help="retire products that a complete sweep lacks",
    )
    output.add_argument(
        "--out",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )

    parser = argparse.ArgumentParser(
        prog="larder", description="A food-product catalogue warehouse on PySpark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("daily", _daily, data, warehouse, job).add_argument(
        "--csv",
        action="append",
        default=[],
        help="folder of CSV files to load as well; may be repeated",
    )
    add_command("build", _build, warehouse, job).add_argument(
        "--data", help="folder of earlier raw rows and histories"
    )
    add_command("test", _test, warehouse, output)
    add_command("load", _load, warehouse, output).add_argument("folder")
    add_command("follow", _follow, data, warehouse, output).add_argument(
        "name", choices=STREAMS
    )
    add_command("report", _report, warehouse, output).add_argument(
        "name", choices=STORED_REPORTS
    )
    add_command("sql", _sql, warehouse, output).add_argument("statement")
    add_command("repair-history", _repair, warehouse, output)
    add_command("replay-quarantine", _replay, warehouse, output)
    add_command("countries", _countries, warehouse, output).add_argument(
        "--register",
        help="Parquet table of country_name and its aliases in abbreviations",
    )
    add_command("query", _query, data, output).add_argument(
        "name", choices=QUERIES, metavar="name"
    )
    return parser


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _print_queries() -> None:
    for area, queries in QUERIES_BY_AREA.items():
        print(area)
        for query in queries:
            print(f"  {query.__name__:<30}{query.__doc__.splitlines()[0]}")


def _daily(spark: SparkSession, options: argparse.Namespace) -> Build:
    """Ingest the crawl data, load the CSV files, build the warehouse and run the reports."""
    return run_daily(
        spark,
        options.data,
        options.warehouse,
        options.run_time,
        options.csv,
        options.retire_missing,
    )


def _build(spark: SparkSession, options: argparse.Namespace) -> Build:
    """Build and test the silver, snapshot and gold layers from the raw table."""
    return run_build(
        spark, options.data, options.warehouse, options.run_time, options.retire_missing
    )


def _test(spark: SparkSession, options: argparse.Namespace) -> Inspection:
    """Run read-only tests on the stored tables; exit with status 1 unless every test passes."""
    return inspect_warehouse(spark, options.warehouse)


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load new CSV files under a directory into the raw table."""
    return ingest_new_csv_files(Warehouse(spark, options.warehouse), options.folder)


def _follow(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a stream on the data that has arrived since its last run."""
    return run_stream(Warehouse(spark, options.warehouse), options.name, options.data)


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a report on the stored star schema."""
    return STORED_REPORTS[options.name](Warehouse(spark, options.warehouse))


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL on the built tables."""
    register_views(Warehouse(spark, options.warehouse))
    return spark.sql(options.statement)


def _repair(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Repair and rewrite the warehouse's product history."""
    return repair_history(Warehouse(spark, options.warehouse))


def _replay(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Replay correctable quarantined records into the raw table."""
    return replay_rejected_records(
        Warehouse(spark, options.warehouse), datetime.now(timezone.utc)
    )


def _countries(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the alias table that maps each country spelling in the raw table to a canonical member."""
    warehouse = Warehouse(spark, options.warehouse)
    reference_df = spark.read.parquet(options.register) if options.register else None
    return warehouse.replace(
        COUNTRY_ALIASES,
        build_country_aliases(read_raw_table(warehouse), register=reference_df),
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one query on the input tables without modifying any existing warehouse."""
    return QUERIES[options.name](spark, options.data)
