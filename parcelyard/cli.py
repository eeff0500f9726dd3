"""Command-line interface for running jobs, streaming from a landing directory and maintaining the warehouse."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from parcelyard.plans.fleet.landing import FLEET_QUERIES
from parcelyard.plans.freight.landing import CONTROL_AMOUNTS, extract_recent
from parcelyard.plans.nightly import nightly_refresh
from parcelyard.plans.routes.landing import create_dispatch_table
from parcelyard.rules import DEFAULT_RULES, Rules
from parcelyard.session import build_session
from parcelyard.sources.database import Database, NativeQuery, Slices, land_queries
from parcelyard.sources.history import MAX_ROWS_PER_FILE, compact
from parcelyard.sources.tables import Warehouse
from parcelyard.streaming.live_tables import LIVE_TABLES

DOMAINS = (
    "freight",
    "billing",
    "routes",
    "workforce",
    "fleet",
    "claims",
    "sla",
    "calendars",
    "network",
    "branches",
    "intake",
    "models",
)


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the nightly refresh and every function in a domain's `jobs` module that takes `source_dir`, by name."""
    jobs = {"nightly_refresh": nightly_refresh}
    for domain in DOMAINS:
        module = import_module(f"parcelyard.plans.{domain}.jobs")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (
                function.__module__ == module.__name__
                and "source_dir" in inspect.signature(function).parameters
            ):
                jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("parcelyard").setLevel(logging.INFO)
    arguments.command(arguments)


def _list(_: Namespace) -> None:
    """List the available jobs."""
    for name, job in available_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _init(arguments: Namespace) -> None:
    """Create the fixed-schema tables that must exist before they are loaded."""
    create_dispatch_table(_open_warehouse(arguments))


def _run(arguments: Namespace) -> None:
    """Run a job. Reports have no target table of their own and are published as gold.<job>."""
    job = available_jobs()[arguments.job]
    warehouse = _open_warehouse(arguments)
    parameters = inspect.signature(job).parameters
    job_options = {
        "warehouse_dir": warehouse.folder,
        "run_date": arguments.run_date,
        "rules": arguments.rules,
        "database": arguments.database,
        "table_name": arguments.table_name,
    }
    if "database" in parameters and arguments.database is None:
        raise SystemExit(f"{arguments.job} needs --database")
    source = arguments.source if len(arguments.source) > 1 else arguments.source[0]
    result_df = job(
        warehouse.spark,
        source,
        **{name: job_options[name] for name in job_options if name in parameters},
    )
    if "warehouse_dir" not in parameters and "database" not in parameters:
        result_df = warehouse.publish(f"gold.{arguments.job}", result_df)
    result_df.show(truncate=False)


def _extract(arguments: Namespace) -> None:
    """Extract recent settlement headers or lines from the operational database into bronze."""
    start_date = arguments.rules.freight.recent_from
    partitioning = Slices(
        "fecha_liquidacion", start_date, max(start_date, date.today()), arguments.slices
    )
    extract_recent(
        arguments.database,
        _open_warehouse(arguments),
        arguments.table,
        start_date,
        partitioning,
    )


def _land(arguments: Namespace) -> None:
    """Ingest the results of named queries from an operational database into bronze. Defaults to the fleet queries."""
    land_queries(arguments.database, _open_warehouse(arguments), arguments.queries)


def _follow(arguments: Namespace) -> None:
    """Stream files from a landing directory into a live table."""
    stream = LIVE_TABLES[arguments.table].follow(
        arguments.landing,
        _open_warehouse(arguments),
        every=arguments.every,
        max_files_per_batch=arguments.max_files,
        rules=arguments.rules,
    )
    stream.awaitTermination()


def _compact(arguments: Namespace) -> None:
    """Compact the small files of a history table."""
    compact(_open_warehouse(arguments).table(arguments.table), arguments.max_rows)


def _unused(arguments: Namespace) -> None:
    """List directories and files no longer referenced by any table, for a retention job to delete."""
    warehouse = _open_warehouse(arguments)
    for name in warehouse.table_names():
        table = warehouse.table(name)
        for path in table.unused_folders() + table.old_version_files():
            print(path)


def _open_warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse)


def _rules_file(path: str) -> Rules:
    return DEFAULT_RULES.override(json.loads(Path(path).read_text(encoding="utf-8")))


def _database_file(path: str) -> Database:
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


def _queries_file(path: str) -> dict[str, str | NativeQuery]:
    queries = json.loads(Path(path).read_text(encoding="utf-8"))
    return {
        name: query if isinstance(query, str) else NativeQuery(**query)
        for name, query in queries.items()
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="parcelyard", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add_command(command: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command(_list)
    init, run, extract, ingest, stream = map(
        add_command, (_init, _run, _extract, _land, _follow)
    )
    compact_table, list_unused = map(add_command, (_compact, _unused))
    for subparser in (init, run, extract, ingest, stream, compact_table, list_unused):
        subparser.add_argument(
            "--warehouse",
            required=True,
            help="folder of the bronze, silver and gold tables",
        )
    for subparser in (run, extract, stream):
        subparser.add_argument(
            "--rules",
            type=_rules_file,
            default=DEFAULT_RULES,
            help="JSON file of changed rules",
        )
    for subparser in (run, extract, ingest):
        required = subparser is not run
        subparser.add_argument(
            "--database",
            type=_database_file,
            required=required,
            help="JSON file with a JDBC url",
        )

    run.add_argument("job", choices=available_jobs(), metavar="job")
    run.add_argument(
        "--source",
        required=True,
        nargs="+",
        help="folders of extracts or warehouses, searched in order",
    )
    run.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="yyyy-mm-dd; today if left out",
    )
    run.add_argument(
        "--table-name", help="the one named table to land from the workbooks"
    )

    extract.add_argument("table", choices=CONTROL_AMOUNTS)
    extract.add_argument(
        "--slices", type=int, default=8, help="how many connections read at once"
    )

    ingest.add_argument(
        "--queries",
        type=_queries_file,
        default=FLEET_QUERIES,
        help="JSON file of names and queries",
    )

    stream.add_argument("table", choices=LIVE_TABLES)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder in which the extract's Parquet files arrive",
    )
    stream.add_argument(
        "--every", help="interval such as '5 minutes'; if left out, catch up and stop"
    )
    stream.add_argument("--max-files", type=int, help="most files in one batch")

    compact_table.add_argument(
        "table", help="such as silver.parcel_lines_by_fecha_caratula"
    )
    compact_table.add_argument(
        "--max-rows", type=int, default=MAX_ROWS_PER_FILE, help="most rows in one file"
    )
    return parser
