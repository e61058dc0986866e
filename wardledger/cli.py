"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from wardledger.catalog import STREAM_JOBS, discover_queries
from wardledger.gold.load import GOLD_TABLES
from wardledger.gold.summaries import Silver
from wardledger.ingest.archive import archive_superseded
from wardledger.ingest.bronze import bronze_report, load_bronze
from wardledger.ingest.control import newest_outcomes
from wardledger.ingest.hospital import ingest_hospital, raise_for_failures
from wardledger.ingest.journal import get_audit_table
from wardledger.model import HOSPITALS
from wardledger.plans.daily_run import run_daily, table_report
from wardledger.plans.intake import ExtractIntake, Intake, SourceIntake
from wardledger.session import build_session
from wardledger.sources.database import Database
from wardledger.sources.extracts import Extracts
from wardledger.storage.warehouse import Warehouse

PREVIEW_ROWS = 50

_HOSPITALS = {hospital.code: hospital for hospital in HOSPITALS}
_GOLD_TABLES = {table.name: table for table in GOLD_TABLES}

_ARGUMENTS = {
    "--root": {"required": True, "help": "the warehouse's root folder"},
    "--date": {
        "type": date.fromisoformat,
        "help": "the run date (default: today, UTC)",
    },
    "--control": {"required": True, "help": "the control CSV"},
    "--claims": {"required": True, "help": "the folder of claims CSV files"},
    "--codes": {"required": True, "help": "the folder of the procedure code CSV"},
    "--extracts": {"required": True, "help": "the folder of Parquet extracts"},
    "--data": {
        "required": True,
        "help": "a folder of extracts; for reports and models also a warehouse's root",
    },
    "--hospital": {"required": True, "choices": list(_HOSPITALS)},
    "--legacy": {
        "action": "store_true",
        "help": "deferred merges and multiplied totals, as plain SQL gives them",
    },
    "--output": {
        "help": "a new folder for the whole result as Parquet (default: print its first rows)"
    },
    "--store": {
        "help": "a warehouse root for the tables and models that the query writes (default: discard them)"
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "use the histories as they stood after this day's run",
    },
    "--only": {"choices": list(_HOSPITALS), "help": "use this hospital's rows alone"},
    "--skip-quarantined": {
        "action": "store_true",
        "help": "leave out flagged rows everywhere",
    },
    "--inbox": {"required": True, "help": "the folder to watch"},
    "--every": {
        "help": "keep running and look for files this often, e.g. '5 minutes' (default: stop when done)"
    },
    "--batch-gb": {
        "type": int,
        "default": 100,
        "help": "gigabytes of files per micro-batch (default: %(default)s)",
    },
    "name": {"help": "a name from `list`"},
    "table": {"choices": list(_GOLD_TABLES)},
    "job": {"choices": list(STREAM_JOBS)},
    "statement": {"help": "a Spark SQL query"},
}


def daily(options: Namespace) -> None:
    """Run the daily pipeline from the hospital databases and CSV directories. Fails at the end if any table failed."""
    databases = {
        hospital: Database.from_settings(build_session(), hospital)
        for hospital in HOSPITALS
    }
    warehouse = _run_pipeline(
        options, SourceIntake(databases, options.control, options.claims, options.codes)
    )
    raise_for_failures(newest_outcomes(get_audit_table(warehouse).read()))


def catch_up(options: Namespace) -> None:
    """Run the daily pipeline on all dated extracts not yet loaded into the warehouse."""
    _run_pipeline(options, ExtractIntake(Extracts(build_session(), options.extracts)))


def ingest(options: Namespace) -> None:
    """Ingest one hospital's active tables into the landing zone. Fails at the end if any table failed."""
    spark = build_session()
    hospital = _HOSPITALS[options.hospital]
    database = Database.from_settings(spark, hospital)
    now = datetime.now(timezone.utc)
    outcomes = ingest_hospital(
        Warehouse(spark, options.root), hospital, database, options.control, now
    )
    _show(outcomes)
    raise_for_failures(outcomes)


def bronze(options: Namespace) -> None:
    """Load the ten bronze tables from the current landing files."""
    warehouse = Warehouse(build_session(), options.root)
    load_bronze(warehouse)
    _show(bronze_report(warehouse))


def archive(options: Namespace) -> None:
    """Move superseded landing files to the archive."""
    _show(archive_superseded(Warehouse(build_session(), options.root)))


def query(options: Namespace) -> None:
    """Run a query by name."""
    query_fn = discover_queries().get(options.name)
    if query_fn is None:
        raise SystemExit(f"unknown query {options.name!r}; `list` shows the names")
    store_kwargs = {"root": options.store} if options.store else {}
    if store_kwargs and "root" not in inspect.signature(query_fn).parameters:
        raise SystemExit(f"{options.name} writes no tables; --output keeps its result")
    _write_or_show(query_fn(build_session(), options.data, **store_kwargs), options)


def restate(options: Namespace) -> None:
    """Recompute a gold table from silver for a past date or one hospital, without modifying the stored table."""
    silver = Silver(
        _open_existing_warehouse(options),
        legacy=options.legacy,
        hospital=_HOSPITALS.get(options.only),
        skip_quarantined=options.skip_quarantined,
        as_of=options.as_of,
    )
    _write_or_show(_GOLD_TABLES[options.table].build(silver), options)


def sql(options: Namespace) -> None:
    """Run a SQL query on the warehouse's tables."""
    warehouse = _open_existing_warehouse(options)
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(options.statement), options)


def stream(options: Namespace) -> None:
    """Run a streaming job that updates a table from files arriving in a directory."""
    job = STREAM_JOBS[options.job](Warehouse(build_session(), options.root))
    job.run(options.inbox, options.every, maxBytesPerTrigger=options.batch_gb * 2**30)


def superseded(options: Namespace) -> None:
    """List data directories no longer referenced by any table, for use by a retention job."""
    for table in _open_existing_warehouse(options).all_tables():
        for folder in table.superseded_folders():
            print(folder)


def list_queries(options: Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query_fn in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn)}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="wardledger", description="A hospital revenue-cycle warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable[[Namespace], None], *flags: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **_ARGUMENTS[flag])

    add_command(
        "daily",
        daily,
        "--root",
        "--date",
        "--control",
        "--claims",
        "--codes",
        "--legacy",
    )
    add_command("catch-up", catch_up, "--root", "--date", "--extracts", "--legacy")
    add_command("ingest", ingest, "--root", "--hospital", "--control")
    add_command("bronze", bronze, "--root")
    add_command("archive", archive, "--root")
    add_command("query", query, "name", "--data", "--store", "--output")
    add_command(
        "restate",
        restate,
        "table",
        "--root",
        "--as-of",
        "--only",
        "--skip-quarantined",
        "--legacy",
        "--output",
    )
    add_command("sql", sql, "statement", "--root", "--output")
    add_command("stream", stream, "job", "--root", "--inbox", "--every", "--batch-gb")
    add_command("superseded", superseded, "--root")
    add_command("list", list_queries)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardledger").setLevel(logging.INFO)
    options.command(options)


def _run_pipeline(options: Namespace, intake: Intake) -> Warehouse:
    run_date = options.date or datetime.now(timezone.utc).date()
    warehouse = run_daily(
        build_session(), options.root, run_date, intake, legacy=options.legacy
    )
    _show(table_report([warehouse.table(name) for name in warehouse.table_names()]))
    return warehouse


def _open_existing_warehouse(options: Namespace) -> Warehouse:
    warehouse = Warehouse(build_session(), options.root)
    if not warehouse.exists():
        raise SystemExit(f"there are no tables under {options.root}")
    return warehouse


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        _show(rows)


def _show(rows: DataFrame) -> None:
    rows.show(PREVIEW_ROWS, truncate=60)
