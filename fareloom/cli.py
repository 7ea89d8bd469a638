"""The command line: load the warehouse, repair it, and look into it."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fareloom.days import Days
from fareloom.plans.catalog import discover_queries
from fareloom.session import build_session
from fareloom.sources.database import Database
from fareloom.sources.reader import FolderSources, LiveSources, Sources
from fareloom.streaming.jobs import STREAM_JOBS
from fareloom.streaming.sink import WarehouseSink
from fareloom.warehouse import recovery, tables
from fareloom.warehouse.daily import DailyLoad
from fareloom.warehouse.derived import Fleet
from fareloom.warehouse.staging import stage_day
from fareloom.warehouse.store import Warehouse

_TABLES = {
    table.name: table
    for table in (*tables.PUBLISHED_TABLES, *tables.BOOKKEEPING_TABLES)
}

# The database login comes from the environment, which keeps it out of process listings.
_CREDENTIAL_ENV_VARS = {
    "user": "FARELOOM_JDBC_USER",
    "password": "FARELOOM_JDBC_PASSWORD",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. A failure is raised, so that the process ends with an error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fareloom").setLevel(logging.INFO)
    args.command(spark or build_session(), args)


def _create_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    login = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(spark, args.jdbc_url, login, args.connections)


def _create_sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    if args.jdbc_url is None:
        return FolderSources(spark, args.sources)
    return LiveSources(_create_database(spark, args), args.sources)


def _create_daily_load(spark: SparkSession, args: argparse.Namespace) -> DailyLoad:
    return DailyLoad(_create_sources(spark, args), Warehouse(spark, args.warehouse))


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)


def _load_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one day, unless the ledger already has it."""
    _create_daily_load(spark, args).run(args.run_date, args.days_back)


def _load_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill an empty warehouse with all days through a date."""
    _create_daily_load(spark, args).load_history(args.through)


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every day after the ledger's newest, through a date."""
    _create_daily_load(spark, args).catch_up(args.through)


def _stage_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take one day's files from the landing folders into staging, with a receipt for each."""
    stage_day(spark, args.run_date, args.landing, args.warehouse, args.days_back)


def _reload_rides(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the newest day's rides again, and refresh the reports."""
    recovery.reload_rides(
        _create_sources(spark, args), Warehouse(spark, args.warehouse), args.day
    )


def _backfill_payments(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the payments of all days that were never loaded."""
    recovery.backfill_payments(
        _create_sources(spark, args), Warehouse(spark, args.warehouse)
    )


def _retry_rides(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move quarantined rides whose waybill has landed into the facts."""
    recovery.retry_rejected_rides(Warehouse(spark, args.warehouse))


def _export_payments(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a day's payment facts to a database table; a rerun adds nothing."""
    payments = Warehouse(spark, args.warehouse).read(tables.FACT_PAYMENTS)
    of_day = payments.filter(Days.only(args.day).holds("load_date"))
    _create_database(spark, args).deliver(of_day, args.into, key="transaction_id")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow the sources with a streaming job."""
    sources = FolderSources(spark, args.sources)
    trigger = {"processingTime": args.every} if args.every else None
    sink = WarehouseSink(Warehouse(spark, args.warehouse), trigger)
    STREAM_JOBS[args.name].start(sink, sources, Fleet(sources)).awaitTermination()


def _unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that the published tables no longer need."""
    for folder in Warehouse(spark, args.warehouse).unused_folders():
        print(folder)


def _table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or export a warehouse table."""
    _write_or_show(
        Warehouse(spark, args.warehouse).snapshot().read_sorted(_TABLES[args.name]),
        args,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or export the result of a ready-made job."""
    _write_or_show(discover_queries()[args.name](spark, args.sources), args)


def _build_parser() -> argparse.ArgumentParser:
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )

    connected = argparse.ArgumentParser(add_help=False, parents=[stored])
    connected.add_argument(
        "--connections", type=int, default=8, help="per database table"
    )

    parquet = argparse.ArgumentParser(add_help=False)
    parquet.add_argument("--sources", required=True, help="folder of Parquet sources")

    loading = argparse.ArgumentParser(add_help=False, parents=[connected])
    loading.add_argument(
        "--sources",
        required=True,
        help="folder of Parquet sources, or of drops with --jdbc-url",
    )
    loading.add_argument(
        "--jdbc-url", help="read the operational tables from this database"
    )

    showing = argparse.ArgumentParser(add_help=False)
    showing.add_argument("--output", help="write all rows to this new Parquet folder")
    showing.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="fareloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *parents: argparse.ArgumentParser, day: str | None = None):
        name = command.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=command.__doc__, parents=parents)
        options.set_defaults(command=command)
        if day:
            options.add_argument(
                day, type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
            )
        return options

    add(_load_day, loading, day="--run-date").add_argument(
        "--days-back", type=int, default=1
    )
    add(_load_history, loading, day="--through")
    add(_catch_up, loading, day="--through")
    add(_reload_rides, loading, day="--day")
    add(_backfill_payments, loading)
    add(_retry_rides, stored)
    add(_unused_folders, stored)
    add(_table, stored, showing).add_argument("name", choices=_TABLES, metavar="TABLE")
    add(_query, parquet, showing).add_argument(
        "name", choices=sorted(discover_queries()), metavar="JOB"
    )

    staging = add(_stage_files, stored, day="--run-date")
    staging.add_argument(
        "--landing", required=True, help="folder that holds the two drops"
    )
    staging.add_argument("--days-back", type=int, default=1)

    export = add(_export_payments, connected, day="--day")
    export.add_argument("--jdbc-url", required=True)
    export.add_argument("--into", default="fact_payments", metavar="TABLE")

    stream = add(_stream, parquet, stored)
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument(
        "--every", help='keep running, as in "1 minute"; else stop once caught up'
    )
    return parser
