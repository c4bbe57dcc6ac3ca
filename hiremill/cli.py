"""Command-line interface with one subcommand per job, intended to be called by a scheduler.

Exits with 0 if the job succeeded, or 1 if it reported a failure or the readiness check failed.
"""

from __future__ import annotations

import argparse
import importlib
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from hiremill import analytics, models, plans, quality, sources, streaming
from hiremill.domain import RUB_RATES
from hiremill.functions.dates import days_between, month_ends
from hiremill.operators.sizing import repartition_for_parallelism
from hiremill.plans import (
    bucket,
    core,
    daily,
    facts,
    history,
    incremental,
    ingest,
    inserts,
    maintenance,
    marts,
    staging,
    withdrawal,
)
from hiremill.quality.lake import write_manifest
from hiremill.quality.runs import are_sources_ready
from hiremill.quality.staging import validate_staging
from hiremill.scratch import materialize, tidying_up
from hiremill.session import build_session
from hiremill.sources.bucket import Format
from hiremill.sources.lake import number_lines, read_lines
from hiremill.sources.sheet import with_row_number, read_csv
from hiremill.sources.tables import SCHEMAS, table_path
from hiremill.streaming import counts, loads, postings
from hiremill.streaming.jobs import read_parquet_stream
from hiremill.warehouse.runlog import Run, read_runs
from hiremill.warehouse.store import Warehouse, utc_now
from hiremill.warehouse.tables import CORE, QUARANTINE_TABLES, STAGING

# Maps each streaming job name to its builder function and input table.
STREAMS = {
    "staging": (loads.lake_to_staging, "lake_lines"),
    "core": (loads.core_upsert, "vacancies_raw"),
    "latest-versions": (postings.latest_version, "lake_lines"),
    "appearances": (postings.lookback_dedup, "lake_lines"),
    "daily-market": (counts.market_counts, "vacancies_raw"),
    "skill-periods": (counts.skill_windows, "vacancies_raw"),
    "readiness": (counts.source_readiness, "load_runs"),
}
HISTORY_TABLES = {table.name: table for table in history.BUILDERS}
CORE_TABLES = {table.name: table for table in CORE}


def _rate(text: str) -> tuple[str, Decimal]:
    code, _, rate = text.partition("=")
    try:
        return code, Decimal(rate)
    except ArithmeticError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not of the form EUR=95.5"
        ) from None


def _format(text: str) -> tuple[str, Format]:
    source, _, format_name = text.partition("=")
    try:
        return source, Format(format_name)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not SOURCE=lines|documents|csv"
        ) from None


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_OPTIONS = {
    "--adopt": {
        "help": "folder of <table>.parquet files that staging and core start from"
    },
    "--feed": {"required": True, "help": "the board's feed, as Parquet"},
    "--lake": {
        "help": "a .parquet table of lines or a JSON-lines folder; default: all landed"
    },
    "--sheet": {"required": True, "help": "the spreadsheet, as .parquet or as CSV"},
    "[--sheet]": {"help": "the spreadsheet, as .parquet or as CSV; default: none"},
    "--bucket": {
        "required": True,
        "help": "raw folder with a subfolder for each source",
    },
    "--formats": {
        "nargs": "+",
        "type": _format,
        "required": True,
        "metavar": "SOURCE=FORMAT",
    },
    "--source": {"required": True, "help": "the source's exact name"},
    "--rows": {"required": True, "help": "the rows to insert, as Parquet"},
    "--rates": {"nargs": "+", "type": _rate, "default": [], "metavar": "CODE=RUB"},
    "--strict": {"action": "store_true", "help": "fail if any row breaks a rule"},
    "--incremental": {
        "action": "store_true",
        "help": "apply only what was staged since last time",
    },
    "--replace": {
        "choices": ["day", "month"],
        "default": "day",
        "help": "facts to remove first",
    },
    "--retry-delay": {"type": float, "default": 60, "metavar": "SECONDS"},
    "--since": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first date to rebuild",
    },
    "--month-ends": {
        "action": "store_true",
        "help": "rebuild only the last day of each month",
    },
    "--inbox": {"required": True, "help": "folder in which the files arrive"},
    "--every": {
        "type": _seconds,
        "metavar": "SECONDS",
        "help": "keep running; default: catch up",
    },
    "--keep": {"type": int, "default": 50, "metavar": "RELEASES"},
    "history": {"choices": HISTORY_TABLES},
    "table": {"choices": CORE_TABLES},
    "job": {"choices": STREAMS},
}

CommandResult = Run | list[Run] | bool | None
Command = Callable[[Warehouse, Namespace], CommandResult]

_COMMANDS: dict[Command, tuple[str, ...]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = options
        return command

    return register


def _read_table(warehouse: Warehouse, path: str, table_name: str) -> DataFrame:
    return warehouse.spark.read.schema(SCHEMAS[table_name]).parquet(path)


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _lines(
    warehouse: Warehouse,
    path: str | None,
    ds: date | None = None,
    only_new: bool = False,
) -> DataFrame:
    if path is not None and _is_parquet(path):
        return repartition_for_parallelism(_read_table(warehouse, path, "lake_lines"))
    snapshot = warehouse.snapshot()
    if only_new:
        return number_lines(materialize(ingest.scan_new_files(snapshot, path)))
    return (
        read_lines(warehouse.spark, path, ds=ds)
        if path
        else ingest.read_landed_lines(snapshot, ds)
    )


def _read_sheet(warehouse: Warehouse, path: str) -> DataFrame:
    spark = warehouse.spark
    return (
        with_row_number(spark.read.parquet(path))
        if _is_parquet(path)
        else read_csv(spark, path)
    )


@_register_command("--adopt")
def init(warehouse: Warehouse, args: Namespace) -> None:
    """Create any missing tables."""
    warehouse.create_tables()
    if args.adopt:
        warehouse.adopt(
            {table: table_path(args.adopt, table.name) for table in (STAGING, *CORE)}
        )


@_register_command("--feed")
def ingest_flat(warehouse: Warehouse, args: Namespace) -> Run:
    """Extract matching flat board postings to the lake and stage the new ones."""
    feed_df = _read_table(warehouse, args.feed, "flat_feed")
    return ingest.ingest_flat_board(warehouse, feed_df, args.date).run


@_register_command("--feed")
def ingest_nested(warehouse: Warehouse, args: Namespace) -> Run:
    """Extract matching nested board postings to the lake and stage the new ones."""
    feed_df = _read_table(warehouse, args.feed, "nested_feed")
    return ingest.ingest_nested_board(warehouse, feed_df, args.date).run


@_register_command("--lake")
def load_lake(warehouse: Warehouse, args: Namespace) -> Run:
    """Load the lake files for all dates into staging."""
    return staging.load_lake(warehouse, _lines(warehouse, args.lake), args.date)


@_register_command("--lake")
def load_day(warehouse: Warehouse, args: Namespace) -> list[Run]:
    """Load the run date's lake files into staging and record the result for each file."""
    return staging.load_day(
        warehouse, _lines(warehouse, args.lake, args.date), args.date
    )


@_register_command("--sheet")
def load_sheet(warehouse: Warehouse, args: Namespace) -> Run:
    """Load the spreadsheet into staging."""
    return staging.load_sheet(warehouse, _read_sheet(warehouse, args.sheet), args.date)


@_register_command("--bucket", "--formats")
def load_bucket(warehouse: Warehouse, args: Namespace) -> Run:
    """Load a raw folder of JSON Lines, JSON documents and spreadsheet exports into staging."""
    return bucket.load_bucket(warehouse, args.bucket, dict(args.formats), args.date)


@_register_command("table", "--rows", "--strict")
def insert(warehouse: Warehouse, args: Namespace) -> Run:
    """Insert rows directly into a core table and quarantine rejected rows."""
    df = warehouse.spark.read.parquet(args.rows)
    return inserts.insert_rows(
        warehouse, CORE_TABLES[args.table], df, args.date, args.strict
    )


@_register_command("--source")
def withdraw(warehouse: Warehouse, args: Namespace) -> Run:
    """Remove a source's postings from staging, core, and the run date's marts and facts."""
    return withdrawal.withdraw_source(warehouse, args.source, args.date)


@_register_command("--lake")
def manifest(warehouse: Warehouse, args: Namespace) -> Run:
    """Write a manifest of all lake files."""
    return write_manifest(warehouse, _lines(warehouse, args.lake), args.date)


@_register_command("--strict")
def screen(warehouse: Warehouse, args: Namespace) -> Run:
    """Validate staging and split it into valid and quarantined rows."""
    return validate_staging(warehouse, args.date, args.strict)


@_register_command()
def gate(warehouse: Warehouse, args: Namespace) -> bool:
    """Succeed only if the flat board and the sheet both loaded in the last 15 minutes."""
    return are_sources_ready(read_runs(warehouse), utc_now())


@_register_command("--incremental", "--rates")
def transform(warehouse: Warehouse, args: Namespace) -> None:
    """Merge staging into the five core tables."""
    rates = RUB_RATES | dict(args.rates)
    if args.incremental:
        incremental.refresh_core_incrementally(warehouse, rates=rates)
    else:
        core.refresh_core(warehouse, args.date, rates)


@_register_command()
def build_marts(warehouse: Warehouse, args: Namespace) -> Run:
    """Rebuild the three marts for the run date."""
    return marts.refresh_marts(warehouse, args.date)


@_register_command("--replace")
def load_facts(warehouse: Warehouse, args: Namespace) -> Run:
    """Load the run date's marts into the fact tables."""
    return facts.load_facts(warehouse, args.date, facts.Replace(args.replace))


@_register_command("--lake", "[--sheet]", "--replace", "--retry-delay", "--rates")
def run_daily(warehouse: Warehouse, args: Namespace) -> list[Run]:
    """Run or resume the daily pipeline on new data: staging, core, marts and facts."""
    lines_df = _lines(warehouse, args.lake, only_new=True)
    sheet_df = _read_sheet(warehouse, args.sheet) if args.sheet else None
    replace_mode = facts.Replace(args.replace)
    rates = RUB_RATES | dict(args.rates)
    return daily.run_daily(
        warehouse, lines_df, sheet_df, args.date, replace_mode, args.retry_delay, rates
    )


@_register_command("history", "--since", "--month-ends")
def backfill(warehouse: Warehouse, args: Namespace) -> Run:
    """Backfill a history table through the run date."""
    dates = (month_ends if args.month_ends else days_between)(args.since, args.date)
    return history.backfill(warehouse, HISTORY_TABLES[args.history], dates)


@_register_command("--lake")
def expire(warehouse: Warehouse, args: Namespace) -> Run:
    """Deactivate old vacancies that no longer appear in incoming lake files."""
    return maintenance.expire_postings(
        warehouse, _lines(warehouse, args.lake), args.date
    )


@_register_command("--rates")
def rerate(warehouse: Warehouse, args: Namespace) -> Run:
    """Recalculate the stored rouble salaries for the given currencies."""
    return maintenance.rerate_salaries(warehouse, dict(args.rates), args.date)


@_register_command()
def archive(warehouse: Warehouse, args: Namespace) -> Run:
    """Archive vacancies by publication month."""
    return maintenance.archive_by_month(warehouse, args.date)


@_register_command()
def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact the staging, core and quarantine tables that span multiple folders."""
    with warehouse.release() as release:
        for table in (STAGING, staging.LOADED_FILES, *CORE, *QUARANTINE_TABLES):
            if len(release.parts_of(table)) > 1:
                release.compact(table)


@_register_command("--keep")
def superseded(warehouse: Warehouse, args: Namespace) -> None:
    """Print the folders that recent releases no longer reference, for a retention job to delete."""
    for folder in warehouse.superseded_folders(args.keep):
        print(folder)


@_register_command("job", "--inbox", "--every")
def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Start or resume a streaming job over incoming Parquet files."""
    build_job, table_name = STREAMS[args.job]
    job = build_job(read_parquet_stream(warehouse.spark, args.inbox, table_name))
    job.start(warehouse, args.every).awaitTermination()


@_register_command("--inbox", "--every")
def stream_lake(warehouse: Warehouse, args: Namespace) -> None:
    """Stream JSON Lines files from a lake folder into staging."""
    job = loads.lake_folder_to_staging(warehouse.spark, args.inbox)
    job.start(warehouse, args.every).awaitTermination()


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the ``<name>_query`` functions for job postings, keyed by name."""
    return {
        name.removesuffix("_query"): function
        for package in (analytics, models, plans, quality, sources, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in vars(importlib.import_module(module.name)).items()
        if name.endswith("_query") and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="hiremill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        job_parser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        job_parser.set_defaults(command=command)
        job_parser.add_argument(
            "--warehouse", required=True, help="folder that holds the tables"
        )
        job_parser.add_argument(
            "--date", type=date.fromisoformat, default=utc_now().date()
        )
        for option in options:
            job_parser.add_argument(option.strip("[]"), **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of tables."
    )
    query_parser.add_argument("query", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--tables", required=True, help="folder of <table>.parquet files"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.name == "queries":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:32}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hiremill").setLevel(logging.INFO)
    spark = build_session(args.master)
    with tidying_up(spark):
        if args.name == "query":
            _run_query(spark, args)
            return 0
        return (
            0 if _succeeded(args.command(Warehouse(spark, args.warehouse), args)) else 1
        )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    result_df = discover_queries()[args.query](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _succeeded(result: CommandResult) -> bool:
    if isinstance(result, list):
        return all(run.succeeded for run in result)
    return result.succeeded if isinstance(result, Run) else result is not False
