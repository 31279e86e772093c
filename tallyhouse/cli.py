"""Command line: build, refresh, test, reconcile and query a warehouse, or run a single job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import Calendar
from tallyhouse.jobs import JOBS, JOBS_BY_TOPIC
from tallyhouse.plans.adhoc import NotAQuery, run_query
from tallyhouse.plans.assurance import CONTROL_REPORT, audit_warehouse
from tallyhouse.plans.build import FAILED, warehouse_build
from tallyhouse.plans.comparison import reconcile_marts
from tallyhouse.plans.csv_exchange import export_table
from tallyhouse.plans.ledger import LoadRefused
from tallyhouse.plans.refresh import process_pending_deliveries
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.policy import FIRST_LOAD_AT, REPORTING_CALENDAR
from tallyhouse.session import start_session
from tallyhouse.sources.inputs import SchemaMismatch
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.feeds import InputChanged

EXIT_SUCCESS = 0
EXIT_CONTROL_FAILED = 1
EXIT_REJECTED = 2

_REJECTION_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    InputChanged,
    LoadRefused,
    NotAQuery,
    SchemaMismatch,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if a control fails and 2 if the input is rejected."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        return args.command(args)
    except _REJECTION_ERRORS as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return EXIT_REJECTED


def build(args: argparse.Namespace) -> int:
    """Build the warehouse, or resume an interrupted build."""
    report = warehouse_build(
        _create_session(args),
        args.input,
        args.target,
        database=args.database,
        with_deliveries=args.with_deliveries,
        calendar=args.calendar or REPORTING_CALENDAR,
        customers_as_of=args.customers_as_of,
        partition_facts=args.partition_facts,
    )
    _show_result(report, args)
    return (
        EXIT_CONTROL_FAILED
        if any(row.status == FAILED for row in report.collect())
        else EXIT_SUCCESS
    )


def refresh(args: argparse.Namespace) -> int:
    """Load pending deliveries into an existing warehouse, rejecting any that fail a control."""
    results = list(
        process_pending_deliveries(Warehouse(_create_session(args), args.target))
    )
    for result in results:
        status = "accepted" if result.accepted else "held back:"
        print(result.delivered_at, status, *result.failed_controls)
    return (
        EXIT_SUCCESS
        if all(result.accepted for result in results)
        else EXIT_CONTROL_FAILED
    )


def audit(args: argparse.Namespace) -> int:
    """Run all controls on a stored warehouse without changing it."""
    spark = _create_session(args)
    report_store = TableStore(spark, args.report)
    passed = audit_warehouse(Warehouse(spark, args.target), report_store)
    _show_result(report_store.read(CONTROL_REPORT), args)
    return EXIT_SUCCESS if passed else EXIT_CONTROL_FAILED


def reconcile(args: argparse.Namespace) -> int:
    """Reconcile the marts of two warehouses to the cent and show any mismatches."""
    spark = _create_session(args)
    comparison = reconcile_marts(
        TableStore(spark, args.target), TableStore(spark, args.against)
    )
    mismatches = comparison.filter("status != 'match'").orderBy(
        "mart", "month_start", "measure"
    )
    _output_result(mismatches, args)
    return EXIT_SUCCESS if mismatches.isEmpty() else EXIT_CONTROL_FAILED


def query(args: argparse.Namespace) -> int:
    """Run a read-only SQL query against a stored warehouse."""
    spark = _create_session(args)
    result = run_query(spark, Warehouse(spark, args.target).relations(), args.sql)
    _output_result(result, args)
    return EXIT_SUCCESS


def run(args: argparse.Namespace) -> int:
    """Run a single job on an input directory."""
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    cli_options = {"target": args.target, "calendar": args.calendar}
    job_kwargs = {name: value for name, value in cli_options.items() if value}
    if unsupported := job_kwargs.keys() - parameters.keys():
        raise SystemExit(f"{args.job} takes no --{', --'.join(sorted(unsupported))}")
    for name, raw_value in args.param:
        parse = name in parameters and _PARSERS_BY_TYPE.get(parameters[name].annotation)
        if not parse:
            raise SystemExit(f"{args.job} takes no --param {name}")
        job_kwargs[name] = parse(raw_value)
    _output_result(job(_create_session(args), args.input, **job_kwargs), args)
    return EXIT_SUCCESS


def jobs(args: argparse.Namespace) -> int:
    """List the available jobs."""
    for topic, topic_jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in topic_jobs:
            print(f"  {job.__name__}: {inspect.getdoc(job).splitlines()[0]}")
    return EXIT_SUCCESS


def compact(args: argparse.Namespace) -> int:
    """Compact a table fragmented across many directories by appends or upserts."""
    TableStore(_create_session(args), args.target).compact(args.table)
    return EXIT_SUCCESS


def unused(args: argparse.Namespace) -> int:
    """List the target's data directories that no current table references."""
    for folder in TableStore(_create_session(args), args.target).unused_folders():
        print(folder)
    return EXIT_SUCCESS


def _create_session(args: argparse.Namespace) -> SparkSession:
    return start_session(args.master, dict(args.conf))


def _show_result(result: DataFrame, args: argparse.Namespace) -> None:
    result.show(args.show, truncate=False)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.export:
        print(export_table(result, args.export))
    else:
        _show_result(result, args)


def _calendar(text: str) -> Calendar:
    first_day, last_day = map(date.fromisoformat, text.split(".."))
    return Calendar(first_day, last_day)


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _flag(text: str) -> bool:
    if text not in ("true", "false"):
        raise SystemExit(f"expected true or false, got {text}")
    return text == "true"


_PARSERS_BY_TYPE = {
    bool: _flag,
    int: int,
    float: float,
    str: str,
    str | None: str,
    date: date.fromisoformat,
}
_KEY_VALUE_OPTION = {
    "type": _assignment,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_OPTIONS = {
    "job": {"choices": JOBS, "metavar": "JOB", "help": "a name from the jobs command"},
    "sql": {"help": "the query, over staging views, dimensions, facts and marts"},
    "table": {"help": "name of the stored table"},
    "--input": {
        "required": True,
        "help": "folder of <table>.parquet or <table>.csv inputs",
    },
    "--calendar": {
        "type": _calendar,
        "metavar": "FIRST..LAST",
        "help": "days to report on",
    },
    "--param": {
        **_KEY_VALUE_OPTION,
        "help": "a further parameter of the job, such as seed=7",
    },
    "--database": {"help": "catalog database in which to register the tables"},
    "--with-deliveries": {
        "action": "store_true",
        "help": "append the later deliveries",
    },
    "--customers-as-of": {
        "type": datetime.fromisoformat,
        "default": FIRST_LOAD_AT,
        "help": "when the customer file was taken",
    },
    "--partition-facts": {
        "action": "store_true",
        "help": "store facts in one folder per day",
    },
    "--against": {"required": True, "help": "folder of the warehouse to compare with"},
    "--report": {"required": True, "help": "folder in which to store the report"},
    "--export": {
        "help": "folder to which to export the whole result as CSV, instead of showing"
    },
}
_OPTIONS_BY_COMMAND = {
    build: (
        "--input",
        "--calendar",
        "--database",
        "--with-deliveries",
        "--customers-as-of",
        "--partition-facts",
    ),
    refresh: (),
    audit: ("--report",),
    reconcile: ("--against", "--export"),
    query: ("sql", "--export"),
    run: ("job", "--input", "--calendar", "--param", "--export"),
    compact: ("table",),
    unused: (),
    jobs: (),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master URL, if not set by spark-submit")
    parser.add_argument("--conf", **_KEY_VALUE_OPTION, help="a Spark setting")
    parser.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="rows to print"
    )
    subparsers = parser.add_subparsers(required=True)
    for command, options in _OPTIONS_BY_COMMAND.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        if command is not jobs:
            required = command is not run
            subparser.add_argument(
                "--target", required=required, help="folder of the stored tables"
            )
    return parser
