"""Command-line interface with one subcommand per scheduled or ad hoc job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta
from typing import Any

from pyspark.sql import SparkSession

from cardloom.catalog import Query, get_all_queries
from cardloom.plans.fraud.labels import add_disputes
from cardloom.plans.fraud.report import build_report
from cardloom.plans.fraud.rules import DEFAULT_RULES, RuleConfig
from cardloom.plans.history.timelines import compact_history
from cardloom.plans.loading.backfill import backfill
from cardloom.plans.loading.daily import run_daily
from cardloom.plans.loading.deliveries import load_extract_files
from cardloom.plans.loading.facts import deduplicate_facts, merge_corrections
from cardloom.plans.loading.increment import build_load_ledger
from cardloom.plans.loading.ledger import DELIVERIES
from cardloom.plans.loading.reset import shallow_clone_tables, reset_warehouse
from cardloom.plans.loading.rollback import roll_back
from cardloom.plans.loading.upkeep import add_missing_members, find_unreferenced_folders
from cardloom.plans.offices.load import run_office_daily
from cardloom.plans.scoring.model import train_and_score
from cardloom.schema import CHARGEBACKS, DIMENSIONS, REPORT
from cardloom.session import create_session_builder
from cardloom.sources.extracts import read_archive, read_extract
from cardloom.sources.report_files import EXPORT_TYPES, export_report
from cardloom.sources.tables import read_parquet
from cardloom.sources.warehouse import Warehouse, open_tables
from cardloom.streaming.client_versions import client_versions
from cardloom.streaming.facts import fact_ingest
from cardloom.streaming.folder_watch import watch_folder
from cardloom.streaming.runner import StreamJob
from cardloom.streaming.sequence_alerts import city_hop_alerts, decline_run_alerts
from cardloom.streaming.totals import expiry_alerts, terminal_hours

_STREAM_JOB_FACTORIES: dict[str, Callable[[SparkSession, Namespace], StreamJob]] = {
    "facts": lambda spark, args: fact_ingest(),
    "client-versions": lambda spark, args: client_versions(),
    "city-hops": lambda spark, args: city_hop_alerts(_build_rules(args)),
    "decline-runs": lambda spark, args: decline_run_alerts(_build_rules(args)),
    "terminal-hours": lambda spark, args: terminal_hours(),
    "expiry-alerts": lambda spark, args: expiry_alerts(
        open_tables(spark, args.dimensions or args.warehouse)
    ),
}


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


# Parsers for ``--set`` values, keyed by the type of the parameter's default.
_TYPE_PARSERS: dict[type, Callable[[str], Any]] = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    time: time.fromisoformat,
    timedelta: _parse_seconds,
    int: int,
    float: float,
    tuple: lambda text: tuple(map(int, text.split(","))),
}


def _build_rule_option(name: str, arg_type: Callable, help_text: str) -> dict:
    default = getattr(DEFAULT_RULES, name)
    return {
        "dest": name,
        "type": arg_type,
        "default": default,
        "help": f"{help_text} ({default})",
    }


_RULE_OPTIONS = {
    "--hop-seconds": _build_rule_option(
        "hop_limit", _parse_seconds, "longest gap of a city hop"
    ),
    "--run-length": _build_rule_option(
        "run_length", int, "transactions in a decline run"
    ),
    "--run-seconds": _build_rule_option(
        "run_limit", _parse_seconds, "longest decline run"
    ),
    "--success-label": _build_rule_option(
        "success_label", str, "result of a successful transaction"
    ),
    "--reject-label": _build_rule_option(
        "reject_label", str, "result of a refused transaction"
    ),
}
_ARGUMENTS = {
    "warehouse": {"help": "location of the warehouse"},
    "tables": {"help": "a warehouse, or a folder with one <table>.parquet per table"},
    "extract": {"help": "a .parquet or .xlsx extract"},
    "extracts": {"nargs": "+", "help": ".parquet or .xlsx extracts"},
    "disputes": {"help": "a Parquet file or folder of cardholders' disputes"},
    "since": {
        "type": datetime.fromisoformat,
        "help": "undo what happened from this time on",
    },
    "folder": {"help": "folder in which the files arrive"},
    "reports": {"help": "folder for the report exports"},
    "model": {"help": "new folder for the trained model"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "train before this time, score from it on",
    },
    "job": {"choices": list(_STREAM_JOB_FACTORIES)},
    "query": {
        "choices": list(get_all_queries()),
        "metavar": "query",
        "help": "see the list command",
    },
    "--export-as": {"choices": EXPORT_TYPES, "default": EXPORT_TYPES[0]},
    "--run-time": {"type": datetime.fromisoformat, "help": "time of the run (now)"},
    "--day": {
        "type": date.fromisoformat,
        "help": "business day (from the name or the content)",
    },
    "--poll-seconds": {
        "dest": "poll",
        "type": _parse_seconds,
        "help": "keep looking for new files",
    },
    "--dimensions": {
        "help": "tables that expiry-alerts checks against (the warehouse)"
    },
    "--keep-versions": {
        "type": int,
        "default": 7,
        "help": "commits that stay readable (7)",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "an argument of the query: times in ISO form, lengths of time in seconds",
    },
    "--output": {
        "help": "new folder for the whole result as Parquet; else some rows are shown"
    },
    **_RULE_OPTIONS,
}


def _reset(spark: SparkSession, args: Namespace) -> None:
    """Drop all tables and recreate them empty."""
    reset_warehouse(Warehouse(spark, args.warehouse))


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from existing fact, dimension and history tables."""
    shallow_clone_tables(
        Warehouse(spark, args.warehouse), open_tables(spark, args.tables)
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill an empty warehouse from the extract archive in one run."""
    backfill(
        Warehouse(spark, args.warehouse), read_archive(open_tables(spark, args.tables))
    )


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Load one extract, report its fraud hits and export the report."""
    warehouse = Warehouse(spark, args.warehouse)
    rules = _build_rules(args)
    run_args = (args.run_time, args.export_as, args.day)
    print(run_daily(args.extract, warehouse, args.reports, rules, *run_args))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a batch of extracts, including late-arriving ones, and report their fraud hits."""
    load_extract_files(
        args.extracts, Warehouse(spark, args.warehouse), args.day, _build_rules(args)
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Run the daily job on each new extract in a folder."""
    warehouse = Warehouse(spark, args.warehouse)
    rules = _build_rules(args)
    watch_folder(args.folder, warehouse, args.reports, rules, args.poll, args.export_as)


def _offices(spark: SparkSession, args: Namespace) -> None:
    """Run the daily job on the new office files in a folder."""
    run_args = (args.reports, _build_rules(args), args.run_time, args.export_as)
    print(run_office_daily(args.folder, Warehouse(spark, args.warehouse), *run_args))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming files into a table of facts, versions, alerts or totals."""
    job = _STREAM_JOB_FACTORIES[args.job](spark, args)
    job.start(
        args.folder, Warehouse(spark, args.warehouse), args.poll
    ).awaitTermination()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Apply the rules to all stored facts, append the hits to the report and export it."""
    warehouse = Warehouse(spark, args.warehouse)
    build_report(
        open_tables(spark, args.tables), warehouse, args.run_time, _build_rules(args)
    )
    run_time = args.run_time or warehouse.snapshot().committed_at
    print(export_report(warehouse.read(REPORT), args.reports, run_time, args.export_as))


def _score(spark: SparkSession, args: Namespace) -> None:
    """Train and save the fraud model, and store scores for transactions from the cutoff on."""
    warehouse = Warehouse(spark, args.warehouse)
    train_and_score(open_tables(spark, args.tables), warehouse, args.model, args.cutoff)


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Upsert an extract's transactions into the fact table by transaction ID."""
    merge_corrections(
        Warehouse(spark, args.warehouse), read_extract(spark, args.extract).rows
    )


def _disputes(spark: SparkSession, args: Namespace) -> None:
    """Add new disputes, which are the labels for backtests and the fraud model."""
    disputes_df = read_parquet(spark, CHARGEBACKS, [args.disputes])
    add_disputes(Warehouse(spark, args.warehouse), disputes_df)


def _rollback(spark: SparkSession, args: Namespace) -> None:
    """Roll back loads from a given time onward, so that corrected extracts can be loaded."""
    roll_back(Warehouse(spark, args.warehouse), args.since)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate facts, compact the history tables and add missing dimension rows."""
    warehouse = Warehouse(spark, args.warehouse)
    deduplicate_facts(warehouse)
    for dimension in DIMENSIONS:
        compact_history(warehouse, dimension)
    add_missing_members(warehouse)


def _ledger(spark: SparkSession, args: Namespace) -> None:
    """Show what the latest loads changed in each table."""
    ledger_df = build_load_ledger(Warehouse(spark, args.warehouse))
    ledger_df.orderBy("extract_date", "table_name", ascending=[False, True]).show(
        90, truncate=False
    )


def _deliveries(spark: SparkSession, args: Namespace) -> None:
    """Show rejected extract files, followed by the status of the latest other deliveries."""
    ledger_df = Warehouse(spark, args.warehouse).read(DELIVERIES).drop("fingerprint")
    ledger_df.orderBy(ledger_df.extract_date.desc_nulls_first(), "file_name").show(
        90, truncate=False
    )


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the data folders that recent commits no longer reference."""
    for path in find_unreferenced_folders(
        Warehouse(spark, args.warehouse), args.keep_versions
    ):
        print(path)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query without modifying the tables."""
    query = get_all_queries()[args.query]
    result_df = query(spark, args.tables, **_parse_query_arguments(query, args))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


_REPORT_ARGUMENTS = ("warehouse", "reports", "--export-as", *_RULE_OPTIONS)
_COMMANDS = {
    "reset": (_reset, "warehouse"),
    "adopt": (_adopt, "tables", "warehouse"),
    "backfill": (_backfill, "tables", "warehouse"),
    "daily": (_daily, "extract", *_REPORT_ARGUMENTS, "--run-time", "--day"),
    "load": (_load, "extracts", "warehouse", "--day", *_RULE_OPTIONS),
    "watch": (_watch, "folder", *_REPORT_ARGUMENTS, "--poll-seconds"),
    "offices": (_offices, "folder", *_REPORT_ARGUMENTS, "--run-time"),
    "stream": (
        _stream,
        "job",
        "folder",
        "warehouse",
        "--poll-seconds",
        "--dimensions",
        *_RULE_OPTIONS,
    ),
    "report": (_report, "tables", *_REPORT_ARGUMENTS, "--run-time"),
    "score": (_score, "tables", "warehouse", "model", "cutoff"),
    "correct": (_correct, "extract", "warehouse"),
    "disputes": (_disputes, "disputes", "warehouse"),
    "rollback": (_rollback, "warehouse", "since"),
    "repair": (_repair, "warehouse"),
    "ledger": (_ledger, "warehouse"),
    "deliveries": (_deliveries, "warehouse"),
    "unused": (_unused, "warehouse", "--keep-versions"),
    "query": (_query, "query", "tables", "--set", "--output", *_RULE_OPTIONS),
}


def _build_rules(args: Namespace) -> RuleConfig:
    return RuleConfig(
        **{
            option["dest"]: getattr(args, option["dest"])
            for option in _RULE_OPTIONS.values()
        }
    )


def _parse_query_arguments(query: Query, args: Namespace) -> dict[str, Any]:
    optional_params = list(inspect.signature(query).parameters.values())[2:]
    defaults = {parameter.name: parameter.default for parameter in optional_params}
    kwargs = {"rules": _build_rules(args)} if defaults.pop("rules", None) else {}
    for name, _, text in (setting.partition("=") for setting in args.set):
        if name not in defaults:
            raise ValueError(
                f"{args.query} has no argument {name!r}; it has {list(defaults)}"
            )
        kwargs[name] = _TYPE_PARSERS.get(type(defaults[name]), str)(text)
    return kwargs


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cardloom", description="A bank-card warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so a failure exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        summaries = {
            name: query.__doc__.splitlines()[0]
            for name, query in get_all_queries().items()
        }
        print(
            "".join(f"{name:28} {summary}\n" for name, summary in summaries.items()),
            end="",
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardloom").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession() or create_session_builder().getOrCreate(), args
    )
